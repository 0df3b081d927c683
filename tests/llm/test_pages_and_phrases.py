"""Main texts, hard negatives and phrases against plain statements of what they are."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from classwatch.llm import collocations, hard_negatives
from classwatch.llm.main_text import extract, main_text

PAGES = {
    "named parts": (
        '<body><div id="top"><a href=/>Home</a> <a href=/a>A</a></div><div class="wrap"><div class="content"><h1>Title, here</h1>'
        '<p>One, two, three and <a href=x>four</a>.</p><div class="ad">Buy!</div><ul><li>a<li>b</ul><p>End.</div>'
        '<div class="sidebar"><p>Read this, and that, and more, much more text than in the article, really, yes.</p></div></div>'
        '<div id="comments"><p>First, I say, this is a long comment, with many, many, many commas, indeed.</p></div></body>',
        "Title, here One, two, three and four. a b End.",
    ),
    "form around the page": ("<form><div><div><nav>x</nav><main><h1>T</h1><p>Text</p></main></div></div></form>", "T Text"),
    "no markup": ("Hello &lt;b&gt; <i>w</i>orld", "Hello <b> world"),
    "only a menu": ("<nav><a href=1>x</a></nav><footer>y</footer>", ""),
    "siblings": (
        "<body><header>H</header><section><h2>A</h2><p>Long text, long, long, long.</p></section>"
        "<section><h2>B</h2><p>Short.</p></section><div><a href=1>More</a></div><footer>f</footer></body>",
        "A Long text, long, long, long. B Short.",
    ),
    "table and script": ('<article><table><tr><td>a<td>b<tr><td>c</table><script>if(a<b)"</article>"</script><p>x<br>y</article>', "a b c x y"),
    "comments as articles": (
        '<main><article><p>Body text</p><section class="comments"><article class="comment"><p>Nice, nice, nice.</p></article></section></article></main>',
        "Body text",
    ),
    "broken off": ('<article><p>Hello <b>bold</b> <a href="htt', "Hello bold"),
    "references": ("<article><aside>Side</aside><p>A&nbsp;b\n c &amp;lt;</p></article>", "A b c &lt;"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_pages_keep_their_rows(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (2, None, "y"), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = extract(pages).orderBy("page_id").select("page_id", "text", "n_chars").collect()
    assert [tuple(r) for r in found] == [(1, "a", 1), (1, "a", 1), (2, "", 0), (3, "", 0)]
    assert extract(pages.limit(0)).count() == 0


def phrases_of(rows, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for size in range(4):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und"][" ".join(words[i : i + size])] += 1
    return {(lang, p, n) for lang, found in counts.items() for p, n in found.items() if n >= least}


@pytest.mark.parametrize("bits", [64, 10])
def test_frequent_phrases(spark, bits):
    """Fingerprints of ten bits make nearly all phrases collide."""
    random = np.random.default_rng(3)
    words = np.array(["New", "york", "new", "é", "a,", "the.", "x\n", "of\t", "z"])
    rows = [(" ".join(random.choice(words, random.integers(0, 60))), [None, "en", "fr"][i % 3]) for i in range(60)]
    rows += [(None, "en"), ("", None), *[rows[0]] * 3]
    docs = spark.createDataFrame([(None if i % 7 == 0 else i // 2, *r, "c") for i, r in enumerate(rows)], "doc_id int, text string, lang string, print string")
    found = collocations.frequent_phrases(docs, min_count=4, bits=bits)
    assert sorted((r.lang, r.phrase, r.n) for r in found.collect()) == sorted(phrases_of(rows, 4))
    assert collocations.ranked(collocations.frequent_phrases(docs.limit(0)), 5).count() == 0


def test_scores_and_absorbed_phrases(spark):
    n = 5_000_000_000_000
    rows = [("en", "", 0, 9 * n), ("en", "new", 1, 3 * n), ("en", "york", 1, n), ("en", "city", 1, n), ("en", "new york", 2, n),
            ("en", "york city", 2, n // 4), ("en", "new york city", 3, n // 4)]
    scored = collocations.ranked(spark.createDataFrame(rows, "lang string, phrase string, words long, n long"), 5)
    found = {r.phrase: (r.a, r.l, r.r, r.n, r.score) for r in scored.collect()}
    assert found == {"new york": (n, 3 * n, n, 9 * n, 333333), "new york city": (n // 4, n, n, 9 * n, 62500)}


def negatives_of(rows, every):
    size = max(len(v) for _, v, _ in rows)
    whole = {i: (np.array([*np.floor(256 * np.array(v, float)), *[0.0] * (size - len(v))]).astype(np.int64), label) for i, v, label in rows}
    out = []
    for a, (x, label) in whole.items():
        if a % every == 0:
            order = sorted((-int(x @ y), i, other) for i, (y, other) in whole.items() if i != a)
            for s, p, _ in [r for r in order if r[2] == label][:5]:
                fit = [(-t, i) for t, i, other in order if other != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
                out += [(a, p, k + 1, i, -s, t) for k, (t, i) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 1e7])
def test_hard_negatives(spark, scale, monkeypatch):
    """Small blocks and tiles, many equal vectors, and scores that doubles can't hold."""
    for name, size in {"ANCHOR_BLOCK": 8, "ROW_BLOCK": 30, "TILE": 7}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(150, 6)) * scale / 3
    vectors[50:80] = vectors[50]
    rows = [(i, v[: 6 - i % 2].tolist(), i * 7 % 4) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (905, [1.0, float("nan")], 1), (910, [None, 1.0], 2), (915, [1.0], None), (None, [1.0], 1), (920, [1e300], 1), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("home", F.lit("x"))
    found = hard_negatives.mine(table, F.col("id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_of(rows, 5)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
