"""Similarity joins, packing, encoding and WARC records against brute force and exact round trips, on made-up rows."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from classwatch.llm import embedding_dedup, jaccard_join, packing, piece_encoder, warc
from classwatch.llm.components import components


def reached(ids, linked):
    """The smallest id that each id reaches."""
    low = {i: i for i in ids}
    while True:
        new = {i: min([low[i], *(low[j] for j in ids if linked(i, j))]) for i in ids}
        if new == low:
            return low
        low = new


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {55: 50, 60: 50}


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rng, texts = random.Random(2), [None, "", "one", "One", "one two three", " a  B\tc d e ", "a b c d e"]
    for copies in [*(rng.randint(1, 8) for _ in range(8)), 70]:
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randint(5, 60))]
        for _ in range(copies):
            texts.append(" ".join(w if rng.random() > 0.03 else "new" + str(rng.random()) for w in base))
    docs = dict(enumerate(texts, 10))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in docs.items()}
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    want = {i: (len(sets[i]), low) for i, low in reached(list(docs), linked).items()}
    got = jaccard_join.similar_groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


@pytest.mark.parametrize("block", [100, 900])
def test_large_block_without_a_link_to_its_centre(spark, monkeypatch, block):
    """Made-up pages of one template: only the last two are alike, and neither is the most typical."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    template = " ".join(f"common{i}" for i in range(80))
    texts = [" ".join([template, *(f"own{page}-{i}" for i in range(16))]) for page in range(10)]
    texts += [" ".join([template, *(f"pair{i}" for i in range(22)), end]) for end in ("left", "right")]
    got = jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i for i in range(11)} | {11: 10}


def test_similar_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 12)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 5)
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(12, 8))
    rows = [(b + rng.normal(size=8) * 0.12).tolist() for b in bases for _ in range(6)]
    rows += [rows[0], rows[0], None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8]
    vectors = dict(enumerate(rows, 3))
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = lambda i, j: i != j and i in sound and j in sound and float(sound[i] @ sound[j]) >= 0.95
    low = reached(list(vectors), linked)
    want = {i: (sum(linked(i, j) for j in vectors), low[i], low[i] == i) for i in vectors}
    got = embedding_dedup.near_duplicates(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want


def test_similar_embeddings_in_many_rounds(spark, monkeypatch):
    """One large group of like vectors among unrelated ones, and only one pair of blocks for each block at a time."""
    for name, size in {"BLOCK": 40, "ROUND_VALUES": 1, "TILE": 16, "CELL_ROWS": 50, "AXES": 3}.items():
        monkeypatch.setattr(embedding_dedup, name, size)
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(300, 12)).astype(np.float32)
    rows[:120] = rows[0] + rng.normal(size=(120, 12)) * 0.15
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = (unit @ unit.T >= 0.95) & ~np.eye(300, dtype=bool)
    low = reached(range(300), lambda i, j: hits[i, j])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table).collect()}
    assert got == {i: (int(hits[i].sum()), low[i]) for i in range(300)}


def test_comparing_unrelated_vectors_takes_little_memory():
    """However many centres there are, a task holds its own vectors once and no copies of them."""
    rng = np.random.default_rng(9)
    vectors = pa.array(list(rng.normal(size=(6000, 64)).astype(np.float32)))
    sample = embedding_dedup.matrix(vectors, 64)
    columns = {"offset": np.ones(6000, int), "unit": np.zeros(6000, int), "first": np.arange(6000) < 3000, "class": np.arange(6000), "copies": np.ones(6000, int)}
    unit = pa.record_batch({**columns, "vector": vectors})
    work = embedding_dedup.compare(64, embedding_dedup.centres(sample, 150), embedding_dedup.leading_axes(sample))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    found = list(work(iter([unit])))
    peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert sum(map(len, found)) == 0 and peak < 30_000_000


def test_joins_of_empty_tables(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert packing.sequences(spark.createDataFrame([], "doc_id long, n long"), "doc_id", packing.F.col("n")).count() == 0


def test_packing_keeps_every_unit_once(spark):
    rng = random.Random(4)
    lengths = dict(enumerate([0, None, 1, 64, 65, 1000, *(rng.randint(1, 90) for _ in range(400))]))
    docs = spark.createDataFrame(list(lengths.items()), "doc_id long, n long")
    rows = packing.sequences(docs, "doc_id", packing.F.col("n"), (16, 32, 64)).collect()
    parts, bins = {}, {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append((r.start, r.size))
        bins.setdefault((r.sequence, r.capacity, r.used), []).append((r.offset, r.size))
    for i, n in lengths.items():
        assert sum(size for _, size in parts[i]) == (n or 0) and sorted(parts[i])[0][0] == 0
    for (_, capacity, used), places in bins.items():
        assert capacity == min(c for c in (16, 32, 64) if c >= used) and sum(s for _, s in places) == used
        ends = [a + s for a, s in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert sum(used for _, _, used in bins) / sum(c for _, c, _ in bins) > 0.95


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_models_own(spark, model_path):
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces ", "\0 tab\t日本 😀 é", "▁", "internationalization " * 3, "x" * 5000]
    texts += ["".join(rng.choices("abcdeingth ñ\n", k=rng.randint(1, 60))) for _ in range(500)]
    vocabulary = piece_encoder.Vocabulary.load(spark, model_path)
    encoded = piece_encoder.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    got = {r.doc_id: r for r in encoded.collect()}
    own = sentencepiece.SentencePieceProcessor(model_file=model_path).encode([t or "" for t in texts])
    assert [got[i].pieces for i in range(len(texts))] == own
    assert [i for i, t in enumerate(texts) if not got[i].exact] == [5]
    back = {r.doc_id: r.text for r in piece_encoder.decode(encoded, vocabulary).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(texts) if i != 5)


def test_warc_records(spark, tmp_path):
    page = "<html lang=en><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<br>two <a href='/x'>é</a></p></body></html>"
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: s\r\n\r\n" + page
    rows = [
        ("<urn:uuid:1>", "http://h.test/a/", "2026-01-01T00:00:00Z", "sha1:AAAA", http.encode()),
        ("<urn:uuid:2>", None, None, None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89"),
        (None, None, None, None, None),
    ]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, content binary")
    records = warc.derivatives(source)
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    head, _, body = text.record.partition("\r\n\r\n")
    assert body == "One\ntwo é" and f"Content-Length: {len(body.encode())}" in head and "WARC-Refers-To: <urn:uuid:1>" in head
    assert text.block_digest == warc.digest(body.encode())
    for line in ("source-payload-digest: sha1:AAAA", "source-server: s", "title: A & B", "outlink: http://h.test/x", f"conversion: {text.record_id}"):
        assert line + "\r\n" in about.record
    assert ("<urn:uuid:2>", "conversion") not in got and (None, "metadata") in got
    warc.save(records.coalesce(1), str(tmp_path / "out"), None)
    written = b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*"))
    at = 0
    while at < len(written):
        head = written[at : written.index(b"\r\n\r\n", at)].decode()
        at += len(head.encode()) + 4 + int(head.partition("Content-Length: ")[2].split()[0])
        assert head.startswith("WARC/1.1") and written[at : at + 4] == b"\r\n\r\n"
        at += 4


def test_metadata_keeps_every_header():
    sent = ["Date: Thu, 01 Jan 2026 00:00:00 GMT", "Set-Cookie: a=1", "Set-Cookie: b=2", "ETag: \"x\"", "Cache-Control: no-cache,\r\n no-store", "X-Empty:"]
    content = "\r\n".join(["HTTP/1.1 200 OK", *sent, "", "text"]).encode()
    about = warc.derive({"record_id": "<urn:uuid:1>", "target_uri": None, "date": None, "payload_digest": None, "content": content})[0]
    lines = about["record"].split("\r\n")
    for line in ("date: Thu, 01 Jan 2026 00:00:00 GMT", "set-cookie: a=1", "set-cookie: b=2", 'etag: "x"', "cache-control: no-cache, no-store", "x-empty: "):
        assert lines.count(f"source-{line}") == 1
