"""The stages from raw documents to packed sequences on texts made up for these tests, odd rows included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string, component_id string"
SYLLABLES = {"en": "the ing and er th on re st".split(), "fr": "eau les é que oi ment ch ç".split()}


def row(doc_id, text, lang=None):
    return (doc_id, text, lang, "web", len(text or ""), "x", "y", "z")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [" ".join("".join(rng.choices(SYLLABLES[k], k=rng.randint(1, 4))) for _ in range(150)) for k in ("en", "fr") * 10]


def test_every_stage_keeps_what_it_should(spark, texts):
    rows = [row(i, t, ("en", "fr")[i % 2]) for i, t in enumerate(texts)]
    secret = texts[2][:300] + " token=abcdefgh12345678 " + texts[4][:300]
    rows += [row(100, texts[0] + " more"), row(101, texts[1]), row(102, secret), row(None, texts[3] + " " + texts[5])]
    rows += [row(200, None), row(201, ""), row(202, "too short"), row(203, "again and again " * 90), row(7, texts[7], "fr")]
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), found.schema)
        ids.append(sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is None, i)))
    clean = sorted([*range(20), 7])
    assert ids[0] == ids[1] == [*clean, 100, 101, 102, None]
    assert ids[2] == ids[3] == [*clean, 102, None]
    redacted = {r.doc_id: r for r in docs.collect()}[102]
    assert "abcdefgh12345678" not in redacted.text and redacted.n_chars == len(redacted.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(r.size for r in packed) == sum(len(r.text.encode()) for r in docs.collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
