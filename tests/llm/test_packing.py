"""Packing against the best possible packing of small cases, and as a whole on a table made up for the test."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from classwatch.llm import packing

LENGTHS = (100, 200, 400)


@pytest.fixture(autouse=True)
def costs(monkeypatch):
    monkeypatch.setattr(packing, "FIXED_COST", 10.0)
    monkeypatch.setattr(packing, "SQUARE_COST", 1 / 4000)


def price(sizes):
    return min(packing.cost(c) for c in LENGTHS if c >= sum(sizes))


def cheapest(sizes):
    """The least cost over all ways to share out the pieces."""
    best = float("inf")

    def share(rest, bins):
        nonlocal best
        if not rest:
            best = min(best, sum(map(price, bins)))
            return
        for i in range(len(bins)):
            if sum(bins[i]) + rest[0] <= LENGTHS[-1]:
                share(rest[1:], [*bins[:i], [*bins[i], rest[0]], *bins[i + 1 :]])
        share(rest[1:], [*bins, [rest[0]]])

    share(sizes, [])
    return best


def packed(sizes):
    sizes = np.array(sorted(sizes, reverse=True), np.int64)
    place, offset, lengths = packing.pack(sizes, LENGTHS)
    for k, length in enumerate(lengths):
        own = place == k
        spans = sorted(zip(offset[own & (sizes > 0)], sizes[own & (sizes > 0)]))
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sizes[own].sum() <= length
    return sum(packing.cost(int(c)) for c in lengths)


def test_close_to_the_best_packing():
    random, found, best = Random(7), 0.0, 0.0
    for _ in range(120):
        sizes = [random.randint(1, random.choice([60, 200, 400])) for _ in range(random.randint(1, 7))]
        cost, least = packed(sizes), cheapest(sizes)
        assert least - 1e-9 <= cost <= 1.35 * least
        found, best = found + cost, best + least
    assert found <= 1.03 * best


def test_the_length_depends_on_what_is_left():
    alone, followed = packing.pack(np.array([150]), LENGTHS), packing.pack(np.array([150, 90, 90]), LENGTHS)
    assert alone[2].tolist() == [200] and followed[2].tolist() == [400]


def test_whole_documents(spark):
    sizes = [0, 0, 1, 99, 100, 101, 400, 401, 1234, 50, 50]
    docs = spark.createDataFrame([(i % 9, "é" * n) for i, n in enumerate(sizes)] + [(None, None)], "doc_id long, text string")
    rows = packing.sequences(docs.withColumn("size", F.lit("x")), "doc_id", F.length("text"), LENGTHS).collect()
    assert sum(r.size for r in rows) == sum(sizes) and all(r.used <= r.capacity for r in rows)
    assert packing.sequences(docs.limit(0), "doc_id", F.length("text"), LENGTHS).count() == 0
