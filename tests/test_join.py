"""The band join against hand-made bounds and against a brute-force pairing."""

import datetime as dt
import random

from classwatch.operators.joins import band_join, join_labels
from tests.util import ts

S = "msg_offset bigint, id string, time_stamp timestamp"
L = "msg_offset bigint, id string, time_stamp timestamp, true_label string"


def test_bounds_are_inclusive_to_the_microsecond(spark):
    t = ts("2026-03-02 00:00:59")
    us = dt.timedelta(microseconds=1)
    samples = spark.createDataFrame([(1, "a", t)], S)
    lags = [-us, dt.timedelta(0), dt.timedelta(seconds=10), dt.timedelta(seconds=10) + us]
    labels = spark.createDataFrame([(10 + i, "a", t + lag, "1") for i, lag in enumerate(lags)], L)
    got = sorted(r.label_offset for r in join_labels(samples, labels).collect())
    assert got == [11, 12]


def test_repeated_ids_give_every_pair(spark):
    t = ts("2026-03-02 00:00:00")
    samples = spark.createDataFrame([(1, "a", t), (2, "a", t), (3, "b", t), (4, None, t)], S)
    labels = spark.createDataFrame(
        [(10, "a", t + dt.timedelta(seconds=2), "1"), (11, "a", t + dt.timedelta(seconds=9), "2"), (12, "A", t, "1")], L
    )
    got = sorted((r.sample_offset, r.label_offset) for r in join_labels(samples, labels).collect())
    assert got == [(1, 10), (1, 11), (2, 10), (2, 11)]


def test_matches_brute_force_over_bucket_edges(spark):
    rnd = random.Random(5)
    base = ts("2026-03-02 00:00:00")
    samples = [(i, f"k{rnd.randrange(6)}", base + dt.timedelta(microseconds=rnd.randrange(200_000_000))) for i in range(300)]
    labels = [(1000 + i, f"k{rnd.randrange(6)}", base + dt.timedelta(microseconds=rnd.randrange(200_000_000)), "1") for i in range(300)]
    for lo, hi in [(0.0, 10.0), (5.0, 3.0), (30.0, 30.0)]:
        expected = sorted(
            (s[0], l[0])
            for s in samples
            for l in labels
            if s[1] == l[1] and s[2] - dt.timedelta(seconds=lo) <= l[2] <= s[2] + dt.timedelta(seconds=hi)
        )
        got = band_join(spark.createDataFrame(samples, S), spark.createDataFrame(labels, L), hi, lo, label_cols=["true_label"])
        assert sorted((r.sample_offset, r.label_offset) for r in got.collect()) == expected
