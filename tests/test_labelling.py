"""Which samples count as labelled, at the edges of the horizon."""

from classwatch.operators.labelling import least_certain, without_labels
from tests.util import ts

SAMPLE = "msg_offset bigint, id string, time_stamp timestamp, prediction string, margin double"


def test_labels_count_from_the_sample_to_a_day_after_it(spark):
    at = ts("2026-03-02 10:00:00")
    samples = spark.createDataFrame([(i, i_d, at, "1", 0.5) for i, i_d in enumerate("abcdefg")], SAMPLE)
    labels = [
        ("a", "2026-03-02 10:00:00"), ("b", "2026-03-02 09:59:59.999999"), ("c", "2026-03-03 10:00:00"),
        ("d", "2026-03-03 10:00:00.000001"), ("e", "2026-03-02 09:00:00"), ("e", "2026-03-02 23:00:00"),
        ("f", "2026-03-02 09:00:00"), ("f", "2026-03-03 11:00:00"), ("A", "2026-03-02 10:00:00"),
    ]
    given = spark.createDataFrame([(i, ts(t)) for i, t in labels], "id string, time_stamp timestamp")
    assert sorted(r.id for r in without_labels(samples, given).collect()) == ["b", "d", "f", "g"]


def test_smallest_margins_of_each_day(spark):
    first, second = ts("2026-03-02 23:59:59"), ts("2026-03-03 00:00:00")
    rows = [(5, "a", first, "1", 0.2), (3, "a", first, "1", 0.2), (4, "b", first, "2", 0.2), (1, "c", first, "2", 0.9), (9, "a", second, "3", 7.0)]
    got = least_certain(spark.createDataFrame(rows, SAMPLE), 2).collect()
    assert sorted((r.day.day, r["rank"], r.msg_offset) for r in got) == [(2, 1, 3), (2, 2, 4), (3, 1, 9)]
