"""Window cells, merging laws, rollups, the cascade and late drops on small made-up matrices."""

import datetime as dt

import pytest

from classwatch.operators import confusion
from classwatch.plans import batch
from tests.util import MATRIX_SCHEMA, naive, ts, write_table

W = "window_start timestamp, window_end timestamp, true_label string, prediction string, n bigint"


def partial(offset, query, batch_id, minute, text):
    start = ts("2026-03-02 00:00:00") + dt.timedelta(minutes=minute)
    return (offset, query, batch_id, start, start + dt.timedelta(minutes=1), text, start)


PARTIALS = [
    partial(0, "q1", 0, 0, '{"1":{"1":2}}'),
    partial(1, "q1", 1, 0, '{"1":{"2":1},"3":{"3":4}}'),
    partial(2, "q1", 1, 0, '{"1":{"2":1},"3":{"3":4}}'),  # replay of (q1, 1, minute 0): counted once
    partial(3, "q2", 0, 0, '{"1":{"1":1.0}}'),  # another run, same window: kept
    partial(4, "q1", 2, 4, '{"2":{"2":5,"1":0}}'),
    partial(5, "q1", 3, 6, None),
    partial(6, "q1", 3, 7, '{"2":{"2":3}'),  # truncated
    partial(7, "q1", 4, 14, '{}'),
    partial(8, "q1", 5, 16, '{"4":{"1":2}}'),
]


@pytest.fixture()
def partials_dir(spark, tables_dir):
    write_table(spark, tables_dir, "matrix_messages", PARTIALS, MATRIX_SCHEMA)
    return tables_dir


def cells_of(rows):
    return {(r.window_start, r.true_label, r.prediction): r.n for r in rows}


def test_merge_over_union_of_classes(spark, partials_dir):
    got = cells_of(batch.merge_matrices(spark, partials_dir).collect())
    m0 = naive("2026-03-02 00:00:00")
    assert got[(m0, "1", "1")] == 3 and got[(m0, "1", "2")] == 1 and got[(m0, "3", "3")] == 4
    assert got[(naive("2026-03-02 00:04:00"), "2", "1")] == 0
    assert not any(k[0] == naive("2026-03-02 00:14:00") for k in got)


def test_dedupe_keeps_smallest_offset(spark, partials_dir):
    kept = batch.dedupe_replayed_partials(spark, partials_dir).collect()
    assert sorted(r.msg_offset for r in kept) == [0, 1, 3, 4, 5, 6, 7, 8]


def test_rollup_and_cascade_preserve_totals(spark, partials_dir):
    fine = batch.merge_matrices(spark, partials_dir).collect()
    coarse = batch.rollup_windows(spark, partials_dir).collect()
    assert sum(r.n for r in fine) == sum(r.n for r in coarse)
    got = cells_of(coarse)
    assert got[(naive("2026-03-02 00:00:00"), "1", "1")] == 3
    assert got[(naive("2026-03-02 00:15:00"), "4", "1")] == 2
    cascade = batch.rollup_cascade(spark, partials_dir).collect()
    by_level = {}
    for r in cascade:
        by_level.setdefault(r.level_seconds, {})[(r.window_start, r.true_label, r.prediction)] = r.n
    assert by_level[60] == cells_of(fine)
    assert by_level[300] == got
    direct = cells_of(batch.rollup_windows(spark, partials_dir, 900).collect())
    assert by_level[900] == direct


def test_rollup_rejects_misaligned_sizes(spark, partials_dir):
    with pytest.raises(ValueError):
        batch.rollup_windows(spark, partials_dir, 90)
    with pytest.raises(ValueError):
        batch.rollup_cascade(spark, partials_dir, (60, 300, 600 + 30))


def test_merge_is_order_free(spark):
    a = [("2026-03-02 00:00:00", "1", "1", 2), ("2026-03-02 00:00:00", "1", "2", 1)]
    b = [("2026-03-02 00:00:00", "1", "1", 5), ("2026-03-02 00:00:00", "3", "3", 4)]
    c = [("2026-03-02 00:00:00", "3", "1", 1)]

    def frame(rows):
        return spark.createDataFrame(
            [(ts(w), ts(w) + dt.timedelta(minutes=1), t, p, n) for w, t, p, n in rows], W
        )

    left = confusion.merge_cells(frame(a).unionByName(confusion.merge_cells(frame(b).unionByName(frame(c)))))
    right = confusion.merge_cells(confusion.merge_cells(frame(c).unionByName(frame(a))).unionByName(frame(b)))
    assert cells_of(left.collect()) == cells_of(right.collect())


def test_window_edge_uses_sample_time(spark):
    outcomes = spark.createDataFrame(
        [(ts("2026-03-02 00:00:59"), "1", "1"), (ts("2026-03-02 00:01:00"), "1", "2")],
        "time_stamp timestamp, true_label string, prediction string",
    )
    got = cells_of(confusion.window_cells(outcomes, 60).collect())
    assert got == {(naive("2026-03-02 00:00:00"), "1", "1"): 1, (naive("2026-03-02 00:01:00"), "1", "2"): 1}


def test_window_matrices_round_trip(spark):
    cells = spark.createDataFrame(
        [(ts("2026-03-02 00:00:00"), ts("2026-03-02 00:01:00"), t, p, n) for t, p, n in [("1", "1", 5), ("1", "2", 1), ("2", "2", 3)]],
        W,
    )
    m = confusion.window_matrices(cells).collect()[0].confusion_matrix
    assert m == {"1": {"1": 5, "2": 1}, "2": {"2": 3}}
    import json
    msg = json.loads(confusion.encode_matrix_messages(confusion.window_matrices(cells)).collect()[0].value)
    assert msg["confusion_matrix"] == {"1": {"1": 5, "2": 1}, "2": {"2": 3}}
    assert msg["window_start"].startswith("2026-03-02T00:00:00.000000")


def test_late_drop_example(spark, tables_dir):
    # minutes 1, 4, 2, 6, 3, 20 arriving in that order: only minute 3 is dropped
    rows = [partial(i, "q", i, m, '{"1":{"1":1}}') for i, m in enumerate([1, 4, 2, 6, 3, 20])]
    write_table(spark, tables_dir, "matrix_messages", rows, MATRIX_SCHEMA)
    got = {r.msg_offset: r.dropped for r in batch.rollup_late_drop(spark, tables_dir).collect()}
    assert got == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False}


def test_late_drop_chunks_agree(spark, tables_dir):
    from classwatch.operators.partials import late_drops

    rows = [partial(i * 3, "q", i, (i * 7919) % 40, '{"1":{"1":1}}') for i in range(120)]
    df = spark.createDataFrame(rows, MATRIX_SCHEMA)
    small = {r.msg_offset: r.dropped for r in late_drops(df, 300, chunk_size=10).collect()}
    big = {r.msg_offset: r.dropped for r in late_drops(df, 300, chunk_size=10_000).collect()}
    assert small == big and any(small.values())
