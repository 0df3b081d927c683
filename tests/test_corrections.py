"""Late partial matrices correct the window that was published without them."""

import datetime as dt

import pytest

from classwatch.streaming.corrections import late_partials, latest_revisions, start_corrections
from classwatch.streaming.io import run_to_completion, stream_source
from tests.util import MATRIX_SCHEMA, ts


def partial(offset, minute, batch_id, matrix='{"1":{"1":1}}'):
    start = ts("2026-03-02 00:00:00") + dt.timedelta(minutes=minute)
    return (offset, "q", batch_id, start, start + dt.timedelta(minutes=1), matrix, start)


# minutes 3 (offset 3) and 4 come after minute 12 has closed the first window; offset 4 repeats offset 0
LOG = [
    partial(0, 1, 0),
    partial(1, 12, 1, '{"2":{"1":4}}'),
    partial(2, 7, 2, "no matrix"),
    partial(3, 3, 2, '{"1":{"1":2,"2":5}}'),
    partial(4, 1, 0, '{"1":{"1":50}}'),
    partial(5, 4, 3, '{"3":{"3":1}}'),
    partial(6, 8, 4, '{"3":{"3":9}}'),
    partial(7, 31, 5),
]


@pytest.mark.parametrize("sizes", [[8], [2, 3, 3], [1] * 8], ids=["at once", "in three steps", "one by one"])
def test_windows_end_up_whole(spark, tmp_path, sizes):
    inbox, root = f"{tmp_path}/inbox", f"{tmp_path}/rollup"
    schema = spark.createDataFrame([], MATRIX_SCHEMA).schema
    sent = 0
    for step, size in enumerate(sizes):
        spark.createDataFrame(LOG[sent : sent + size], MATRIX_SCHEMA).coalesce(1).write.parquet(f"{inbox}/step={step}")
        sent += size
        query = start_corrections(stream_source(spark, "parquet", {}, schema, inbox), root, trigger={"availableNow": True}, partitions=2)
        run_to_completion([query])
    rows = latest_revisions(spark, root).collect()
    got = {(r.window_start.minute, r.true_label, r.prediction): r.n for r in rows}
    assert got == {(0, "1", "1"): 3, (0, "1", "2"): 5, (0, "3", "3"): 1, (5, "3", "3"): 9, (10, "2", "1"): 4}
    late = sorted(r.msg_offset for r in late_partials(spark, root).collect())
    assert late == {1: [], 3: [2, 3, 5, 6], 8: [2, 3, 5, 6]}[len(sizes)]
    revisions = {r.window_start.minute: r.revision for r in rows}
    assert revisions == {1: {0: 0, 5: 0, 10: 0}, 3: {0: 2, 5: 1, 10: 0}, 8: {0: 2, 5: 1, 10: 0}}[len(sizes)]
