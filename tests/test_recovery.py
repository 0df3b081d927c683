"""Streaming jobs stopped at any point of a micro-batch go on as if nothing had happened."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from classwatch.plans import streams
from classwatch.streaming.sinks import BatchLedger
from tests.frames import assert_same_rows

JOBS = {
    "monitor": lambda spark, tables, root: streams.monitor_stream(spark, tables, root=root),
    "partials": lambda spark, tables, root: streams.partials_stream(spark, tables, folder=root).drop("query_id"),
    "rollup": lambda spark, tables, root: streams.rollup_stream(spark, tables, folder=root),
}


@pytest.fixture(scope="module")
def straight(spark, data_root, tmp_path_factory):
    """What every job returns when nothing stops it."""
    odd = os.path.join(data_root, "odd")
    return {name: job(spark, odd, str(tmp_path_factory.mktemp(name))).toPandas() for name, job in JOBS.items()}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("batch_id", [0, 1])
@pytest.mark.parametrize("recorded", [True, False], ids=["after the ledger write", "inside the batch"])
def test_stop_and_restart(spark, data_root, tmp_path, monkeypatch, straight, job, batch_id, recorded):
    odd, record = os.path.join(data_root, "odd"), BatchLedger.record

    def stopping(self, spark, query_id, batch, attempt, start, end):
        stop = batch == batch_id and end is not None
        if recorded or not stop:
            record(self, spark, query_id, batch, attempt, start, end)
        if stop:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(BatchLedger, "record", stopping)
        with pytest.raises(StreamingQueryException):
            JOBS[job](spark, odd, str(tmp_path))
    assert len(straight[job]) > 0
    assert_same_rows(JOBS[job](spark, odd, str(tmp_path)).toPandas(), straight[job])
    ledger = BatchLedger(f"{tmp_path}/ledger").current(spark)
    assert ledger.where("end_time is null").count() == 0
