"""The idempotent micro-batch sink: replays publish nothing twice and the ledger keeps one current row per batch."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from classwatch.streaming.sinks import BatchLedger, IdempotentBatchSink, read_published


def make_sink(tmp_path):
    checkpoint = tmp_path / "checkpoint"
    checkpoint.mkdir()
    # a checkpoint metadata file as Spark writes it, with a made-up query id
    (checkpoint / "metadata").write_text(json.dumps({"id": "query-a"}))
    out = str(tmp_path / "out")
    ledger = str(tmp_path / "ledger")
    sink = IdempotentBatchSink(str(checkpoint), ledger, {out: lambda b: b.withColumn("twice", F.col("x") * 2)})
    return sink, out, ledger


def test_replayed_batch_changes_nothing(spark, tmp_path):
    sink, out, ledger = make_sink(tmp_path)
    batch = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    sink(batch, 0)
    first = sorted(r.twice for r in read_published(spark, out, ledger).collect())
    before = BatchLedger(ledger).current(spark).collect()
    sink(batch, 0)
    assert sorted(r.twice for r in read_published(spark, out, ledger).collect()) == first == [2, 4, 6]
    after = BatchLedger(ledger).current(spark).collect()
    assert len(after) == 1 and after[0].end_time is not None and after == before
    assert BatchLedger(ledger).writes(spark).count() == 2


def test_unfinished_batch_is_redone_as_a_new_attempt(spark, tmp_path):
    sink, out, ledger_path = make_sink(tmp_path)
    batch = spark.createDataFrame([(1,), (2,)], "x int")
    ledger = BatchLedger(ledger_path)
    # an attempt that published and stopped before recording its end
    sink.outputs[out](batch).write.parquet(f"{out}/query_id=query-a/batch_id=4/attempt=astale")
    ledger.record(spark, "query-a", 4, "astale", dt.datetime(2026, 3, 2), None)
    assert read_published(spark, out, ledger_path).count() == 0
    sink(batch, 4)
    rows = read_published(spark, out, ledger_path).where("batch_id = 4").collect()
    assert sorted(r.twice for r in rows) == [2, 4]
    current = ledger.current(spark).where("batch_id = 4").collect()
    assert len(current) == 1 and current[0].end_time is not None and current[0].attempt != "astale"


def test_empty_batch_is_recorded_without_output(spark, tmp_path):
    sink, out, ledger = make_sink(tmp_path)
    sink(spark.createDataFrame([], "x int"), 7)
    recs = BatchLedger(ledger).current(spark).collect()
    assert [(r.query_id, r.batch_id) for r in recs] == [("query-a", 7)]
    assert not os.path.exists(out)
