"""The monitor in three jobs chained by messages, and with a model from a file."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from classwatch.functions.times import window_start_of
from classwatch.operators import confusion, metrics
from classwatch.operators.joins import join_labels
from classwatch.operators.scoring import SavedModel, ShippedModel, ship_model
from classwatch.plans import batch, streams
from classwatch.streaming.sinks import BatchLedger
from tests.frames import assert_same_rows

NAMES = list(metrics.DEFAULT_METRICS)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def by_class(records):
    """One row per class, so that maps compare with columns."""
    keys = records.select("*", F.explode(F.map_keys(NAMES[0])).alias("class_label"))
    return keys.select("window_start", "window_end", "class_label", *[F.col(n)[F.col("class_label")].alias(n) for n in NAMES])


def closed(spark, root, frame):
    """Rows of windows that end at or before the largest window start published in ``root``'s partial matrices."""
    sent = spark.read.parquet(f"{root}/topics/partials")
    last = sent.agg(F.max(F.get_json_object("value", "$.window_start").cast("timestamp"))).first()[0]
    return frame.where(F.col("window_end") <= F.lit(last)).toPandas()


@pytest.mark.parametrize("job", [None, "partials", "rollup", "reports"], ids=lambda job: f"stopped in {job}" if job else "not stopped")
def test_three_jobs_equal_the_batch_monitor(spark, odd, tmp_path, monkeypatch, job):
    """A job that stops after it sent its messages sends them again, and they still count once."""
    root, record = str(tmp_path), BatchLedger.record

    def stopping(self, spark, query_id, batch_id, attempt, start, end):
        if end is not None and batch_id == 0 and f"/{job}/ledger" in self.path:
            raise RuntimeError("stopped by the test")
        record(self, spark, query_id, batch_id, attempt, start, end)

    if job:
        with monkeypatch.context() as patched:
            patched.setattr(BatchLedger, "record", stopping)
            with pytest.raises(StreamingQueryException):
                streams.monitor_topics(spark, odd, folder=root)
    found = streams.monitor_topics(spark, odd, folder=root)
    assert found.count() == found.select("window_start").distinct().count() > 0
    assert_same_rows(closed(spark, root, by_class(found)), closed(spark, root, batch.monitor_batch(spark, odd)))


def test_stream_with_a_saved_model_equals_batch(spark, odd, tmp_path):
    got = streams.monitor_saved_model(spark, odd, root=str(tmp_path))
    model = ShippedModel(ship_model(spark, SavedModel.load(spark, f"{tmp_path}/model.pickle")))
    samples, labels = batch.ingest_samples(spark, odd), batch.ingest_labels(spark, odd)
    outcomes = join_labels(model.predict(samples), labels, sample_cols=["prediction"])
    cells = confusion.window_cells(outcomes, 300)
    want = metrics.class_metrics(confusion.window_cell_arrays(cells), ["window_start", "window_end"], NAMES, "cells", None)
    last = got.agg(F.max("window_end")).first()[0]
    assert got.count() > 0 and outcomes.where("prediction = true_label").count() > 0.8 * outcomes.count()
    assert_same_rows(got.toPandas(), want.where(F.col("window_end") <= F.lit(last)).toPandas())
    assert got.where(window_start_of(F.col("window_start"), 300) != F.col("window_start")).count() == 0
