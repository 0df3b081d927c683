"""Matrices that the monitor sends as messages feed the rollup and metric stages."""

import os

from pyspark.sql import functions as F

from classwatch.operators.confusion import CELL_COLUMNS
from classwatch.operators.scoring import LinearModel
from classwatch.sources.matrix_text import decode_matrix_messages
from classwatch.streaming import stages
from classwatch.streaming.io import run_to_completion, stream_sink, stream_source, table_stream
from classwatch.streaming.monitor import MonitorPaths, start_monitor
from classwatch.streaming.sinks import read_published
from tests.frames import assert_same_rows

ONCE = {"availableNow": True}


def received(spark, folder):
    """Messages of a folder as a stream; a checksum stands for the offset that a topic would give."""
    return stream_source(spark, "parquet", {}, "value string", folder).withColumn("msg_offset", F.xxhash64("value"))


def test_stages_chained_through_messages(spark, data_root, tmp_path):
    odd, root = os.path.join(data_root, "odd"), str(tmp_path)
    model = LinearModel.from_coefficients(spark.read.parquet(f"{odd}/model_coefficients.parquet"), "wine-sgd-v1")
    samples, labels = table_stream(spark, odd, "sample_messages"), table_stream(spark, odd, "label_messages")
    names = ["fine_matrices", "coarse_matrices", "metrics"]
    topics = {name: {"format": "parquet", "options": {"path": f"{root}/{name}"}} for name in names}
    run_to_completion(start_monitor(samples, labels, model, f"{root}/monitor", trigger=ONCE, topics=topics))
    paths = MonitorPaths(f"{root}/monitor")
    coarse = read_published(spark, paths.coarse_cells, paths.ledger).select(*CELL_COLUMNS)

    rollup = stages.rollup_partials_stream(decode_matrix_messages(received(spark, f"{root}/fine_matrices")))
    report = stages.report_stream(decode_matrix_messages(received(spark, f"{root}/coarse_matrices")), ["ACC"])
    for name, stream in {"rollup": rollup, "report": report}.items():
        run_to_completion([stream_sink(stream, "parquet", f"{root}/{name}-log", options={"path": f"{root}/{name}"}, trigger=ONCE).start()])
    merged = spark.read.parquet(f"{root}/rollup")
    closed = merged.agg(F.max("window_end")).first()[0]
    assert merged.count() > 0
    assert_same_rows(merged.toPandas(), coarse.where(F.col("window_end") <= F.lit(closed)).toPandas())

    accuracy = spark.read.parquet(f"{root}/report").select("window_start", F.explode("ACC").alias("class_label", "ACC"))
    records = read_published(spark, paths.metric_records, paths.ledger).select("window_start", "class_label", "ACC")
    assert_same_rows(accuracy.toPandas(), records.toPandas())
    sent = spark.read.parquet(f"{root}/metrics").select(F.get_json_object("value", "$.batch_id").alias("b"))
    assert sent.count() == records.count() and sent.where("b is null").count() == 0
