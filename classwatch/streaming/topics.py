"""The monitor as three streaming jobs that know each other only through messages.

1. ``start_partials`` counts new outcomes into 60-second matrices, micro-batch by micro-batch.
2. ``start_rollup`` merges these into five-minute matrices.
3. ``start_reports`` turns those into metric records.

Each job has its own checkpoint and ledger and can run, stop and restart alone. Sources are
``{"format": ..., "options": {...}}`` and so are outputs. Messages hold JSON; all carry the
``query_id`` and ``batch_id`` that sent them, by which the next reader counts a message once
that a redone micro-batch sent again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classwatch.operators import confusion, metrics
from classwatch.operators.scoring import LinearModel, ShippedModel
from classwatch.sources.matrix_text import decode_matrix_messages
from classwatch.streaming import stages
from classwatch.streaming.io import start, stream_sink, stream_source
from classwatch.streaming.monitor import MonitorPaths, MonitorSettings
from classwatch.streaming.sinks import IdempotentBatchSink, Topic


def received(spark: SparkSession, source: dict) -> DataFrame:
    """Messages of a topic as (msg_offset, value); where the source has no offsets, a checksum stands for them."""
    schema = None if source["format"] == "kafka" else source.get("schema", "value string")
    stream = stream_source(spark, source["format"], source.get("options"), schema)
    offset = F.col("offset") if "offset" in stream.columns else F.xxhash64("value")
    return stream.select(offset.alias("msg_offset"), F.col("value").cast("string"))


def _start(stream: DataFrame, build, root: str, to: dict, trigger: dict | None, partitions: int | None) -> StreamingQuery:
    paths = MonitorPaths(root)
    sink = IdempotentBatchSink(paths.checkpoint, paths.ledger, {}, [Topic(build, to["format"], to.get("options", {}))])
    writer = stream_sink(stream, "parquet", paths.checkpoint, "append", trigger=trigger, foreach_batch=sink)
    return start(writer, stream.sparkSession, partitions)


def start_partials(
    samples_raw: DataFrame,
    labels_raw: DataFrame,
    model: LinearModel | ShippedModel,
    root: str,
    to: dict,
    settings: MonitorSettings = MonitorSettings(),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Send one matrix per 60-second window and micro-batch with new outcomes in it."""
    samples = stages.ingest_samples_stream(samples_raw, settings.delay)
    labels = stages.ingest_labels_stream(labels_raw, settings.delay)
    outcomes = stages.outcome_stream(samples, labels, model, settings.tolerance_seconds)
    build = lambda batch: confusion.window_matrices(confusion.window_cells(batch, settings.fine_seconds))
    return _start(outcomes, build, root, to, trigger, partitions)


def start_rollup(
    spark: SparkSession,
    source: dict,
    root: str,
    to: dict,
    settings: MonitorSettings = MonitorSettings(),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Read 60-second matrices and send every coarse matrix once its window has closed."""
    coarse = stages.rollup_partials_stream(decode_matrix_messages(received(spark, source)), settings.coarse_seconds)
    return _start(coarse, confusion.window_matrices, root, to, trigger, partitions)


def start_reports(
    spark: SparkSession,
    source: dict,
    root: str,
    to: dict,
    settings: MonitorSettings = MonitorSettings(),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Read coarse matrices and send a record with one map of classes for each metric."""
    report = stages.report_stream(decode_matrix_messages(received(spark, source)), settings.names)
    return _start(report, lambda batch: batch.drop("msg_offset"), root, to, trigger, partitions)


def decode_reports(messages: DataFrame, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """Metric records from their messages, one for each window, whatever was sent again."""
    maps = ", ".join(f"`{name}` map<string, double>" for name in names)
    schema = f"query_id string, batch_id long, window_start timestamp, window_end timestamp, {maps}"
    records = messages.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).where("r.window_start is not null")
    first = F.min_by("r", F.struct("r.batch_id", "r.query_id")).alias("r")
    return records.groupBy(F.col("r.window_start").alias("window_start")).agg(first).select("r.window_start", "r.window_end", *[f"r.`{n}`" for n in names])
