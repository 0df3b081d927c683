"""Streaming jobs of the monitor, run over the monitor's tables as file streams.

Each job reads its tables as streams, runs its streaming queries with an
``availableNow`` trigger (process everything present, then stop) under a
fresh folder of the shared work area, and returns what the queries
published. In production the same stages read Kafka topics and run with
processing-time triggers; only the source and trigger change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classwatch.operators import confusion, metrics, sessions
from classwatch.operators.joins import DEFAULT_TOLERANCE_SECONDS, join_labels
from classwatch.operators.scoring import LinearModel, SavedModel, ShippedModel, save_model, ship_model
from classwatch.operators.training import fit_gaussian_classifier, usable_records
from classwatch.sources import labelled, tables
from classwatch.sources.latest_rows import LatestRows
from classwatch.sources.messages import FEATURES, clean_samples
from classwatch.sources.sinks import new_output
from classwatch.streaming import stages, topics
from classwatch.streaming.io import run_to_completion, start, stream_sink, table_stream, to_messages
from classwatch.streaming.monitor import MonitorPaths, MonitorSettings, read_metric_records, start_monitor
from classwatch.streaming.sinks import IdempotentBatchSink, read_published

DEFAULT_MODEL = "wine-sgd-v1"
ONCE = {"availableNow": True}
#: State partitions of the jobs here. A checkpoint keeps its number for good, so live monitors set their own.
STATE_PARTITIONS = 8


def _to_files(df: DataFrame, root: str, trigger: dict = ONCE) -> str:
    out = f"{root}/out"
    writer = stream_sink(df, "parquet", f"{root}/checkpoint", "append", options={"path": out}, trigger=trigger)
    q = start(writer, df.sparkSession, STATE_PARTITIONS)
    run_to_completion([q])
    return out


def stream_ingest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label messages read as a stream, cleaned and watermarked (40 s), written as they arrive."""
    raw = table_stream(spark, tables_dir, tables.LABEL_MESSAGES)
    clean = stages.ingest_labels_stream(raw).select("msg_offset", "id", "true_label", "time_stamp")
    return spark.read.parquet(_to_files(clean, new_output(spark, "stream_ingest_labels")))


def start_stream_join(
    spark: SparkSession, tables_dir: str, root: str, tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS, trigger: dict = ONCE
) -> StreamingQuery:
    """Start the watermarked stream-stream join writing pairs under ``root``."""
    s = stages.ingest_samples_stream(table_stream(spark, tables_dir, tables.SAMPLE_MESSAGES))
    lab = stages.ingest_labels_stream(table_stream(spark, tables_dir, tables.LABEL_MESSAGES))
    pairs = join_labels(s, lab, tolerance_seconds).select(
        "sample_offset", "label_offset", "id", "time_stamp", "label_time", "true_label"
    )
    writer = stream_sink(pairs, "parquet", f"{root}/checkpoint", "append", options={"path": f"{root}/out"}, trigger=trigger)
    return start(writer, spark, STATE_PARTITIONS)


def stream_join(spark: SparkSession, tables_dir: str, tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Sample and label streams joined within the band; watermarks bound the join state."""
    root = new_output(spark, "stream_join")
    run_to_completion([start_stream_join(spark, tables_dir, root, tolerance_seconds)])
    return spark.read.parquet(f"{root}/out")


def _model(spark: SparkSession, tables_dir: str, model_id: str) -> LinearModel:
    return LinearModel.from_coefficients(tables.read_table(spark, tables_dir, tables.MODEL_COEFFICIENTS), model_id)


def partials_stream(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    window_seconds: int = confusion.FINE_WINDOW_SECONDS,
    folder: str | None = None,
) -> DataFrame:
    """Per micro-batch, new outcomes counted into partial matrices, published once with a ledger."""
    root = MonitorPaths(folder or new_output(spark, "partials_stream"))
    s = stages.ingest_samples_stream(table_stream(spark, tables_dir, tables.SAMPLE_MESSAGES))
    lab = stages.ingest_labels_stream(table_stream(spark, tables_dir, tables.LABEL_MESSAGES))
    outcomes = stages.outcome_stream(s, lab, _model(spark, tables_dir, model_id))

    def partial_matrices(batch: DataFrame) -> DataFrame:
        matrices = confusion.window_matrices(confusion.window_cells(batch, window_seconds))
        return matrices.select("window_start", "window_end", F.to_json("confusion_matrix").alias("confusion_matrix"))

    sink = IdempotentBatchSink(root.checkpoint, root.ledger, {root.partials: partial_matrices})
    q = start(stream_sink(outcomes, "parquet", root.checkpoint, "append", trigger=ONCE, foreach_batch=sink), spark, STATE_PARTITIONS)
    run_to_completion([q])
    return read_published(spark, root.partials, root.ledger).select(
        "query_id", "batch_id", "window_start", "window_end", "confusion_matrix"
    )


def rollup_stream(
    spark: SparkSession,
    tables_dir: str,
    coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    folder: str | None = None,
) -> DataFrame:
    """Partial matrices read as a stream and merged into coarse windows, each emitted once."""
    confusion.check_multiple(coarse_seconds, confusion.FINE_WINDOW_SECONDS)
    root = MonitorPaths(folder or new_output(spark, "rollup_stream"))
    coarse = stages.rollup_partials_stream(table_stream(spark, tables_dir, tables.MATRIX_MESSAGES), coarse_seconds)

    def messages(batch: DataFrame) -> DataFrame:
        return to_messages(confusion.window_matrices(batch))

    sink = IdempotentBatchSink(root.checkpoint, root.ledger, {root.cells: lambda b: b, root.messages: messages})
    q = start(stream_sink(coarse, "parquet", root.checkpoint, "append", trigger=ONCE, foreach_batch=sink), spark, STATE_PARTITIONS)
    run_to_completion([q])
    return read_published(spark, root.cells, root.ledger).select(*confusion.CELL_COLUMNS)


def metrics_stream(spark: SparkSession, tables_dir: str, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """Coarse matrices read as a stream; one metric record per message, published as JSON too."""
    metrics.check_names(names)
    root = MonitorPaths(new_output(spark, "metrics_stream"))
    report = stages.report_stream(table_stream(spark, tables_dir, tables.ROLLUP_MESSAGES), names)
    sink = IdempotentBatchSink(root.checkpoint, root.ledger, {root.records: lambda b: b, root.messages: to_messages})
    q = start(stream_sink(report, "parquet", root.checkpoint, "append", trigger=ONCE, foreach_batch=sink), spark, STATE_PARTITIONS)
    run_to_completion([q])
    return read_published(spark, root.records, root.ledger).select("msg_offset", "window_start", "window_end", *names)


def monitor_stream(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    settings: MonitorSettings = MonitorSettings(),
    root: str | None = None,
    model: LinearModel | ShippedModel | None = None,
) -> DataFrame:
    """The whole monitor as streaming queries; returns the published per-class metric records.

    ``model`` scores in place of the one that ``model_id`` names.
    """
    root = root or new_output(spark, "monitor_stream")
    samples = table_stream(spark, tables_dir, tables.SAMPLE_MESSAGES)
    labels = table_stream(spark, tables_dir, tables.LABEL_MESSAGES)
    queries = start_monitor(
        samples, labels, model or _model(spark, tables_dir, model_id), root, settings, trigger=ONCE,
        partitions=STATE_PARTITIONS,
    )
    run_to_completion(queries)
    return read_metric_records(spark, root, settings.names)


def monitor_saved_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The streaming monitor with a Gaussian classifier, fitted on the labelled dataset, saved and loaded on the workers."""
    root = root or new_output(spark, "monitor_saved_model")
    records = labelled.typed_dataset(tables.read_table(spark, tables_dir, tables.WINE_RECORDS))
    usable = usable_records(records, labelled.DATASET_FEATURES)
    path = save_model(spark, fit_gaussian_classifier(usable, labelled.DATASET_FEATURES, FEATURES), f"{root}/model.pickle")
    model = ShippedModel(ship_model(spark, SavedModel.load(spark, path)))
    return monitor_stream(spark, tables_dir, root=f"{root}/monitor", model=model)


def start_device_sessions(
    samples: DataFrame, root: str, gap_seconds: int = sessions.GAP_SECONDS, trigger: dict | None = None, partitions: int | None = None
) -> StreamingQuery:
    """Keep the session intervals of every device up to date under ``root`` (see ``read_device_sessions``).

    A trigger stores the intervals that it changed, whole, so one that is redone changes nothing.
    State holds one small row per device and interval for good, as late samples may reach any of them.
    """
    stored = _session_intervals(root)

    def update(batch: DataFrame, batch_id: int) -> None:
        stored.append(batch.withColumn("version", F.lit(batch_id).cast("long")))

    intervals = sessions.device_intervals(clean_samples(samples, keep=["msg_key"]), gap_seconds)
    writer = stream_sink(intervals, "parquet", f"{root}/checkpoint", "update", trigger=trigger, foreach_batch=update)
    return start(writer, samples.sparkSession, partitions)


def _session_intervals(root: str) -> LatestRows:
    return LatestRows(f"{root}/intervals", f"{sessions.INTERVAL_SCHEMA}, version bigint", sessions.INTERVAL_KEY, ["version"])


def read_device_sessions(spark: SparkSession, root: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """The sessions as of the last finished trigger."""
    return sessions.device_sessions(_session_intervals(root).current(spark), gap_seconds)


def device_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = sessions.GAP_SECONDS) -> DataFrame:
    """Each device's sessions, parted by an hour without samples, and how long it was silent after each."""
    root = new_output(spark, "device_sessions")
    samples = table_stream(spark, tables_dir, tables.SAMPLE_MESSAGES)
    run_to_completion([start_device_sessions(samples, root, gap_seconds, ONCE, STATE_PARTITIONS)])
    return read_device_sessions(spark, root, gap_seconds)


def monitor_topics(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_MODEL,
    settings: MonitorSettings = MonitorSettings(),
    folder: str | None = None,
) -> DataFrame:
    """The monitor as three jobs chained by messages; returns the metric records read back from the last one's.

    Folders stand for the topics here. On Kafka, sources and outputs name a broker and a topic instead.
    """
    root = folder or new_output(spark, "monitor_topics")
    topic = {name: {"format": "parquet", "options": {"path": f"{root}/topics/{name}"}} for name in ("partials", "rollups", "reports")}
    samples = table_stream(spark, tables_dir, tables.SAMPLE_MESSAGES)
    labels = table_stream(spark, tables_dir, tables.LABEL_MESSAGES)
    same = {"settings": settings, "trigger": ONCE, "partitions": STATE_PARTITIONS}
    model = _model(spark, tables_dir, model_id)
    run_to_completion([topics.start_partials(samples, labels, model, f"{root}/partials", topic["partials"], **same)])
    run_to_completion([topics.start_rollup(spark, topic["partials"], f"{root}/rollup", topic["rollups"], **same)])
    run_to_completion([topics.start_reports(spark, topic["rollups"], f"{root}/reports", topic["reports"], **same)])
    return topics.decode_reports(spark.read.format("parquet").load(f"{root}/topics/reports"), settings.names)
