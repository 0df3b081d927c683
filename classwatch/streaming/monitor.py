"""The whole monitor as one supervised streaming query.

The query reads the sample and label streams, joins them under watermarks and
chains the fine and coarse window aggregations in one plan, so both close
under the input watermark. Each coarse cell also carries its per-fine-window
counts (at most coarse / fine entries), so for every micro-batch of closed
coarse windows the query publishes the fine matrices, the coarse matrices and
the metric records, ingesting and joining the inputs only once. Publishing
goes through an idempotent ``foreachBatch`` sink with a batch ledger, and the
query keeps its own checkpoint. ``run_monitor`` stops every query as soon as
one ends or fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classwatch.operators import confusion, metrics
from classwatch.operators.joins import DEFAULT_TOLERANCE_SECONDS
from classwatch.operators.scoring import LinearModel
from classwatch.streaming import stages
from classwatch.streaming.io import message_stream, start, stream_sink, supervise, to_messages
from classwatch.streaming.sinks import IdempotentBatchSink, Topic, read_published


@dataclass(frozen=True)
class MonitorSettings:
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS
    delay: str = stages.INPUT_DELAY
    fine_seconds: int = confusion.FINE_WINDOW_SECONDS
    coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS
    names: tuple[str, ...] = metrics.DEFAULT_METRICS


@dataclass(frozen=True)
class MonitorPaths:
    """Folders of one monitor deployment (checkpoints, published outputs, ledger)."""

    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _matrix_messages(cells: DataFrame) -> DataFrame:
    return to_messages(confusion.window_matrices(cells))


def build_monitor(
    samples_raw: DataFrame,
    labels_raw: DataFrame,
    model: LinearModel,
    settings: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Coarse-window cells of one monitor, each carrying its fine-window counts."""
    confusion.check_multiple(settings.coarse_seconds, settings.fine_seconds)
    metrics.check_names(settings.names)
    s = stages.ingest_samples_stream(samples_raw, settings.delay)
    lab = stages.ingest_labels_stream(labels_raw, settings.delay)
    outcomes = stages.outcome_stream(s, lab, model, settings.tolerance_seconds)
    return confusion.chained_rollup_cells(outcomes, settings.fine_seconds, settings.coarse_seconds, keep_fine=True)


def start_monitor(
    samples_raw: DataFrame,
    labels_raw: DataFrame,
    model: LinearModel,
    root: str,
    settings: MonitorSettings = MonitorSettings(),
    trigger: dict | None = None,
    partitions: int | None = None,
    topics: dict[str, dict] | None = None,
) -> list[StreamingQuery]:
    """Start the monitor query under ``root``; returns the running queries.

    ``topics`` also sends ``fine_matrices``, ``coarse_matrices`` or ``metrics`` as messages, each to
    a ``{"format": ..., "options": {...}}``.
    ``partitions`` fixes the state partitions at the first start of ``root``
    (None keeps the session's shuffle partitions).
    """
    paths = MonitorPaths(root)
    chained = build_monitor(samples_raw, labels_raw, model, settings)
    names = list(settings.names)

    def coarse(b: DataFrame) -> DataFrame:
        return b.select(*confusion.CELL_COLUMNS)

    messages = {
        "fine_matrices": lambda b: confusion.window_matrices(confusion.fine_cells_of(b)),
        "coarse_matrices": lambda b: confusion.window_matrices(coarse(b)),
        "metrics": lambda b: stages.window_metrics(coarse(b), names),
    }
    sink = IdempotentBatchSink(
        paths.checkpoint,
        paths.ledger,
        {
            paths.fine_cells: confusion.fine_cells_of,
            paths.fine_messages: lambda b: _matrix_messages(confusion.fine_cells_of(b)),
            paths.coarse_cells: coarse,
            paths.coarse_messages: lambda b: _matrix_messages(coarse(b)),
            paths.metric_records: lambda b: stages.window_metrics(coarse(b), names),
        },
        [Topic(messages[name], to["format"], to.get("options", {})) for name, to in (topics or {}).items()],
    )
    writer = stream_sink(chained, "parquet", paths.checkpoint, "append", trigger=trigger, foreach_batch=sink)
    return [start(writer, chained.sparkSession, partitions)]


def read_metric_records(spark: SparkSession, root: str, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """Metric records published by the monitor under ``root`` (one row per window and class)."""
    paths = MonitorPaths(root)
    recs = read_published(spark, paths.metric_records, paths.ledger)
    return recs.select("window_start", "window_end", "class_label", *names)


def run_monitor(
    spark: SparkSession,
    samples_source: dict,
    labels_source: dict,
    model: LinearModel,
    root: str,
    settings: MonitorSettings = MonitorSettings(),
    trigger: dict | None = None,
    timeout_seconds: float | None = None,
    partitions: int | None = None,
    topics: dict[str, dict] | None = None,
) -> list[StreamingQuery]:
    """Run the monitor on two stream sources until any query ends or fails, then stop them all.

    ``samples_source`` and ``labels_source`` are ``{"format": ..., "options": {...}}``, for example
    ``{"format": "kafka", "options": {"kafka.bootstrap.servers": ..., "subscribe": "samples",
    "maxOffsetsPerTrigger": "1000"}}``. The default trigger publishes every 60 seconds.
    """
    samples = message_stream(spark, samples_source)
    labels = message_stream(spark, labels_source)
    trigger = trigger or {"processingTime": "60 seconds"}
    queries = start_monitor(samples, labels, model, root, settings, trigger, partitions, topics)
    supervise(queries, timeout_seconds)
    return queries
