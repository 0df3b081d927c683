"""Streaming stages of the monitor, built from the same operators as the batch jobs.

- ingest: decode, clean and watermark samples and labels (40 s by default:
  30 s of event-time disorder plus 10 s of network allowance);
- join: watermarked stream-stream band join, which evicts buffered rows once
  the watermark passes sample time plus tolerance;
- windows: fine and coarse windowed counts chained in append mode (see
  ``confusion.chained_rollup_cells``), each window emitted once;
- partials: stateless per-micro-batch matrices published through an
  idempotent ``foreachBatch`` sink that keeps a batch ledger;
- rollup: partial matrices merged into coarse windows, watermarked on
  window_start;
- metrics: stateless metric records for every closed matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.operators import confusion, metrics
from classwatch.operators.joins import DEFAULT_TOLERANCE_SECONDS, join_labels
from classwatch.operators.scoring import LinearModel
from classwatch.sources.matrix_text import with_parsed_matrix
from classwatch.sources.messages import clean_labels, clean_samples

INPUT_DELAY = "40 seconds"


def ingest_samples_stream(raw: DataFrame, delay: str = INPUT_DELAY) -> DataFrame:
    """Clean samples with an event-time watermark on time_stamp."""
    return clean_samples(raw).withWatermark("time_stamp", delay)


def ingest_labels_stream(raw: DataFrame, delay: str = INPUT_DELAY) -> DataFrame:
    """Clean, normalized labels with an event-time watermark on time_stamp."""
    return clean_labels(raw).withWatermark("time_stamp", delay)


def outcome_stream(
    samples: DataFrame,
    labels: DataFrame,
    model: LinearModel,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
) -> DataFrame:
    """Scored samples joined to labels within the band; join state is bounded by the watermark."""
    scored = model.predict(samples, "prediction")
    return join_labels(scored, labels, tolerance_seconds, sample_cols=["prediction"])


def rollup_partials_stream(
    matrix_messages: DataFrame,
    coarse_seconds: int = confusion.COARSE_WINDOW_SECONDS,
    delay: str = "0 seconds",
) -> DataFrame:
    """Partial-matrix messages merged into coarse windows; each window is emitted once.

    The watermark is set on the raw messages, so every message (usable or not)
    advances it, and a partial is late only when its coarse window has closed.
    One stateful aggregation does the work, so late rows are judged against
    the watermark of the batch before, as a one-by-one rollup expects.
    A redone micro-batch publishes its partials again, perhaps with other
    counts. A window therefore keeps its partials until it closes, and then
    only the copy with the smallest offset counts, as in the batch rollup.
    """
    confusion.check_multiple(coarse_seconds, confusion.FINE_WINDOW_SECONDS)
    marked = with_parsed_matrix(matrix_messages.withWatermark("window_start", delay))
    part = F.struct("msg_offset", "query_id", "batch_id", F.unix_micros("window_start").alias("fine"), "cells")
    window = F.window(F.col("window_start"), f"{int(coarse_seconds)} seconds").alias("_cw")
    closed = marked.groupBy(window).agg(F.array_sort(F.collect_set(part)).alias("parts"))
    same = "x.query_id <=> y.query_id and x.batch_id <=> y.batch_id and x.fine = y.fine"
    first = F.expr(f"filter(parts, (x, i) -> not exists(slice(parts, 1, i), y -> {same}))")
    cells = closed.select("_cw", first.alias("parts")).select("_cw", F.expr("flatten(transform(filter(parts, x -> x.cells is not null), x -> x.cells))").alias("cells"))
    pairs = "array_distinct(transform(cells, c -> struct(c.true_label, c.prediction)))"
    n = "aggregate(filter(cells, c -> c.true_label = k.true_label and c.prediction = k.prediction), 0L, (a, c) -> a + c.n)"
    summed = F.expr(f"transform({pairs}, k -> struct(k.true_label as true_label, k.prediction as prediction, {n} as n))")
    return cells.select(F.col("_cw.start").alias("window_start"), F.col("_cw.end").alias("window_end"), F.inline(summed))


def report_stream(rollup_messages: DataFrame, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """Stateless metric records, one per matrix message, one map per metric name."""
    metrics.check_names(names)
    parsed = with_parsed_matrix(rollup_messages.select("msg_offset", "window_start", "window_end", "confusion_matrix"))
    return metrics.metric_report(metrics.with_summary(parsed), ["msg_offset", "window_start", "window_end"], names)


def window_metrics(cells: DataFrame, names: Sequence[str] = metrics.DEFAULT_METRICS) -> DataFrame:
    """Per-class metrics of every window present in ``cells`` (a closed micro-batch of cells)."""
    arrays = confusion.window_cell_arrays(cells)
    return metrics.class_metrics(arrays, ["window_start", "window_end"], list(names), "cells", None)
