"""Confusion-matrix cells: counting, folding, merging and rolling up windows.

The engine's central relation is the sparse cell table
``(window_start, window_end, true_label, prediction, n)``. Merging matrices is
a sum over cells, a new class is just a new row, and nested maps or JSON text
only appear at the edges (publishing and reading messages).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FINE_WINDOW_SECONDS = 60
COARSE_WINDOW_SECONDS = 300
CASCADE_LEVELS = (60, 300, 900)

CELL_COLUMNS = ["window_start", "window_end", "true_label", "prediction", "n"]


def _tumbling(ts_col: str, seconds: int):
    """Epoch-aligned tumbling window; ``F.window`` keeps event-time tracking for streams."""
    return F.window(F.col(ts_col), f"{int(seconds)} seconds")


def _flatten_window(df: DataFrame, window_col: str = "_w") -> DataFrame:
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        "true_label",
        "prediction",
        "n",
    )


def window_cells(outcomes: DataFrame, window_seconds: int = FINE_WINDOW_SECONDS, time_col: str = "time_stamp") -> DataFrame:
    """Count outcomes per epoch-aligned tumbling window, true label and prediction.

    The count combines map-side, so only one partial row per cell and task is
    shuffled. No zero cells are produced.
    """
    counted = outcomes.groupBy(_tumbling(time_col, window_seconds).alias("_w"), "true_label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _flatten_window(counted)


def chained_rollup_cells(
    outcomes: DataFrame,
    fine_seconds: int = FINE_WINDOW_SECONDS,
    coarse_seconds: int = COARSE_WINDOW_SECONDS,
    time_col: str = "time_stamp",
    keep_fine: bool = False,
) -> DataFrame:
    """Fine window counts merged into coarse windows within one plan.

    The coarse window is taken over the fine window itself, so a streaming
    query chains both aggregations under the input watermark. With
    ``keep_fine`` each coarse cell also carries its per-fine-window counts in
    ``fine`` (at most coarse / fine entries), so one query can publish both
    levels.
    """
    check_multiple(coarse_seconds, fine_seconds)
    fine = outcomes.groupBy(_tumbling(time_col, fine_seconds).alias("_fw"), "true_label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    aggs = [F.sum("n").alias("n")]
    if keep_fine:
        parts = F.struct(F.col("_fw.start").alias("window_start"), F.col("_fw.end").alias("window_end"), F.col("n"))
        aggs.append(F.collect_list(parts).alias("fine"))
    coarse = fine.groupBy(F.window(F.col("_fw"), f"{int(coarse_seconds)} seconds").alias("_w"), "true_label", "prediction").agg(
        *aggs
    )
    if not keep_fine:
        return _flatten_window(coarse)
    return coarse.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "true_label",
        "prediction",
        "n",
        "fine",
    )


def fine_cells_of(chained: DataFrame) -> DataFrame:
    """The fine-window cells carried by ``chained_rollup_cells(..., keep_fine=True)``."""
    return chained.select("true_label", "prediction", F.inline("fine")).select(*CELL_COLUMNS)


def merge_cells(cells: DataFrame, keys: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Add matrices cell by cell over the union of their classes (absent cells count 0)."""
    return cells.groupBy(*keys, "true_label", "prediction").agg(F.sum("n").alias("n"))


def check_multiple(coarse_seconds: int, fine_seconds: int) -> None:
    if coarse_seconds <= 0 or fine_seconds <= 0 or coarse_seconds % fine_seconds:
        raise ValueError(f"window of {coarse_seconds} s is not a whole multiple of {fine_seconds} s")


def rollup_cells(cells: DataFrame, coarse_seconds: int = COARSE_WINDOW_SECONDS, fine_seconds: int = FINE_WINDOW_SECONDS) -> DataFrame:
    """Merge fine cells into the coarse window holding each fine window_start."""
    check_multiple(coarse_seconds, fine_seconds)
    summed = cells.groupBy(_tumbling("window_start", coarse_seconds).alias("_w"), "true_label", "prediction").agg(
        F.sum("n").alias("n")
    )
    return _flatten_window(summed)


def rollup_cascade(cells: DataFrame, levels: Sequence[int] = CASCADE_LEVELS) -> DataFrame:
    """Cells at several window lengths, each level merged from the level below.

    The first level is ``cells`` itself; the result is tagged with
    ``level_seconds``. Each level is a multiple of the one before it.
    """
    levels = list(levels)
    if not levels:
        raise ValueError("no levels")
    for fine, coarse in zip(levels, levels[1:]):
        check_multiple(coarse, fine)
    out = [cells.select(*CELL_COLUMNS).withColumn("level_seconds", F.lit(levels[0]))]
    below = cells.select(*CELL_COLUMNS)
    for fine, coarse in zip(levels, levels[1:]):
        below = rollup_cells(below, coarse, fine)
        out.append(below.withColumn("level_seconds", F.lit(coarse)))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select("level_seconds", *CELL_COLUMNS)


def window_matrices(cells: DataFrame, keys: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Fold each window's cells into ``map<true_label, map<prediction, n>>``.

    A window holds at most K x K cells, so the collected maps are bounded by
    the number of classes, not by the number of outcomes.
    """
    rows = cells.groupBy(*keys, "true_label").agg(
        F.map_from_entries(F.collect_list(F.struct("prediction", "n"))).alias("_row")
    )
    return rows.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("true_label", "_row"))).alias("confusion_matrix")
    )


def window_cell_arrays(cells: DataFrame, keys: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Each window's cells as one ``array<struct<true_label, prediction, n>>`` (bounded by K x K)."""
    return cells.groupBy(*keys).agg(
        F.collect_list(F.struct("true_label", "prediction", F.col("n").cast("long").alias("n"))).alias("cells")
    )


def encode_matrix_messages(matrices: DataFrame) -> DataFrame:
    """One JSON message per window: window bounds as exact ISO-8601 instants and the nested matrix."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    payload = F.struct(
        F.date_format(F.col("window_start"), fmt).alias("window_start"),
        F.date_format(F.col("window_end"), fmt).alias("window_end"),
        F.col("confusion_matrix"),
    )
    return matrices.select("window_start", F.to_json(payload).alias("value"))


def square_cells(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Zero-fill each row's parsed matrix to K x K over its classes.

    Works row by row on the ``cells`` and ``classes`` arrays of one message,
    so no shuffle is needed; the output is K x K rows per message by definition.
    A true label's cells are picked out once, before its row is filled.
    """
    own = F.filter("cells", lambda c: c["true_label"] == F.col("true_label")).alias("own")
    rows = df.where(F.size("cells") > 0).select(*keep, "cells", "classes", F.explode("classes").alias("true_label"))
    filled = rows.select(*keep, "true_label", own, "classes").select(
        *keep, "true_label", "own", F.explode("classes").alias("prediction")
    )
    written = F.filter("own", lambda c: c["prediction"] == F.col("prediction"))
    n = F.aggregate(written, F.lit(0).cast("long"), lambda acc, c: acc + c["n"])
    return filled.select(*keep, "true_label", "prediction", n.alias("n"))
