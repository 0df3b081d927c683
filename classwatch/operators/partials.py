"""Partial confusion matrices as published per micro-batch: replays, extents, late drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from classwatch.functions.times import window_start_of

PARTIAL_KEY = ["query_id", "batch_id", "window_start"]


def dedupe_replayed(partials: DataFrame, key: list[str] = PARTIAL_KEY) -> DataFrame:
    """Keep the earliest-offset copy of each partial identified by ``key``.

    ``min_by`` aggregates partially on the map side, so a batch replayed many
    times shuffles one candidate row per task instead of every copy.
    """
    others = [c for c in partials.columns if c not in key and c != "msg_offset"]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("msg_offset"))
    out = partials.groupBy(*key).agg(F.min("msg_offset").alias("msg_offset"), best.alias("_row"))
    return out.select(*key, "msg_offset", *[F.col(f"_row.{c}").alias(c) for c in others])


def batch_extent(partials: DataFrame) -> DataFrame:
    """Per (query_id, batch_id): windows published, outcomes counted and time span covered.

    Needs a ``cells`` array column (null for unusable matrices).
    """
    total = F.coalesce(F.aggregate("cells", F.lit(0).cast("long"), lambda a, c: a + c["n"]), F.lit(0).cast("long"))
    return partials.groupBy("query_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sum(total).alias("n_outcomes"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
    )


def class_first_seen(cells: DataFrame) -> DataFrame:
    """When each label first appeared as a true label and as a prediction (cells with n > 0).

    Reduced to one row per (label, role, window) first, then aggregated per
    label with combinable aggregates only, so a label present in every window
    never needs a distinct-count over raw rows.
    """
    live = cells.where(F.col("n") > 0)
    roles = live.select(
        F.explode(
            F.array(
                F.struct(F.col("true_label").alias("class_label"), F.lit(True).alias("is_true"), F.col("n").alias("n")),
                F.struct(F.col("prediction").alias("class_label"), F.lit(False).alias("is_true"), F.lit(0).cast("long").alias("n")),
            )
        ).alias("r"),
        "window_start",
    ).select("r.*", "window_start")
    per_window = roles.groupBy("class_label", "is_true", "window_start").agg(F.sum("n").alias("n"))
    t = F.col("is_true")
    return per_window.groupBy("class_label").agg(
        F.min(F.when(t, F.col("window_start"))).alias("first_true"),
        F.min(F.when(~t, F.col("window_start"))).alias("first_predicted"),
        F.count(F.when(t, 1)).alias("n_windows_true"),
        F.count(F.when(~t, 1)).alias("n_windows_predicted"),
        F.coalesce(F.sum(F.when(t, F.col("n"))), F.lit(0).cast("long")).alias("n_true"),
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, chunk_size: int = 1_000_000) -> DataFrame:
    """Append ``max_before``: the largest ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer (a log offset). Rows are split into
    chunks of ``chunk_size`` consecutive offsets, so one window partition
    never holds more than ``chunk_size`` rows; each chunk's running maximum is
    combined with the maximum of all earlier chunks, taken from a small
    per-chunk table (one row per chunk).
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_size)))
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    prior = per_chunk.select(
        "_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
    )
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_max", F.max(value_col).over(inside))
    joined = local.join(prior, "_chunk", "left")
    return joined.withColumn("max_before", F.greatest("_local_max", "_prior_max")).drop(
        "_chunk", "_local_max", "_prior_max"
    )


def late_drops(messages: DataFrame, coarse_seconds: int = 300, chunk_size: int = 1_000_000) -> DataFrame:
    """Which partials a zero-delay rollup drops when messages arrive one per trigger.

    The watermark seen by a message is the largest window_start among all
    messages with a smaller offset; the message is dropped when its coarse
    window ends at or before that watermark.
    """
    marked = running_max_before(messages.select("msg_offset", "window_start"), "msg_offset", "window_start", chunk_size)
    coarse_start = window_start_of(F.col("window_start"), coarse_seconds)
    coarse_end = coarse_start + F.expr(f"INTERVAL {int(coarse_seconds)} SECONDS")
    return marked.select(
        "msg_offset",
        coarse_start.alias("coarse_start"),
        F.coalesce(coarse_end <= F.col("max_before"), F.lit(False)).alias("dropped"),
    )
