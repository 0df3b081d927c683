"""Giving every label to the sample it belongs to, however late it comes, and restating accuracy.

An as-of join finds the latest sample at or before a label. Ids recur, and one of them may
hold a large share of all rows, so rows are grouped by id and a short stretch of time. Within
a stretch, a window looks back for the latest sample. For labels that come before the first
sample of their stretch, the latest sample of each stretch (one row) is carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import window_start_of

HORIZON_SECONDS = 24 * 3600
STRETCH_SECONDS = 600


def distinct_samples(scored: DataFrame) -> DataFrame:
    """One row per id and time of the scored samples: the smallest offset stands for repeated ones."""
    first = F.min(F.struct("msg_offset", "prediction")).alias("first")
    return scored.groupBy("id", "time_stamp").agg(first).select("id", "time_stamp", "first.msg_offset", "first.prediction")


def latest_samples(
    samples: DataFrame, labels: DataFrame, horizon_seconds: int = HORIZON_SECONDS, stretch_seconds: int = STRETCH_SECONDS
) -> DataFrame:
    """Each label with the latest sample of its id from 0 to ``horizon_seconds`` before it, both ends inclusive.

    ``samples`` hold one row per id and time. Labels without such a sample vanish. Output: id, label_offset,
    label_time, true_label and the struct ``sample`` (time_stamp, msg_offset, prediction).
    """
    sample = F.struct("time_stamp", "msg_offset", "prediction")
    label = F.struct(F.col("msg_offset").alias("label_offset"), F.col("time_stamp").alias("label_time"), "true_label")
    rows = samples.select("id", "time_stamp", sample.alias("sample"), F.lit(None).cast(labels.select(label).schema[0].dataType).alias("label"))
    rows = rows.unionByName(labels.select("id", "time_stamp", F.lit(None).cast(rows.schema["sample"].dataType).alias("sample"), label.alias("label")))
    rows = rows.withColumn("stretch", window_start_of(F.col("time_stamp"), stretch_seconds))
    # at equal times the sample comes first, since a label may be issued at once
    so_far = Window.partitionBy("id", "stretch").orderBy("time_stamp", F.col("label").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumn("near", F.last("sample", ignorenulls=True).over(so_far)).where("label is not null")

    earlier = Window.partitionBy("id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("id", "stretch").agg(F.max("sample").alias("last"))
    carried = carried.select("id", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = near.join(carried, ["id", "stretch"]).select("id", "label.*", F.coalesce("near", "carried").alias("sample"))
    return found.where(F.col("sample.time_stamp") >= F.col("label_time") - F.expr(f"interval {int(horizon_seconds)} seconds"))


def final_outcomes(scored: DataFrame, labels: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """(time_stamp, prediction, true_label) of every sample with a label; the latest label counts, then the largest offset."""
    given = latest_samples(distinct_samples(scored), labels, horizon_seconds)
    last = F.max(F.struct("label_time", "label_offset", "true_label")).getField("true_label").alias("true_label")
    return given.groupBy("id", "sample").agg(last).select("sample.time_stamp", "sample.prediction", "true_label")


def restated_accuracy(live: DataFrame, final: DataFrame, window_seconds: int) -> DataFrame:
    """Outcomes and accuracy of every window as seen live and with final labels; an accuracy over no rows is null."""
    marked = live.select("time_stamp", "prediction", "true_label", F.lit(True).alias("live"))
    rows = marked.unionByName(final.withColumn("live", F.lit(False)))
    right = F.col("prediction").eqNullSafe(F.col("true_label"))
    counts = rows.groupBy(window_start_of(F.col("time_stamp"), window_seconds).alias("window_start")).agg(
        F.count_if("live").alias("n_live"), F.count_if(F.col("live") & right).alias("live_right"),
        F.count_if(~F.col("live")).alias("n_final"), F.count_if(~F.col("live") & right).alias("final_right"),
    )
    return counts.select(
        "window_start", (F.col("window_start") + F.expr(f"interval {int(window_seconds)} seconds")).alias("window_end"),
        "n_live", F.try_divide("live_right", "n_live").alias("live_accuracy"),
        "n_final", F.try_divide("final_right", "n_final").alias("final_accuracy"),
    )
