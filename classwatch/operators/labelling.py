"""Choosing which samples are worth labelling by hand: those whose two best classes score nearly alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import utc_day, window_start_of
from classwatch.operators.scoring import LinearModel

HORIZON_SECONDS = 24 * 3600


def with_margin(samples: DataFrame, model: LinearModel) -> DataFrame:
    """Append the prediction and ``margin``, the best class score minus the second best (null for a model of one class)."""
    scores = F.sort_array(F.array(*model.score_columns().values()), asc=False)
    return model.predict(samples, "prediction").withColumn("margin", F.get(scores, F.lit(0)) - F.get(scores, F.lit(1)))


def without_labels(samples: DataFrame, labels: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Samples whose id got no label from 0 to ``horizon_seconds`` after them, both ends inclusive.

    Time is cut into stretches as long as the horizon. A sample has a label in time if the last one
    of its own stretch isn't before it, or the first one of the next stretch is near enough. So one
    row per id and stretch decides, however many labels an id has.
    """
    horizon = F.expr(f"interval {int(horizon_seconds)} seconds")
    own = window_start_of(F.col("time_stamp"), horizon_seconds)
    last = F.struct(own.alias("stretch"), F.col("time_stamp").alias("last"), F.lit(None).cast("timestamp").alias("next"))
    first = F.struct((own - horizon).alias("stretch"), F.lit(None).cast("timestamp").alias("last"), F.col("time_stamp").alias("next"))
    known = labels.select("id", F.inline(F.array(last, first))).groupBy("id", "stretch").agg(
        F.max("last").alias("last_label"), F.min("next").alias("next_label")
    )
    labelled = (F.col("last_label") >= F.col("time_stamp")) | (F.col("next_label") <= F.col("time_stamp") + horizon)
    found = samples.withColumn("stretch", own).join(known, ["id", "stretch"], "left")
    return found.where(~F.coalesce(labelled, F.lit(False))).select(*samples.columns)


def least_certain(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` samples of each UTC day with the smallest margin, ties to the smallest offset.

    Samples of equal id and time count once. Every task keeps its own best ``k`` of a day before the shuffle.
    """
    one = F.min(F.struct("msg_offset", "prediction", "margin")).alias("one")
    single = scored.groupBy("id", "time_stamp").agg(one).select("id", "time_stamp", "one.*", utc_day(F.col("time_stamp")).alias("day"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy("margin", "msg_offset"))
    chosen = single.withColumn("rank", rank).where(F.col("rank") <= int(k))
    return chosen.select("day", F.col("rank").cast("long").alias("rank"), "msg_offset", "id", "time_stamp", "prediction", "margin")
