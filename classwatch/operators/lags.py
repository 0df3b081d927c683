"""How far labels lag behind the samples of the same id.

An id may recur so often that its pairs of samples and labels can't be listed. Labels
are numbered by time within their id instead, so the labels in reach of a sample are a
range of numbers. The range gives the exact count, and evenly spaced labels of it stand
for their neighbours. Numbers come from counts per minute, so a busy id is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import MICROS_PER_SECOND, utc_day
from classwatch.sources.sinks import publish

#: Labels looked up per sample, at most; a quantile's rank is off by less than 1 / POINTS of all pairs.
POINTS = 500
QUANTILES = {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}


def number_labels(samples: DataFrame, labels: DataFrame, horizon_seconds: float) -> DataFrame:
    """Labels and both ends of every sample's reach, with the number of the id's labels up to there.

    ``kind`` is 0 for the start of a reach, 1 for a label and 2 for the end of a reach,
    which is also their order at equal times: both ends are inclusive.
    """
    horizon = int(horizon_seconds * MICROS_PER_SECOND)
    time = F.unix_micros("time_stamp")
    ends = F.array(*[F.struct((time + shift).alias("at"), F.lit(kind).alias("kind")) for shift, kind in ((-horizon, 0), (horizon, 2))])
    reach = samples.select("id", F.col("msg_offset").alias("sample"), time.alias("sample_time"), F.inline(ends))
    marks = reach.unionByName(labels.select("id", time.alias("at"), F.lit(1).alias("kind")), allowMissingColumns=True)
    marks = marks.withColumn("minute", F.floor(F.col("at") / (60 * MICROS_PER_SECOND)))
    marks = publish(samples.sparkSession, marks, "lag-marks")

    is_label = (F.col("kind") == 1).cast("long")
    earlier = Window.partitionBy("id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = marks.groupBy("id", "minute").agg(F.sum(is_label).alias("n"))
    minutes = minutes.select("id", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("id", "minute").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = marks.withColumn("within", F.sum(is_label).over(so_far)).join(minutes, ["id", "minute"])
    counted = counted.withColumn("number", F.col("before") + F.col("within")).drop("minute", "before", "within")
    return publish(samples.sparkSession, counted, "lag-numbers")


def weighted_lags(numbered: DataFrame) -> DataFrame:
    """(day, lag, n): lags in microseconds with the number of pairs that each stands for."""
    reach = numbered.where("kind != 1").groupBy("sample", "id", "sample_time")
    reach = reach.agg(F.min("number").alias("low"), F.max("number").alias("high")).where("high > low")
    step = F.ceil((F.col("high") - F.col("low")) / POINTS)
    points = reach.select("*", step.alias("step"), F.explode(F.sequence("low", F.col("high") - 1, step)).alias("from"))
    points = points.withColumn("n", F.least("step", F.col("high") - F.col("from")))
    points = points.withColumn("number", F.expr("`from` + 1 + (n - 1) div 2"))
    labels = numbered.where("kind = 1").select("id", "number", "at")
    day = utc_day(F.timestamp_micros("sample_time")).alias("day")
    lag = (F.col("at") - F.col("sample_time")).alias("lag")
    return points.join(labels, ["id", "number"]).groupBy(day, lag).agg(F.sum("n").alias("n"))


def daily_quantiles(lags: DataFrame) -> DataFrame:
    """Pair counts and lag quantiles in seconds per day, from (day, lag, n).

    The second that holds a quantile is found first, then the lag within that second,
    so no task orders more rows than a day's reach has seconds or a second microseconds.
    """
    lags = lags.withColumn("second", F.floor(F.col("lag") / MICROS_PER_SECOND))
    day = Window.partitionBy("day")
    up_to = F.sum("n").over(day.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    seconds = lags.groupBy("day", "second").agg(F.sum("n").alias("n"))
    seconds = seconds.select("day", "second", "n", up_to.alias("up_to"), F.sum("n").over(day).alias("n_pairs"))
    wanted = seconds.select("*", F.explode(F.array(*[F.lit(q) for q in QUANTILES.values()])).alias("q"))
    wanted = wanted.withColumn("rank", F.ceil(F.col("q") * F.col("n_pairs")) - F.col("up_to") + F.col("n"))
    wanted = wanted.where("rank between 1 and n").select("day", "second", "n_pairs", "q", "rank")

    order = Window.partitionBy("day", "q").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    inside = lags.join(wanted, ["day", "second"]).withColumn("up_to", F.sum("n").over(order)).where("up_to >= rank")

    def quantile(name: str) -> Column:
        return (F.min(F.when(F.col("q") == QUANTILES[name], F.col("lag"))) / MICROS_PER_SECOND).alias(name)

    return inside.groupBy("day", "n_pairs").agg(*[quantile(name) for name in QUANTILES])


def lag_quantiles(samples: DataFrame, labels: DataFrame, horizon_seconds: float) -> DataFrame:
    """Exact pair counts and approximate lag quantiles (seconds) per UTC day of the sample.

    A pair is a sample and a label with equal id at most ``horizon_seconds`` apart, in
    either order. Days without pairs have no row.
    """
    lags = weighted_lags(number_labels(samples, labels, horizon_seconds))
    return daily_quantiles(publish(samples.sparkSession, lags, "lags"))
