"""How far live feature values are from those a model was trained on.

The distance is the largest difference between the two cumulative distributions. It can only be
reached at a live value or just below one, so these are the points compared. Equal values are
counted together first. Running counts are taken within value ranges of similar size and added up
over the ranges, so that no task sorts all values of a feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 100


def feature_values(df: DataFrame, features: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """How often each value of each feature occurs (``keys``, feature, value, n); ``features`` maps columns to names, nulls are left out."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"`{c}`").alias("value")) for c, name in features.items()])
    return df.select(*keys, F.inline(pairs)).where("value is not null").groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def running_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    """Append ``total`` and ``upto``, the number of values of the same ``keys`` that are at most this one. Needs a ``range`` column."""
    ranges = values.groupBy(*keys, "range").agg(F.sum("n").alias("inside"))
    of_keys = Window.partitionBy(*keys)
    ranges = ranges.select(
        *keys, "range", F.sum("inside").over(of_keys).alias("total"),
        (F.sum("inside").over(of_keys.orderBy("range")) - F.col("inside")).alias("earlier"),
    )
    within = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return values.withColumn("within", within).join(ranges, [*keys, "range"]).withColumn("upto", F.col("earlier") + F.col("within")).drop("earlier", "within")


def distribution_distance(live: DataFrame, training: DataFrame) -> DataFrame:
    """Distance per day and feature; ``live`` is keyed by day. It is null for a feature without training values."""
    points = live.select("feature", "value", F.lit(0).cast("long").alias("n")).distinct().unionByName(training)
    points = points.groupBy("feature", "value").agg(F.sum("n").alias("n"))
    steps = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    limits = F.broadcast(points.groupBy("feature").agg(F.percentile_approx("value", steps, F.lit(10 * RANGES)).alias("limits")))  # a row a feature

    def ranged(values: DataFrame) -> DataFrame:
        return values.join(limits, "feature").withColumn("range", F.expr("size(filter(limits, x -> x < value))")).drop("limits")

    trained = running_counts(ranged(points), ["feature"]).select(
        "feature", "value", F.col("total").alias("n_training"), F.col("upto").alias("t_upto"), (F.col("upto") - F.col("n")).alias("t_below")
    )
    both = running_counts(ranged(live), ["day", "feature"]).join(trained, ["feature", "value"])
    at = F.abs(F.col("upto") / F.col("total") - F.try_divide("t_upto", "n_training"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("total") - F.try_divide("t_below", "n_training"))
    return both.groupBy("day", "feature").agg(
        F.max("total").alias("n_live"), F.max("n_training").alias("n_training"), F.max(F.greatest(at, below)).alias("distance")
    )
