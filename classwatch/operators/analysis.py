"""Monitoring reports over outcomes: coverage, class mix, per-device and per-model accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import hour_start, utc_day


def accuracy_by(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Outcome counts and exact-match accuracy per group; counts combine map-side."""
    correct = (F.col("prediction") == F.col("true_label")).cast("long")
    agg = outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_outcomes"), F.coalesce(F.sum(correct), F.lit(0).cast("long")).alias("n_correct")
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_outcomes").cast("double")))


def daily_accuracy(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy per group and UTC day of the outcome time."""
    return accuracy_by(outcomes.withColumn("day", utc_day(F.col("time_stamp"))), [*keys, "day"])


def label_coverage(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hourly share of clean samples with at least one label pair.

    Samples and matched samples are counted apart, so only hourly totals are joined.
    """
    hour = hour_start(F.col("time_stamp")).alias("hour_start")
    counted = samples.groupBy(hour).agg(F.count(F.lit(1)).alias("n_samples"))
    matched = pairs.groupBy(hour).agg(F.count_distinct("sample_offset").alias("n_matched"))
    out = counted.join(matched, "hour_start", "left").fillna(0, "n_matched")
    return out.withColumn("matched_share", F.col("n_matched") / F.col("n_samples"))


def prediction_mix(outcomes: DataFrame) -> DataFrame:
    """Daily share of each class among true labels and among predictions."""
    day = utc_day(F.col("time_stamp"))
    roles = outcomes.select(
        day.alias("day"),
        F.explode(
            F.array(
                F.struct(F.col("true_label").alias("class_label"), F.lit(1).alias("t"), F.lit(0).alias("p")),
                F.struct(F.col("prediction").alias("class_label"), F.lit(0).alias("t"), F.lit(1).alias("p")),
            )
        ).alias("r"),
    )
    per_class = roles.groupBy("day", "r.class_label").agg(
        F.sum("r.t").cast("long").alias("n_true"), F.sum("r.p").cast("long").alias("n_predicted")
    )
    # every outcome has one true label, so a day's outcomes are the sum over its classes
    out = per_class.withColumn("_n", F.sum("n_true").over(Window.partitionBy("day")))
    return out.select(
        "day",
        "class_label",
        "n_true",
        "n_predicted",
        (F.col("n_true") / F.col("_n")).alias("true_share"),
        (F.col("n_predicted") / F.col("_n")).alias("predicted_share"),
    )


def feature_drift(outcomes: DataFrame, features: list[str]) -> DataFrame:
    """Daily mean and spread of every feature per true class, with the shift from the class's first day.

    Aggregates once per (day, class) with one mean and standard deviation per
    feature (combinable, so busy classes shuffle one partial row per task),
    then unpivots the small per-day table. ``z_shift`` is the day's mean minus
    the first day's mean, in units of the first day's standard deviation.
    """
    def q(f: str):
        return F.col(f"`{f}`")

    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(q(f)).alias(f"_m{i}"), F.stddev_samp(q(f)).alias(f"_s{i}")]
    daily = outcomes.groupBy(utc_day(F.col("time_stamp")).alias("day"), F.col("true_label").alias("class_label")).agg(*aggs)
    long = daily.select(
        "day",
        "class_label",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"))
                    for i, f in enumerate(features)
                ]
            )
        ).alias("f"),
    ).select("day", "class_label", "f.feature", "n", "f.mean", "f.stddev")
    first = Window.partitionBy("class_label", "feature").orderBy("day")
    ref_mean = F.first("mean").over(first)
    ref_std = F.first("stddev").over(first)
    return long.withColumn("z_shift", F.try_divide(F.col("mean") - ref_mean, ref_std))


def publish_latency(messages: DataFrame, stage: str, accuracy: int = 10_000) -> DataFrame:
    """Daily delay from window end to publication (broker_ts) of matrix messages, in seconds.

    Negative delays mean a partial was published before its window ended (a
    micro-batch that closes early). Quantiles are approximate sketches with
    rank error about 1 / ``accuracy``; counts and extremes are exact.
    """
    delay = (F.unix_micros("broker_ts") - F.unix_micros("window_end")).cast("double") / 1e6
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = messages.groupBy(utc_day(F.col("window_end")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"), q.alias("_q"), F.max(delay).alias("delay_max")
    )
    return agg.select(
        F.lit(stage).alias("stage"),
        "day",
        "n_messages",
        F.col("_q")[0].alias("delay_p50"),
        F.col("_q")[1].alias("delay_p90"),
        F.col("_q")[2].alias("delay_p99"),
        "delay_max",
    )
