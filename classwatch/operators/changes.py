"""How accuracy moves over time: the hour since when it changed, and windows that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import hour_start, window_start_of
from classwatch.operators.confusion import FINE_WINDOW_SECONDS, check_multiple

LEAST_GAIN = 1e-9


def counts_by(outcomes: DataFrame, start: Column, name: str) -> DataFrame:
    """Outcomes and right predictions per true label and time slot; only these counts go on."""
    right = F.count_if(F.col("prediction").eqNullSafe(F.col("true_label")))
    return outcomes.groupBy("true_label", start.alias(name)).agg(F.count("*").alias("n"), right.alias("k"))


def log_likelihood(n: Column, k: Column) -> Column:
    """Log-likelihood of ``k`` right ones among ``n`` at their own share; 0 ln 0 counts as 0."""
    part = lambda x: F.when(x > 0, x * F.ln(x / n)).otherwise(0.0)
    return part(k) + part(n - k)


def change_points(outcomes: DataFrame) -> DataFrame:
    """For each true label, the hour that best splits its outcomes into two accuracies.

    Every hour with outcomes but the first is a possible split. The split with the largest gain in likelihood
    counts, the earliest of equal ones. Without a gain, ``before`` covers all outcomes.
    """
    hourly = counts_by(outcomes, hour_start(F.col("time_stamp")), "hour")
    label, n, k = Window.partitionBy("true_label"), F.col("n"), F.col("k")
    before = label.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    split = hourly.select(
        "true_label", "hour", F.sum(n).over(before).alias("n1"), F.sum(k).over(before).alias("k1"), F.sum(n).over(label).alias("n"), F.sum(k).over(label).alias("k")
    )
    rest = (n - F.col("n1"), k - F.col("k1"))
    gain = log_likelihood(F.col("n1"), F.col("k1")) + log_likelihood(*rest) - log_likelihood(n, k)
    scored = split.withColumn("gain", F.when(F.col("n1").isNotNull(), gain).otherwise(0.0))
    # gains that differ by rounding alone are equal
    best = scored.withColumn("best", F.max("gain").over(label)).where(f"gain >= best - {LEAST_GAIN}")
    chosen = best.groupBy("true_label").agg(F.min(F.struct("hour", "n1", "k1", "n", "k", "gain", "best")).alias("c")).select("true_label", "c.*")
    changed = F.col("best") > LEAST_GAIN
    return chosen.select(
        "true_label",
        F.when(changed, F.col("hour")).alias("changed_at"),
        F.when(changed, F.col("n1")).otherwise(n).alias("n_before"),
        F.when(changed, F.try_divide("k1", "n1")).otherwise(F.try_divide(k, n)).alias("accuracy_before"),
        F.when(changed, rest[0]).otherwise(0).alias("n_after"),
        F.when(changed, F.try_divide(rest[1], rest[0])).alias("accuracy_after"),
        F.when(changed, F.col("gain")).otherwise(0.0).alias("gain"),
    )


def check_sliding(length_seconds: int, step_seconds: int) -> None:
    check_multiple(length_seconds, step_seconds)
    check_multiple(step_seconds, FINE_WINDOW_SECONDS)


def sliding_accuracy(outcomes: DataFrame, length_seconds: int, step_seconds: int) -> DataFrame:
    """Accuracy per true label in windows of ``length_seconds`` that start every ``step_seconds``.

    Outcomes are counted once, by step; the windows that overlap add these counts up.
    """
    check_sliding(length_seconds, step_seconds)
    steps = counts_by(outcomes, window_start_of(F.col("time_stamp"), step_seconds), "step")
    back = F.explode(F.sequence(F.lit(0), F.lit(length_seconds - step_seconds), F.lit(step_seconds)))
    placed = steps.select("true_label", "n", "k", "step", back.alias("back"))
    start = F.timestamp_micros(F.unix_micros("step") - F.col("back").cast("long") * 1_000_000)
    summed = placed.groupBy(start.alias("window_start"), "true_label").agg(F.sum("n").alias("n_outcomes"), F.sum("k").alias("n_correct"))
    end = F.col("window_start") + F.expr(f"interval {int(length_seconds)} seconds")
    return summed.select("window_start", end.alias("window_end"), "true_label", "n_outcomes", "n_correct", (F.col("n_correct") / F.col("n_outcomes")).alias("accuracy"))
