"""Fitting the classifiers the monitor scores with.

Linear training uses Spark MLlib's multinomial logistic regression, so the fit is
distributed over the dataset; the result is written in the coefficient-table
layout (one intercept and one weight per feature and class) that scoring
compiles into column expressions. The Gaussian classifier needs one
aggregation per class and is saved as a model file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.operators.scoring import INTERCEPT, GaussianClassifier

TRAINING_CLASSES = ("1", "2", "3")


def usable_records(dataset: DataFrame, features: Sequence[str], classes: Sequence[str] = TRAINING_CLASSES) -> DataFrame:
    cond = F.col("target").isin(list(classes))
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return dataset.where(cond)


def fit_linear_classifier(
    spark: SparkSession,
    usable: DataFrame,
    features: Sequence[str],
    model_features: Sequence[str],
    model_id: str,
    classes: Sequence[str] = TRAINING_CLASSES,
    reg_param: float = 1e-4,
    max_iter: int = 200,
) -> DataFrame:
    """Fit one linear score per class and return it as a coefficient table.

    ``features`` are the dataset's column names and ``model_features`` the
    names to write (as samples carry them). The class index follows the order
    of ``classes``.
    """
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("target")) - 1
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        usable.withColumn("_y", index.cast("double"))
    )
    lr = LogisticRegression(
        featuresCol="_x", labelCol="_y", family="multinomial", regParam=reg_param, maxIter=max_iter, standardization=True
    )
    fitted = lr.fit(assembled)
    weights = fitted.coefficientMatrix.toArray()
    intercepts = fitted.interceptVector.toArray()
    rows = []
    for ci, c in enumerate(classes):
        rows.append((model_id, c, INTERCEPT, float(intercepts[ci])))
        for fi, f in enumerate(model_features):
            rows.append((model_id, c, f, float(weights[ci][fi])))
    table = spark.createDataFrame(rows, "model_id string, class_label string, feature string, weight double")
    return table.withColumn("coef_id", F.monotonically_increasing_id()).select(
        "coef_id", "model_id", "class_label", "feature", "weight"
    )


def fit_gaussian_classifier(usable: DataFrame, features: Sequence[str], model_features: Sequence[str]) -> GaussianClassifier:
    """Mean and standard deviation of every feature within every class of ``target``, from one aggregation.

    A feature with a single value in some class tells nothing there and is left out for all classes.
    """
    stats = [F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("deviation"), (F.min(f) < F.max(f)).alias("varies")).alias(f"_{i}") for i, f in enumerate(features)]
    rows = usable.groupBy("target").agg(F.count("*").alias("n"), *stats).orderBy("target").collect()  # one row for each class
    if not rows:
        raise ValueError("no usable rows to fit a classifier on")
    kept = [i for i in range(len(features)) if all(r[f"_{i}"]["varies"] for r in rows)]
    total = sum(r["n"] for r in rows)
    table = lambda name: [[r[f"_{i}"][name] for i in kept] for r in rows]
    return GaussianClassifier(
        [r["target"] for r in rows], [model_features[i] for i in kept], [r["n"] / total for r in rows], table("mean"), table("deviation")
    )


def refit_on_outcomes(spark: SparkSession, pairs: DataFrame, features: Sequence[str], cutoff: str, model_id: str) -> DataFrame:
    """Fit a linear classifier on pairs labelled before ``cutoff``, with every true label among them as a class.

    ``cutoff`` is a timestamp with zone. Features of very different ranges are fine, since the fit scales them.
    """
    known = pairs.where(F.col("label_time") < F.lit(cutoff).cast("timestamp")).withColumnRenamed("true_label", "target")
    known = known.select("target", *[F.col(f"`{f}`").alias(f"_{i}") for i, f in enumerate(features)])
    classes = sorted(r["target"] for r in known.select("target").distinct().collect())  # the columns of the model
    if not classes:
        raise ValueError(f"no labelled outcomes before {cutoff}")
    return fit_linear_classifier(spark, known, [f"_{i}" for i in range(len(features))], features, model_id, classes)
