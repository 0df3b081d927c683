"""Scoring samples with a model.

A linear classifier given as a coefficient table is compiled into Spark column
expressions (one score per class, argmax with ties to the smallest label), so
scoring stays inside whole-stage code generation with no Python on executors.
Arbitrary models with a ``predict(pandas.DataFrame)`` method are shipped to
the workers once and applied through an iterator pandas UDF.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.functions.labels import normalize_label
from classwatch.sources.messages import FEATURES, q

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """One linear score per class: intercept + sum of weight x feature."""

    model_id: str
    classes: tuple[str, ...]
    intercepts: dict[str, float]
    weights: dict[str, dict[str, float]]

    @classmethod
    def from_coefficients(cls, coefficients: DataFrame, model_id: str) -> LinearModel:
        rows = coefficients.where(F.col("model_id") == model_id).select("class_label", "feature", "weight")
        intercepts: dict[str, float] = {}
        weights: dict[str, dict[str, float]] = {}
        for r in rows.collect():
            if r["feature"] == INTERCEPT:
                intercepts[r["class_label"]] = intercepts.get(r["class_label"], 0.0) + r["weight"]
            else:
                per_class = weights.setdefault(r["class_label"], {})
                per_class[r["feature"]] = per_class.get(r["feature"], 0.0) + r["weight"]
        classes = tuple(sorted(set(intercepts) | set(weights)))
        return cls(model_id, classes, intercepts, weights)

    @property
    def features(self) -> list[str]:
        used = {f for w in self.weights.values() for f in w}
        return [f for f in FEATURES if f in used] + sorted(used - set(FEATURES))

    def score_columns(self) -> dict[str, Column]:
        out = {}
        for c in self.classes:
            expr = F.lit(self.intercepts.get(c, 0.0))
            weights = self.weights.get(c, {})
            for f in self.features:
                if f in weights:
                    expr = expr + F.lit(weights[f]) * q(f)
            out[c] = expr
        return out

    def best(self) -> Column:
        """Struct (score, tie, label) of the winning class; ties go to the smallest label."""
        cols = self.score_columns()
        candidates = [
            F.struct(s.alias("score"), F.lit(-i).alias("tie"), F.lit(c).alias("label"))
            for i, (c, s) in enumerate(sorted(cols.items()))
        ]
        if not candidates:
            return F.lit(None).cast("struct<score:double,tie:int,label:string>")
        return candidates[0] if len(candidates) == 1 else F.greatest(*candidates)

    def predict(self, samples: DataFrame, prediction_col: str = "prediction", score_col: str | None = None) -> DataFrame:
        best = self.best()
        cols = {prediction_col: best["label"]}
        if score_col:
            cols[score_col] = best["score"]
        return samples.withColumns(cols)

    def to_numpy(self) -> NumpyLinearClassifier:
        feats = self.features
        w = np.array([[self.weights.get(c, {}).get(f, 0.0) for f in feats] for c in self.classes])
        b = np.array([self.intercepts.get(c, 0.0) for c in self.classes])
        return NumpyLinearClassifier(list(self.classes), feats, w, b)


def model_ids(coefficients: DataFrame) -> list[str]:
    """Distinct model ids of a coefficient table."""
    return sorted(r["model_id"] for r in coefficients.select("model_id").distinct().collect())


def score_linear(samples: DataFrame, coefficients: DataFrame, model_id: str) -> DataFrame:
    """Append ``prediction`` and ``score``; an unknown model_id gives no rows."""
    model = LinearModel.from_coefficients(coefficients, model_id)
    if not model.classes:
        empty = {"prediction": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}
        return samples.withColumns(empty).where(F.lit(False))
    return model.predict(samples, "prediction", "score")


class NumpyLinearClassifier:
    """A picklable model with ``predict(pandas.DataFrame)``, standing for any shipped artifact."""

    def __init__(self, classes: list[str], features: list[str], weights: np.ndarray, intercepts: np.ndarray):
        self.classes = list(classes)
        self.features = list(features)
        self.weights = np.asarray(weights, dtype=float)
        self.intercepts = np.asarray(intercepts, dtype=float)

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        x = frame[self.features].to_numpy(dtype=float)
        scores = x @ self.weights.T + self.intercepts
        # argmax returns the first maximum; classes are sorted, so ties go to the smallest label
        return np.asarray(self.classes, dtype=object)[np.argmax(scores, axis=1)]


class GaussianClassifier:
    """Naive Bayes with a normal distribution per class and feature; ties go to the smallest label."""

    def __init__(self, classes: list[str], features: list[str], shares: np.ndarray, means: np.ndarray, deviations: np.ndarray):
        self.classes, self.features = list(classes), list(features)
        self.shares, self.means, self.deviations = (np.asarray(x, dtype=float) for x in (shares, means, deviations))

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        x = frame[self.features].to_numpy(dtype=float)
        scores = [
            np.log(q) - (np.log(d) + (x - m) ** 2 / (2 * d**2)).sum(axis=1)
            for q, m, d in zip(self.shares, self.means, self.deviations)
        ]
        return np.asarray(self.classes, dtype=object)[np.argmax(scores, axis=0)]


def save_model(spark: SparkSession, model: object, path: str) -> str:
    """Write a picklable model to a new file on any storage that Spark can write to; returns ``path``."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(pickle.dumps(model)))
    finally:
        out.close()
    return path


class SavedModel:
    """A pickled model file, opened on the worker that first predicts with it.

    A pickle runs code when it is opened: load only files from a trusted writer.
    """

    def __init__(self, payload: bytes):
        self.payload = payload
        self._model = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Read the file from wherever Spark can read."""
        return cls(bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))

    def __reduce__(self):
        return SavedModel, (self.payload,)

    def predict(self, features: pd.DataFrame):
        if self._model is None:
            self._model = pickle.loads(self.payload)
        return self._model.predict(features)


@dataclass(frozen=True)
class ShippedModel:
    """Any shipped model in the place of a ``LinearModel``, in batch jobs and streams alike."""

    shipped: Broadcast | _Shipped
    features: tuple[str, ...] = tuple(FEATURES)

    def predict(self, samples: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        return score_shipped_model(samples, self.shipped, list(self.features), prediction_col)


@dataclass(frozen=True)
class _Shipped:
    """Stands in for a broadcast variable where a session has none (Spark Connect)."""

    value: object


def ship_model(spark: SparkSession, model: object) -> Broadcast | _Shipped:
    """Ship a picklable model to every worker once, as a broadcast variable.

    The serialized model is bounded by its own size, not by the data; the
    workers deserialize it once per Python process and reuse it. Without a
    SparkContext the model travels inside the UDF instead.
    """
    try:
        return spark.sparkContext.broadcast(model)
    except Exception:
        return _Shipped(model)


def score_shipped_model(
    samples: DataFrame, shipped: Broadcast | _Shipped, features: list[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Append ``prediction`` from a shipped model through an iterator pandas UDF.

    Only the feature columns cross to Python, in Arrow batches; the model is
    read from the broadcast once per task and reused for every batch.
    """

    @F.pandas_udf("string")
    def _predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = shipped.value
        for batch in batches:
            batch.columns = features
            yield pd.Series(model.predict(batch), dtype=object).astype(str)

    # models may answer with numbers (1, 1.0); class keys are normalized like true labels
    raw = _predict(F.struct(*[q(f).alias(f) for f in features]))
    return samples.withColumn(prediction_col, normalize_label(raw))
