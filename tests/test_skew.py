"""The distance between live and training values, against direct comparison at every value."""

import os

import numpy as np
import pytest

from classwatch.functions.times import utc_day
from classwatch.operators.skew import distribution_distance, feature_values
from classwatch.plans import batch
from classwatch.sources.labelled import DATASET_FEATURES
from classwatch.sources.messages import FEATURES


def distance(live, training):
    points = np.concatenate([live, training])
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    return np.abs(share(live) - share(training)).max()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distance_of_every_day_and_feature(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    samples = batch.ingest_samples(spark, tables_dir).withColumn("day", utc_day("time_stamp")).toPandas()
    records = batch.load_labelled_dataset(spark, tables_dir).toPandas()
    rows = {(r.day, r.feature): r for r in batch.training_serving_skew(spark, tables_dir).collect()}
    assert len(rows) == samples["day"].nunique() * len(FEATURES)
    for day, of_day in samples.groupby("day"):
        for feature, column in zip(FEATURES, DATASET_FEATURES):
            training, row = records[column].dropna().to_numpy(dtype=float), rows[day, feature]
            assert (row.n_live, row.n_training) == (len(of_day), len(training))
            assert row.distance == pytest.approx(distance(of_day[feature].to_numpy(dtype=float), training), abs=1e-12)


def test_equal_apart_and_missing_values(spark):
    live = spark.createDataFrame([(1, 1.0, 1.0, 1.0), (1, 2.0, 2.0, 2.0), (2, 2.0, 9.0, 0.0)], "day int, a double, b double, c double")
    training = spark.createDataFrame([(1.0, 5.0, None), (2.0, 6.0, None)], "a double, b double, c double")
    names = {"a": "a", "b": "b", "c": "c"}
    rows = distribution_distance(feature_values(live, names, ["day"]), feature_values(training, names)).collect()
    assert {(r.day, r.feature): (r.n_training, r.distance) for r in rows} == {
        (1, "a"): (2, 0.0), (2, "a"): (2, 0.5), (1, "b"): (2, 1.0), (2, "b"): (2, 1.0), (1, "c"): (0, None), (2, "c"): (0, None),
    }
