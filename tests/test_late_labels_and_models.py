"""Late labels, accuracy changes and fitted models on small tables made up for these tests."""

import datetime as dt
import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from classwatch.operators import changes, restatement
from classwatch.operators.scoring import GaussianClassifier
from classwatch.operators.training import fit_gaussian_classifier, refit_on_outcomes
from tests.util import UTC

START = dt.datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_each_label_goes_to_its_latest_earlier_sample(spark):
    """One id has most rows, and times meet the borders of stretches and of the horizon."""
    random = Random(4)
    day, ids = 24 * 3600, ["hot"] * 6 + ["a", "b"]
    samples = {(random.choice(ids), random.randrange(0, 3 * day, 300)): n for n in range(400)}
    samples |= {("edge", 0): 1000, ("edge", 600): 1001}
    labels = [(random.choice([*ids, "unknown"]), random.randrange(-900, 4 * day, 150)) for _ in range(600)]
    labels += [("edge", 0), ("edge", 599), ("edge", 600), ("edge", 600 + day), ("edge", 601 + day), ("edge", -1)]
    s = spark.createDataFrame([(n, i, at(t), "1") for (i, t), n in samples.items()], "msg_offset long, id string, time_stamp timestamp, prediction string")
    lab = spark.createDataFrame([(n, i, at(t), "1") for n, (i, t) in enumerate(labels)], "msg_offset long, id string, time_stamp timestamp, true_label string")
    found = {r.label_offset: r.sample.msg_offset for r in restatement.latest_samples(s, lab).collect()}
    expected = {}
    for n, (i, t) in enumerate(labels):
        earlier = [x for j, x in samples if j == i and t - day <= x <= t]
        if earlier:
            expected[n] = samples[i, max(earlier)]
    assert found == expected and len(expected) > 300


def test_the_last_label_counts(spark):
    s = [(5, "a", at(0), "1"), (3, "a", at(0), "2"), (6, "b", at(10), "1")]
    lab = [(1, "a", at(5), "1"), (2, "a", at(900), "3"), (3, "a", at(900), "2"), (4, "b", at(5), "1")]
    s = spark.createDataFrame(s, "msg_offset long, id string, time_stamp timestamp, prediction string")
    lab = spark.createDataFrame(lab, "msg_offset long, id string, time_stamp timestamp, true_label string")
    final = restatement.final_outcomes(s, lab)
    assert [(r.prediction, r.true_label) for r in final.collect()] == [("2", "2")]
    live = spark.createDataFrame([(at(400), "1", "2")], "time_stamp timestamp, prediction string, true_label string")
    rows = restatement.restated_accuracy(live, final, 300).orderBy("window_start").collect()
    assert [tuple(r)[2:] for r in rows] == [(0, None, 1, 1.0), (1, 0.0, 0, None)]


def test_change_points(spark):
    hours = {"a": "1110 1111 0001 0000", "b": "11 11 11", "c": "0", "d": "1 0 1 0"}
    rows = [(at(3600 * (2 * h) + i), "x" if ok == "1" else None, "x", label) for label, t in hours.items() for h, part in enumerate(t.split()) for i, ok in enumerate(part)]
    frame = spark.createDataFrame(rows, "time_stamp timestamp, prediction string, x string, true_label string")
    frame = frame.withColumn("prediction", F.when(F.col("prediction") == "x", F.col("true_label")))
    found = {r.true_label: r for r in changes.change_points(frame).collect()}
    a, b, d = found["a"], found["b"], found["d"]
    assert a.changed_at == at(4 * 3600).replace(tzinfo=None) and (a.n_before, a.n_after) == (8, 8)
    assert (a.accuracy_before, a.accuracy_after) == (7 / 8, 1 / 8)
    assert math.isclose(a.gain, 2 * (7 * math.log(7 / 8) + math.log(1 / 8)) - 16 * math.log(1 / 2))
    assert tuple(b)[1:] == (None, 6, 1.0, 0, None, 0.0) and tuple(found["c"])[1:] == (None, 1, 0.0, 0, None, 0.0)
    assert d.changed_at == at(2 * 3600).replace(tzinfo=None)  # as good as the last split, but earlier


def test_windows_must_fit_each_other(spark):
    for length, step in ((3600, 90), (3500, 300), (0, 60)):
        with pytest.raises(ValueError):
            changes.sliding_accuracy(spark.range(0), length, step)


def test_gaussian_classifier(spark):
    random = np.random.default_rng(2)
    frame = pd.DataFrame(random.normal(size=(60, 3)), columns=["a", "b", "c"])
    frame["target"] = [("1", "2", "3")[i % 3] for i in range(60)]
    frame.loc[frame.target == "2", "b"] = 0.1  # no spread within this class, so of no use
    model = fit_gaussian_classifier(spark.createDataFrame(frame), ["a", "b", "c"], ["A", "B", "C"])
    assert model.features == ["A", "C"]
    scores = []
    for _, own in frame.groupby("target"):
        m, d = own[["a", "c"]].mean().to_numpy(), own[["a", "c"]].std(ddof=0).to_numpy()
        x = frame[["a", "c"]].to_numpy()
        scores.append(math.log(len(own) / 60) - (np.log(d) + (x - m) ** 2 / (2 * d * d)).sum(axis=1))
    expected = np.array(["1", "2", "3"])[np.argmax(scores, axis=0)]
    assert (model.predict(frame.rename(columns=str.upper)) == expected).all()
    tied = GaussianClassifier(["1", "2"], ["A"], [0.5, 0.5], [[-1.0], [1.0]], [[1.0], [1.0]])
    assert list(tied.predict(pd.DataFrame({"A": [0.0, 2.0]}))) == ["1", "2"]


def test_later_labels_change_no_refit(spark):
    random = np.random.default_rng(6)
    rows = [(f"{i % 3}", float(x + i % 3), float(y), at(i)) for i, (x, y) in enumerate(random.normal(size=(90, 2)))]
    late = [("new", 0.0, 0.0, at(100 + i)) for i in range(30)]
    schema = "true_label string, `a.b` double, c double, label_time timestamp"
    fits = [refit_on_outcomes(spark, spark.createDataFrame(r, schema), ["a.b", "c"], at(100).isoformat(), "m").collect() for r in (rows, rows + late)]
    weights = [{(r.class_label, r.feature): r.weight for r in rows} for rows in fits]
    assert weights[0] == pytest.approx(weights[1]) and {r.class_label for r in fits[0]} == {"0", "1", "2"}
    assert {r.feature for r in fits[0]} == {"(intercept)", "a.b", "c"}
