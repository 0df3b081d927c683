"""Edge cases of decoding, matrix counts, association metrics and saved models, with known answers."""

import pickle

import pandas as pd
import pytest
from pyspark.sql import functions as F

from classwatch.operators import metrics
from classwatch.operators.scoring import SavedModel, ShippedModel, ship_model
from classwatch.sources.matrix_text import explode_cells, with_parsed_matrix
from classwatch.sources.messages import FEATURES, decode_json_text


@pytest.mark.parametrize(
    "text, want",
    [
        ('{"id": "a"}', "a"),
        (' {"id": "a", "more": [1, {}]} ', "a"),
        ('{"id": "a"} more', None),
        ('{"id": "a"}}', None),
        ('{"id": "a"}, {"id": "b"}', None),
        ('{"id": "a"}]', None),
        ('{"id": "a"}] more', None),
        ('{"id": "a"}] {"id": "b"}', None),
        ("{'id': 'a'}", None),
        ('{"id": NaN}', None),
        ('[{"id": "a"}]', None),
        ("", None),
        (None, None),
    ],
)
def test_only_one_json_object_is_accepted(spark, text, want):
    row = decode_json_text(spark.createDataFrame([(text,)], "value string"), ["id"]).first()
    assert row["id"] == want and row["malformed"] == (want is None)


@pytest.mark.parametrize(
    "text, want",
    [
        ('{"x": {"true_label": 2.50}, "true_label": 2.5}', "2.5"),
        ('{"true_label": 2.5, "x": {"true_label": 2.50}}', "2.5"),
        ('{"x": "}{ \\"true_label\\": 2.5", "y": [{"true_label": 2.500}], "true_label": 2.50}', "2.50"),
        ('{"true_label": 2.50}', "2.50"),
    ],
)
def test_numbers_stay_as_written(spark, text, want):
    df = decode_json_text(spark.createDataFrame([(text,)], "value string"), ["true_label"], literal=["true_label"])
    assert df.first()["true_label"] == want


@pytest.mark.parametrize("end", [" junk", "}", "]", ']{"1": {"1": 5}}'])
def test_only_a_whole_matrix_is_accepted(spark, end):
    text = '{"1": {"1": 5}}'
    df = spark.createDataFrame([(text,), (text + end,), (text.replace('"', "'"),), ("{}",), (None,)], "confusion_matrix string")
    assert [r.n for r in explode_cells(df, []).collect()] == [5]


def test_matrices_keep_very_large_counts(spark):
    df = spark.createDataFrame([('{"1": {"1": 9000000000000000, "2": 1}}',)], "confusion_matrix string")
    assert sorted(r.n for r in explode_cells(df, []).collect()) == [1, 9_000_000_000_000_000]


def overall(spark, text, names):
    parsed = with_parsed_matrix(spark.createDataFrame([(text,)], "confusion_matrix string"))
    summed = metrics.with_summary(parsed)
    return summed.select(*[metrics.OVERALL[n](F.col("summary")).alias(n) for n in names]).first()


def test_independent_labels_have_no_association(spark):
    row = overall(spark, '{"1": {"1": 7, "2": 21}, "2": {"1": 3, "2": 9}}', ["Chi_Squared", "Cramer_V", "Pearson_C"])
    assert tuple(row) == (0.0, 0.0, 0.0)


def test_rand_index_of_one_class_is_undefined(spark):
    assert overall(spark, '{"1": {"1": 13778}}', ["ARI"])[0] is None


class Threshold:
    """A made-up model that no linear classifier equals."""

    def predict(self, features: pd.DataFrame):
        return (features["Alcohol"].between(12, 13)).map({True: 1, False: 2})


def test_saved_model_is_opened_on_the_workers(spark, tmp_path):
    from pyspark import cloudpickle

    import tests.test_strictness as here

    cloudpickle.register_pickle_by_value(here)
    (tmp_path / "model").write_bytes(cloudpickle.dumps(Threshold()))
    model = ShippedModel(ship_model(spark, SavedModel.load(spark, str(tmp_path / "model"))))
    columns = ", ".join(f"`{f}` double" for f in FEATURES)
    samples = spark.createDataFrame([(x, *[0.0] * 12) for x in (11.0, 12.5, 14.0)], columns)
    assert [r.prediction for r in model.predict(samples).collect()] == ["2", "1", "2"]
    assert pickle.loads(pickle.dumps(SavedModel(b"x"))).payload == b"x"
