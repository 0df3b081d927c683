"""Monitoring reports, labelled-dataset jobs, scoring and training, checked against brute force and laws."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from classwatch.operators import lags
from classwatch.plans import batch


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(data_root, request):
    """The regular tables and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


def test_lag_quantiles_rank_error_within_one_percent(spark, scale):
    samples = batch.ingest_samples(spark, scale).select("id", F.col("time_stamp").alias("s"))
    labels = batch.ingest_labels(spark, scale).select("id", F.col("time_stamp").alias("l"))
    pairs = samples.join(labels, "id").where(F.abs(F.unix_micros("l") - F.unix_micros("s")) <= 86_400_000_000)
    found = pairs.select(
        F.to_date("s").alias("day"), ((F.unix_micros("l") - F.unix_micros("s")) / 1e6).alias("lag")
    ).toPandas()
    got = {r.day: r for r in batch.label_lag_quantiles(spark, scale).collect()}
    assert set(got) == set(found["day"])
    for day, grp in found.groupby("day"):
        values = sorted(grp["lag"])
        n = len(values)
        row = got[day]
        assert row.n_pairs == n
        for q, v in [(0.5, row.lag_p50), (0.9, row.lag_p90), (0.99, row.lag_p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_lag_quantiles_of_an_id_that_recurs_all_day(spark, monkeypatch):
    monkeypatch.setattr(lags, "POINTS", 200)
    times = "select 'busy' as id, id as msg_offset, timestamp_micros(1772409600000000 + id * {}) as time_stamp from range({})"
    samples, labels = spark.sql(times.format(40_000_000, 2160)), spark.sql(times.format(50_000_001, 3400))
    pairs = sorted(
        lag
        for s in range(2160)
        for lag in (label * 50.000001 - s * 40 for label in range(3400))
        if abs(lag) <= 86_400
    )
    row = lags.lag_quantiles(samples, labels, 86_400).collect()
    assert len(row) == 1 and row[0].n_pairs == len(pairs)
    for q, found in ((0.5, row[0].lag_p50), (0.9, row[0].lag_p90), (0.99, row[0].lag_p99)):
        assert abs(bisect.bisect(pairs, found) - q * len(pairs)) <= 0.01 * len(pairs)


def test_missing_data_sensitivity_bounds(spark, scale):
    rows = {r.p: r for r in batch.missing_data_sensitivity(spark, scale).collect()}
    outcomes = batch.outcomes(spark, scale)
    n0 = outcomes.count()
    a0 = outcomes.where("prediction = true_label").count() / n0
    assert rows[0.0].n_outcomes == n0 and abs(rows[0.0].accuracy - a0) < 1e-12
    for p in (0.05, 0.1, 0.2, 0.3):
        q = (1 - p) ** 13
        assert abs(rows[p].n_outcomes - n0 * q) <= 4 * math.sqrt(n0 * q * (1 - q)) + 1
        assert abs(rows[p].accuracy - a0) <= 4 * math.sqrt(a0 * (1 - a0) / rows[p].n_outcomes) + 0.002


def test_compare_models_share_outcomes(spark, scale):
    rows = batch.compare_models(spark, scale).collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r.day, set()).add(r.n_outcomes)
    assert all(len(v) == 1 for v in per_day.values())
    assert {r.model_id for r in rows} == {"wine-sgd-v1", "wine-sgd-v2"}


def test_score_model_equals_compiled_scoring(spark, sf):
    a = batch.score_model(spark, sf).select("msg_offset", F.col("prediction").alias("a"))
    b = batch.score_linear(spark, sf).select("msg_offset", F.col("prediction").alias("b"))
    joined = a.join(b, "msg_offset")
    assert joined.count() == b.count()
    assert joined.where("a <> b").count() == 0


def test_unknown_model_gives_no_rows(spark, sf):
    assert batch.score_linear(spark, sf, "no-such-model").count() == 0


def test_split_labelled_laws(spark, sf):
    samples = batch.split_labelled_samples(spark, sf)
    labels = batch.split_labelled_labels(spark, sf)
    records = spark.read.parquet(os.path.join(sf, "wine_records.parquet"))
    assert samples.count() == labels.count() == records.count()
    joined = samples.alias("s").join(labels.alias("l"), "record_no")
    assert joined.where("s.id <> l.id or s.time_stamp <> l.time_stamp or s.id is null or s.time_stamp is null").count() == 0
    given = records.where("id is not null").select("id")
    supplied = samples.join(records.where("id is null").select("record_no"), "record_no").select("id")
    assert supplied.distinct().count() == supplied.count()
    assert supplied.join(given, "id").count() == 0
    assert "target" not in samples.columns


def test_missing_target_fails(spark, sf):
    with pytest.raises(ValueError):
        batch.load_labelled_dataset(spark, sf, target="label")
    with pytest.raises(ValueError):
        batch.split_labelled_samples(spark, sf, target="label")


def test_load_labelled_dataset_keeps_every_row(spark, sf):
    typed = batch.load_labelled_dataset(spark, sf)
    assert typed.count() == spark.read.parquet(os.path.join(sf, "wine_records.parquet")).count()
    assert set(r.target for r in typed.select("target").distinct().collect()) <= {"1", "2", "3", None}


def test_trained_classifier_meets_quality_bar(spark, sf):
    pred = batch.train_wine_classifier(spark, sf)
    typed = batch.load_labelled_dataset(spark, sf)
    joined = pred.join(typed.select("record_no", "target"), "record_no").toPandas()
    assert (joined.prediction == joined.target).mean() >= 0.93
    for _, grp in joined.groupby("target"):
        assert (grp.prediction == grp.target).mean() >= 0.85


def test_device_accuracy_totals(spark, scale):
    rows = batch.device_daily_accuracy(spark, scale)
    assert rows.agg(F.sum("n_outcomes")).first()[0] == batch.outcomes(spark, scale).count()


def test_ledger_and_uncommitted(spark, sf):
    ledger = batch.ledger_upsert(spark, sf)
    assert ledger.count() == ledger.dropDuplicates(["query_id", "batch_id"]).count()
    open_rows = batch.uncommitted_batches(spark, sf)
    assert open_rows.count() == ledger.where("end_time is null").count()


def test_feature_drift_matches_pandas(spark, scale):
    from classwatch.sources.messages import FEATURES

    got = batch.feature_drift(spark, scale).toPandas()
    outs = batch.outcomes(spark, scale, sample_cols=FEATURES).select(
        F.to_date("time_stamp").alias("day"), F.col("true_label").alias("class_label"), *[F.col(f"`{f}`") for f in FEATURES]
    ).toPandas()
    for (day, cls), grp in outs.groupby(["day", "class_label"]):
        for f in ("Alcohol", "Color.int"):
            row = got[(got.day == day) & (got.class_label == cls) & (got.feature == f)].iloc[0]
            assert row.n == len(grp) and abs(row["mean"] - grp[f].mean()) < 1e-9
    first = got.sort_values("day").groupby(["class_label", "feature"]).head(1)
    assert (first.z_shift.fillna(0).abs() < 1e-12).all()


def test_delimited_file_round_trip(spark, sf, tmp_path):
    from classwatch.sources.labelled import read_delimited

    records = spark.read.parquet(os.path.join(sf, "wine_records.parquet"))
    path = str(tmp_path / "wine.csv")
    records.coalesce(1).write.option("header", True).option("sep", ";").option("emptyValue", "").csv(path)
    back = read_delimited(spark, path, sep=";")
    assert back.columns == records.columns
    assert back.count() == records.count()
    assert dict(back.dtypes)["record_no"] == "string"


def test_publish_latency_matches_brute_force(spark, scale):
    got = {(r.stage, r.day): r for r in batch.publish_latency(spark, scale).collect()}
    for stage, table in (("partials", "matrix_messages"), ("rollups", "rollup_messages")):
        df = spark.read.parquet(os.path.join(scale, f"{table}.parquet")).select(
            F.to_date("window_end").alias("day"),
            ((F.unix_micros("broker_ts") - F.unix_micros("window_end")) / 1e6).alias("d"),
        ).toPandas()
        for day, grp in df.groupby("day"):
            row = got[(stage, day)]
            values = sorted(grp["d"])
            assert row.n_messages == len(values) and abs(row.delay_max - values[-1]) < 1e-9
            rank = values.index(min(values, key=lambda v: abs(v - row.delay_p50))) + 1
            assert abs(rank - math.ceil(0.5 * len(values))) <= 0.01 * len(values) + 1


def test_quarantine_and_clean_samples_partition_the_log(spark, scale):
    clean = batch.ingest_samples(spark, scale).select("msg_offset")
    bad = batch.invalid_sample_messages(spark, scale).select("msg_offset")
    every = spark.read.parquet(os.path.join(scale, "sample_messages.parquet")).select("msg_offset")
    assert clean.join(bad, "msg_offset").count() == 0
    assert clean.unionByName(bad).exceptAll(every).count() == 0
    assert every.exceptAll(clean.unionByName(bad)).count() == 0


def test_encoded_messages_round_trip(spark, sf):
    from classwatch.sources.matrix_text import explode_cells

    encoded = batch.encode_matrix_messages(spark, sf)
    decoded = encoded.select(
        F.to_timestamp(F.get_json_object("value", "$.window_start")).alias("window_start"),
        F.to_timestamp(F.get_json_object("value", "$.window_end")).alias("window_end"),
        F.get_json_object("value", "$.confusion_matrix").alias("confusion_matrix"),
        F.col("window_start").alias("_ws"),
    )
    assert decoded.where("window_start <> _ws").count() == 0
    cells = explode_cells(decoded, ["window_start", "window_end"])
    want = batch.fine_window_cells(spark, sf)
    assert cells.exceptAll(want).count() == 0 and want.exceptAll(cells).count() == 0


def test_metric_report_agrees_with_metric_jobs(spark, scale):
    report = batch.metric_report(spark, scale, ["ACC", "CEN", "Overall_ACC"])
    per_class = report.select("msg_offset", F.explode("ACC").alias("class_label", "ACC"))
    acc = batch.metric_acc(spark, scale).select("msg_offset", "class_label", "ACC")
    assert per_class.where("ACC is not null").exceptAll(acc).count() == 0
    assert acc.exceptAll(per_class).count() == 0
    overall = report.select("msg_offset", F.col("Overall_ACC")["Overall_ACC"].alias("v")).where("v is not null")
    direct = batch.overall_accuracy(spark, scale).select("msg_offset", F.col("Overall_ACC").alias("v"))
    assert overall.exceptAll(direct).count() == 0 and direct.exceptAll(overall).count() == 0


def test_shipped_model_with_numeric_classes(spark):
    import numpy as np

    from classwatch.operators.scoring import score_shipped_model, ship_model

    class FloatClasses:
        """A made-up model answering with float class ids."""

        def predict(self, frame):
            return np.where(frame["Alcohol"].to_numpy() > 13, 2.0, 1.0)

    samples = spark.createDataFrame([(1, 12.5), (2, 13.5)], "msg_offset bigint, Alcohol double")
    got = score_shipped_model(samples, ship_model(spark, FloatClasses()), ["Alcohol"]).collect()
    assert {r.msg_offset: r.prediction for r in got} == {1: "1", 2: "2"}


def test_linear_scoring_ties_go_to_the_smallest_label(spark):
    from classwatch.operators.scoring import score_linear

    coefs = spark.createDataFrame(
        [(1, "m", "9", "(intercept)", 1.0), (2, "m", "9", "Alcohol", 1.0),
         (3, "m", "10", "(intercept)", 2.0), (4, "m", "10", "Alcohol", 0.0),
         (5, "m", "2", "(intercept)", 0.0)],
        "coef_id bigint, model_id string, class_label string, feature string, weight double",
    )
    samples = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 0.0)], "msg_offset bigint, Alcohol double")
    got = {r.msg_offset: (r.prediction, r.score) for r in score_linear(samples, coefs, "m").collect()}
    # offset 1 ties 9 and 10 at 2.0: "10" sorts before "9" as text
    assert got == {1: ("10", 2.0), 2: ("9", 4.0), 3: ("10", 2.0)}


def test_trained_coefficients_use_sample_feature_names(spark, sf, tmp_path):
    from classwatch.sources.messages import FEATURES

    out = str(tmp_path / "coefficients")
    batch.train_wine_classifier(spark, sf, model_id="wine-lr-test", output=out)
    coefs = spark.read.parquet(out)
    assert coefs.columns == ["coef_id", "model_id", "class_label", "feature", "weight"]
    assert {r.feature for r in coefs.select("feature").distinct().collect()} == set(FEATURES) | {"(intercept)"}
    assert coefs.count() == 3 * 14 and coefs.select("coef_id").distinct().count() == 42
