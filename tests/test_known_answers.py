"""Jobs on small tables with answers worked out by hand. All messages are made up for these tests."""

import json

import pytest

from classwatch.plans import batch
from classwatch.sources.messages import FEATURES
from tests.test_confusion import PARTIALS
from tests.util import COEF_SCHEMA, MATRIX_SCHEMA, MESSAGE_SCHEMA, ROLLUP_SCHEMA, naive, rollup_rows, ts, write_table

LEDGER_SCHEMA = "entry_id bigint, query_id string, batch_id bigint, start_time timestamp, end_time timestamp, written_at timestamp"
DAY, NEXT = "2026-03-02", "2026-03-03"


def at(minute, day=DAY):
    return naive(f"{day} 00:{minute:02d}:00")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, records):
        rows = [(i, 0, "dev", ts(f"{DAY} 00:00:00"), json.dumps(r)) for i, r in enumerate(records)]
        write_table(spark, folder, name, rows, MESSAGE_SCHEMA)

    samples = [("a", 12, f"{DAY} 00:00:10"), ("a", 14, f"{DAY} 00:00:10"), ("b", 14, f"{DAY} 00:04:59")]
    samples += [("c", 12, f"{DAY} 00:59:59"), ("d", 14, f"{DAY} 01:00:00"), ("e", 12, f"{NEXT} 00:00:00")]
    write("sample_messages", [{"id": i, **dict.fromkeys(FEATURES, 1.5), "Alcohol": x, "time_stamp": t} for i, x, t in samples])
    labels = [("a", "1", f"{DAY} 00:00:12"), ("a", "2.0", f"{DAY} 00:00:20"), ("b", 3, f"{DAY} 00:05:09")]
    labels += [("c", 1, f"{DAY} 01:00:10"), ("e", 1, f"{NEXT} 00:00:00")]
    write("label_messages", [{"id": i, "true_label": x, "time_stamp": t} for i, x, t in labels])
    # class 2 wins where Alcohol is above 13
    weights = [("1", "(intercept)", 0.0), ("2", "(intercept)", -13.0), ("2", "Alcohol", 1.0)]
    write_table(spark, folder, "model_coefficients", [(i, "wine-sgd-v1", *w) for i, w in enumerate(weights)], COEF_SCHEMA)
    write_table(spark, folder, "matrix_messages", PARTIALS, MATRIX_SCHEMA)
    write_table(spark, folder, "rollup_messages", rollup_rows(['{"1":{"1":8,"2":2},"2":{"1":1,"2":9}}']), ROLLUP_SCHEMA)
    t = [ts(f"{DAY} 00:0{i}:00") for i in range(4)]
    writes = [("q1", 0, None, t[1]), ("q1", 0, t[2], t[2]), ("q1", 1, t[2], t[1]), ("q1", 1, None, t[1]), ("q9", 0, None, t[3])]
    ledger = [(i, q, b, t[0], end, written) for i, (q, b, end, written) in enumerate(writes)]
    write_table(spark, folder, "batch_ledger", ledger, LEDGER_SCHEMA)
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_build_outcomes(spark, tables):
    got = rows(batch.build_outcomes(spark, tables), "sample_offset", "label_offset", "prediction", "true_label")
    assert got == {(0, 0, "1", "1"), (0, 1, "1", "2"), (1, 0, "2", "1"), (1, 1, "2", "2"), (2, 2, "2", "3"), (5, 4, "1", "1")}


def test_label_coverage(spark, tables):
    got = rows(batch.label_coverage(spark, tables), "hour_start", "n_samples", "n_matched", "matched_share")
    assert got == {(at(0), 4, 3, 0.75), (naive(f"{DAY} 01:00:00"), 1, 0, 0.0), (at(0, NEXT), 1, 1, 1.0)}


def test_prediction_mix_shift(spark, tables):
    got = rows(batch.prediction_mix_shift(spark, tables), "day", "class_label", "n_true", "n_predicted", "true_share", "predicted_share")
    day, following = at(0).date(), at(0, NEXT).date()
    assert got == {(day, "1", 2, 2, 0.4, 0.4), (day, "2", 2, 3, 0.4, 0.6), (day, "3", 1, 0, 0.2, 0.0), (following, "1", 1, 1, 1.0, 1.0)}


def test_matrix_cells(spark, tables):
    got = batch.matrix_cells(spark, tables)
    want = {(0, "1", "1", 2), (3, "1", "1", 1), (4, "2", "2", 5), (4, "2", "1", 0), (8, "4", "1", 2)}
    want |= {(i, *cell) for i in (1, 2) for cell in (("1", "2", 1), ("3", "3", 4))}
    assert rows(got, "msg_offset", "true_label", "prediction", "n") == want
    assert got._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_partial_batch_extent(spark, tables):
    got = rows(batch.partial_batch_extent(spark, tables), "query_id", "batch_id", "n_windows", "n_outcomes", "last_window_end")
    want = {("q1", 0, 1, 2, at(1)), ("q1", 1, 1, 5, at(1)), ("q2", 0, 1, 1, at(1)), ("q1", 2, 1, 5, at(5))}
    assert got == want | {("q1", 3, 2, 0, at(8)), ("q1", 4, 1, 0, at(15)), ("q1", 5, 1, 2, at(17))}


def test_new_class_windows(spark, tables):
    columns = ["class_label", "first_true", "first_predicted", "n_windows_true", "n_windows_predicted", "n_true"]
    got = rows(batch.new_class_windows(spark, tables), *columns)
    want = {("1", at(0), at(0), 1, 2, 4), ("2", at(4), at(0), 1, 2, 5), ("3", at(0), at(0), 1, 1, 4), ("4", at(16), None, 1, 0, 2)}
    assert got == want


def test_rollup_metrics(spark, tables):
    got = {(r.window_start, r.class_label): r.ACC for r in batch.rollup_metrics(spark, tables, names=["ACC"]).collect()}
    want = {(at(0), "1"): 12 / 13, (at(0), "2"): 12 / 13, (at(0), "3"): 1, (at(15), "1"): 0, (at(15), "4"): 0}
    assert got == pytest.approx(want)


def test_class_curve_scores(spark, tables):
    got = {r.class_label: r for r in batch.class_curve_scores(spark, tables).collect()}["1"]
    want = {"GM": 0.72**0.5, "AUC": 0.85, "AUPR": (0.8 + 8 / 9) / 2, "ICSI": 0.8 + 8 / 9 - 1}
    assert {k: got[k] for k in want} == pytest.approx(want)


def test_ledger(spark, tables):
    # batch 1 has two writes of one time: the later entry, an open one, counts
    assert rows(batch.ledger_upsert(spark, tables), "query_id", "batch_id", "entry_id") == {("q1", 0, 1), ("q1", 1, 3), ("q9", 0, 4)}
    got = rows(batch.uncommitted_batches(spark, tables), "query_id", "batch_id", "n_published")
    assert got == {("q1", 1, 2), ("q9", 0, 0)}


def test_bare_numbers_are_kept_as_written(spark, tmp_path):
    values = ['{"id": 1.10, "true_label": 2.50}', '{"id": 7, "true_label" :20000000000.0 }', '{"id": "1.5", "true_label": 1e2}']
    write_table(spark, str(tmp_path), "label_messages", [(i, 0, "k", None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = rows(batch.decode_label_messages(spark, str(tmp_path)), "id", "true_label")
    assert got == {("1.10", "2.50"), ("7", "20000000000.0"), ("1.5", "1e2")}
    keys = {r.raw_label: r.class_label for r in batch.normalize_labels(spark, str(tmp_path)).collect()}
    assert keys["20000000000.0"] == "20000000000"
