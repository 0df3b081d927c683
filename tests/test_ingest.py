"""Decoding and cleaning of sample and label messages on hand-made messages.

All message contents below are made up for the tests.
"""

import json

from classwatch.plans import batch
from classwatch.sources.messages import FEATURES
from tests.util import MESSAGE_SCHEMA, by_key, naive, ts, write_table

T0 = ts("2026-03-02 00:00:00")


def sample(i, **over):
    body = {"id": f"s{i}", **{f: "1.5" for f in FEATURES}, "time_stamp": "2026-03-02 00:00:01.250000"}
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


LABELS = [
    '{"id": "a", "true_label": "2", "time_stamp": "2026-03-02 00:00:03.250000"}',
    '{"id": "b", "true_label": "2.0", "time_stamp": "2026-03-02T00:00:03.250Z"}',
    '{"id": "c", "true_label": " 2", "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "d", "true_label": 3, "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "e", "true_label": "", "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "f", "true_label": null, "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "g", "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "h", "true_label": "1", "time_stamp": "2026-02-30 00:00:03"}',
    '{"id": "i", "true_label": "1", "time_stamp": "yesterday"}',
    '{"id": "j", "true_label": "02"',
    "not json",
    None,
    '{"id": null, "true_label": "1", "time_stamp": "2026-03-02 00:00:03"}',
    '{"id": "k", "true_label": "-0", "time_stamp": "2026-03-02 00:00:03", "note": "extra"}',
    '{"id": "l", "true_label": "Cat", "time_stamp": "2026-03-02 00:00:03"}',
    '["x"]',
]


def write_labels(spark, tables_dir):
    rows = [(i, 0, "dev-1", T0, v) for i, v in enumerate(LABELS)]
    write_table(spark, tables_dir, "label_messages", rows, MESSAGE_SCHEMA)


def test_decode_keeps_every_message(spark, tables_dir):
    write_labels(spark, tables_dir)
    rows = by_key(batch.decode_label_messages(spark, tables_dir).collect(), "msg_offset")
    assert len(rows) == len(LABELS)
    assert rows[(2,)].true_label == " 2"  # as written
    assert rows[(3,)].true_label == "3"  # bare number as its literal
    assert rows[(9,)].id is None and rows[(10,)].id is None and rows[(11,)].id is None and rows[(15,)].id is None
    assert rows[(1,)].time_stamp == naive("2026-03-02 00:00:03.250000")
    assert rows[(7,)].time_stamp is None and rows[(8,)].time_stamp is None


def test_ingest_labels_normalizes_and_drops(spark, tables_dir):
    write_labels(spark, tables_dir)
    rows = by_key(batch.ingest_labels(spark, tables_dir).collect(), "msg_offset")
    assert {k[0] for k in rows} == {0, 1, 2, 3, 13, 14}
    assert rows[(1,)].true_label == "2" and rows[(2,)].true_label == "2" and rows[(3,)].true_label == "3"
    assert rows[(13,)].true_label == "0" and rows[(14,)].true_label == "Cat"


def test_normalize_labels_laws(spark, tables_dir):
    write_labels(spark, tables_dir)
    rows = by_key(batch.normalize_labels(spark, tables_dir).collect(), "raw_label")
    assert rows[("2.0",)].class_label == "2" and rows[(" 2",)].class_label == "2"
    assert rows[("",)].class_label is None
    decoded = batch.decode_label_messages(spark, tables_dir)
    assert sum(r.n_messages for r in rows.values()) == decoded.where("true_label is not null").count()
    # normalizing a class key again gives the same key
    again = {r.class_label for r in rows.values() if r.class_label is not None}
    from pyspark.sql import functions as F
    from classwatch.functions.labels import normalize_label
    df = spark.createDataFrame([(c,) for c in again], "c string")
    assert all(r.c == r.n for r in df.select("c", normalize_label(F.col("c")).alias("n")).collect())


def test_samples_features_and_quarantine(spark, tables_dir):
    msgs = [
        sample(0),
        sample(1, Alcohol=" 13.2 ", **{"Malic.acid": 2}),
        sample(2, **{"Malic.acid": None}),
        sample(3, Hue="n/a"),
        sample(4, Ash="NaN"),
        sample(5, OD="#VALUE!"),
        sample(6, Mg="-"),
        sample(7, time_stamp=...),
        sample(8, Proline="012.50"),
        '{"id": "s9", "Alcohol": "1',
        sample(10, id=None),
    ]
    rows = [(i, 0, "dev-1", T0, v) for i, v in enumerate(msgs)]
    write_table(spark, tables_dir, "sample_messages", rows, MESSAGE_SCHEMA)
    write_labels(spark, tables_dir)
    clean = by_key(batch.ingest_samples(spark, tables_dir).collect(), "msg_offset")
    assert set(k[0] for k in clean) == {0, 1, 8}
    assert clean[(1,)]["Alcohol"] == 13.2 and clean[(1,)]["Malic.acid"] == 2.0
    assert clean[(8,)]["Proline"] == 12.5
    bad = by_key(batch.invalid_sample_messages(spark, tables_dir).collect(), "msg_offset")
    assert set(k[0] for k in bad) == {2, 3, 4, 5, 6, 7, 9, 10}
    assert bad[(2,)].reason == "incomplete" and bad[(2,)].bad_fields == ["Malic.acid"]
    assert bad[(7,)].bad_fields == ["time_stamp"] and bad[(10,)].bad_fields == ["id"]
    assert bad[(9,)].reason == "invalid_json" and len(bad[(9,)].bad_fields) == 15
    report = batch.ingest_quality_report(spark, tables_dir).where("topic = 'samples'").collect()[0]
    assert (report.n_messages, report.n_invalid_json, report.n_incomplete, report.n_kept) == (11, 1, 7, 3)
