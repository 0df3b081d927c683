"""Streaming jobs give the batch results once the whole input is present before the first trigger."""

import os

import pytest
from pyspark.sql import functions as F

from classwatch.plans import batch, streams
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stream_ingest_equals_batch(spark, odd):
    assert_same_rows(streams.stream_ingest_labels(spark, odd).toPandas(), batch.ingest_labels(spark, odd).toPandas())


def test_stream_join_equals_batch(spark, odd):
    assert_same_rows(streams.stream_join(spark, odd).toPandas(), batch.join_labels(spark, odd).toPandas())


def test_metrics_stream_equals_report(spark, odd):
    names = ["ACC", "Kappa", "MCEN"]
    got = streams.metrics_stream(spark, odd, names).toPandas()
    want = batch.metric_report(spark, odd, names).toPandas()
    assert_same_rows(got.astype(str), want.astype(str))


def test_rollup_stream_equals_batch_except_open_windows(spark, odd):
    got = streams.rollup_stream(spark, odd)
    want = batch.rollup_windows(spark, odd)
    last_start = batch.dedupe_replayed_partials(spark, odd).agg(F.max("window_start")).first()[0]
    want = want.where(F.col("window_end") <= F.lit(last_start))
    got_closed = got.where(F.col("window_end") <= F.lit(last_start))
    assert_same_rows(got_closed.toPandas(), want.toPandas())
    # nothing emitted twice
    assert got.count() == got.dropDuplicates(["window_start", "true_label", "prediction"]).count()


def test_monitor_stream_equals_batch_except_open_windows(spark, odd):
    import datetime as dt

    got = streams.monitor_stream(spark, odd)
    want = batch.monitor_batch(spark, odd)
    assert got.count() == got.dropDuplicates(["window_start", "class_label"]).count()
    # windows ending at or before the final watermark (smaller input maximum minus 40 s) must all be there
    s_max = batch.ingest_samples(spark, odd).agg(F.max("time_stamp")).first()[0]
    l_max = batch.ingest_labels(spark, odd).agg(F.max("time_stamp")).first()[0]
    final = min(s_max, l_max) - dt.timedelta(seconds=40)
    closed = want.where(F.col("window_end") <= F.lit(final))
    assert_same_rows(got.where(F.col("window_end") <= F.lit(final)).toPandas(), closed.toPandas())
    assert got.join(want, ["window_start", "class_label"], "left_anti").count() == 0


def test_partials_stream_counts_every_outcome_once(spark, odd):
    parts = streams.partials_stream(spark, odd)
    from classwatch.sources.matrix_text import with_parsed_matrix

    total = with_parsed_matrix(parts).select(F.explode("cells").alias("c")).agg(F.sum("c.n")).first()[0]
    assert total == batch.outcomes(spark, odd).count()
    assert parts.count() == parts.dropDuplicates(["query_id", "batch_id", "window_start"]).count()


def test_join_state_is_evicted_behind_the_watermark(spark, data_root, tmp_path):
    from classwatch.plans.streams import start_stream_join

    tables_dir = os.path.join(data_root, "sf0.01")
    query = start_stream_join(spark, tables_dir, str(tmp_path))
    query.awaitTermination()
    progress = query.recentProgress
    buffered = [p["stateOperators"][0]["numRowsTotal"] for p in progress]
    inputs = sum(p["numInputRows"] for p in progress)
    # after the closing batch only rows within the watermark delay plus tolerance of the end remain
    assert buffered[0] > 0 and buffered[-1] < 0.02 * inputs


def test_run_monitor_stops_every_query(spark, data_root, tmp_path):
    from classwatch.operators.scoring import LinearModel
    from classwatch.streaming.monitor import run_monitor

    tables_dir = os.path.join(data_root, "odd")
    schema = spark.read.parquet(f"{tables_dir}/sample_messages.parquet").schema
    model = LinearModel.from_coefficients(spark.read.parquet(f"{tables_dir}/model_coefficients.parquet"), "wine-sgd-v1")
    source = {"format": "parquet", "schema": schema, "options": {"path": f"{tables_dir}/sample_messages.parque[t]"}}
    labels = {"format": "parquet", "schema": schema, "options": {"path": f"{tables_dir}/label_messages.parque[t]"}}
    queries = run_monitor(spark, source, labels, model, str(tmp_path), trigger={"processingTime": "1 second"}, timeout_seconds=20)
    assert queries and not any(q.isActive for q in queries)


def test_monitor_publishes_fine_and_coarse_matrices(spark, odd, tmp_path):
    from classwatch.operators.scoring import LinearModel
    from classwatch.sources.matrix_text import with_parsed_matrix
    from classwatch.streaming.io import run_to_completion, table_stream
    from classwatch.streaming.monitor import MonitorPaths, start_monitor
    from classwatch.streaming.sinks import BatchLedger, read_published

    model = LinearModel.from_coefficients(spark.read.parquet(f"{odd}/model_coefficients.parquet"), "wine-sgd-v1")
    root = str(tmp_path)
    queries = start_monitor(
        table_stream(spark, odd, "sample_messages"), table_stream(spark, odd, "label_messages"), model, root,
        trigger={"availableNow": True},
    )
    run_to_completion(queries)
    paths = MonitorPaths(root)
    coarse = read_published(spark, paths.coarse_cells, paths.ledger)
    closed = coarse.agg(F.max("window_end")).first()[0]
    fine = read_published(spark, paths.fine_cells, paths.ledger).select("window_start", "window_end", "true_label", "prediction", "n")
    want_fine = batch.fine_window_cells(spark, odd).where(F.col("window_end") <= F.lit(closed))
    assert_same_rows(fine.toPandas(), want_fine.toPandas())
    from classwatch.operators import confusion

    direct = confusion.rollup_cells(batch.fine_window_cells(spark, odd)).where(F.col("window_end") <= F.lit(closed))
    assert_same_rows(coarse.select(*confusion.CELL_COLUMNS).toPandas(), direct.toPandas())
    published = read_published(spark, paths.fine_messages, paths.ledger)
    messages = with_parsed_matrix(
        published.select(F.get_json_object("value", "$.confusion_matrix").alias("confusion_matrix"))
    )
    total = messages.select(F.explode("cells").alias("c")).agg(F.sum("c.n")).first()[0]
    assert total == fine.agg(F.sum("n")).first()[0]
    ledger = BatchLedger(paths.ledger).current(spark)
    assert ledger.count() > 0 and ledger.where("end_time is null").count() == 0


def test_kafka_records_map_to_the_envelope(spark):
    import datetime as dt

    from classwatch.sources.messages import clean_labels
    from classwatch.streaming.io import from_kafka

    # made-up Kafka records for the test
    rows = [(b"dev-1", b'{"id": "a", "true_label": "2.0", "time_stamp": "2026-03-02 00:00:01"}', "labels", 3, 17,
             dt.datetime(2026, 3, 2, 0, 0, 2), 0)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    clean = clean_labels(from_kafka(spark.createDataFrame(rows, schema))).collect()
    assert [(r.msg_offset, r.id, r.true_label) for r in clean] == [(17, "a", "2")]


def test_rollup_stream_late_drops_follow_the_one_by_one_rule(spark, tmp_path):
    import datetime as dt

    from classwatch.streaming.io import run_to_completion, stream_sink, stream_source
    from classwatch.streaming.stages import rollup_partials_stream
    from tests.util import MATRIX_SCHEMA, ts

    # minutes 1, 4, 2, 6, 3, 20 arrive one at a time; a replayed copy of minute 1 counts once
    rows = []
    for i, m in enumerate([1, 4, 2, 6, 3, 20]):
        start = ts("2026-03-02 00:00:00") + dt.timedelta(minutes=m)
        rows.append((i, "q", i, start, start + dt.timedelta(minutes=1), '{"1":{"1":1}}', start))
    rows.insert(1, (99, "q", 0, rows[0][3], rows[0][4], '{"1":{"1":1}}', rows[0][6]))
    schema = spark.createDataFrame([], MATRIX_SCHEMA).schema
    inbox, out, cp = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "cp")
    for k, row in enumerate(rows):
        spark.createDataFrame([row], MATRIX_SCHEMA).coalesce(1).write.parquet(f"{inbox}/part={k:02d}")
        source = stream_source(spark, "parquet", {}, schema, inbox + "/*")
        query = stream_sink(
            rollup_partials_stream(source), "parquet", cp, "append", options={"path": out},
            trigger={"availableNow": True},
        ).start()
        run_to_completion([query])
    got = {(r.window_start.minute, r.n) for r in spark.read.parquet(out).collect()}
    assert got == {(0, 3), (5, 1)}
