"""Device sessions and distinct ids, against plain counting over the same samples."""

import datetime as dt
import json
import os

import pytest

from classwatch.operators.distinct_ids import distinct_ids, id_summaries
from classwatch.plans import batch, streams
from classwatch.sources.messages import FEATURES, clean_samples
from classwatch.streaming.io import run_to_completion, stream_source
from tests.util import MESSAGE_SCHEMA, naive, ts

DAY = "2026-03-02 "


def message(offset, device, time):
    # a made-up sample whose features are all 1
    value = {"id": f"s{offset}", "time_stamp": DAY + time} | {f: "1" for f in FEATURES}
    return (offset, 0, device, ts(DAY + time), json.dumps(value))


# the sample at 02:00:00 comes last and joins what were two sessions of device a
LOG = [
    message(0, "a", "01:10:00"), message(1, "a", "02:50:00"), message(2, "a", "01:10:00"), message(3, None, "05:00:00"),
    message(4, "a", "03:50:00"), message(5, "a", "04:50:00.000001"), message(6, "A", "00:00:00"), message(7, "a", "02:00:00"),
]


@pytest.mark.parametrize("sizes", [[8], [3, 4, 1]])
def test_sessions_do_not_depend_on_the_batches(spark, tmp_path, sizes):
    inbox, root = f"{tmp_path}/inbox", f"{tmp_path}/sessions"
    schema = spark.createDataFrame([], MESSAGE_SCHEMA).schema
    sent = 0
    for step, size in enumerate(sizes):
        spark.createDataFrame(LOG[sent : sent + size], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{inbox}/step={step}")
        sent += size
        stream = stream_source(spark, "parquet", {}, schema, inbox)
        run_to_completion([streams.start_device_sessions(stream, root, trigger={"availableNow": True}, partitions=2)])
        if sent == 7:
            assert streams.read_device_sessions(spark, root).where("msg_key = 'a'").count() == 3
    got = {tuple(r) for r in streams.read_device_sessions(spark, root).collect()}
    assert got == {
        ("a", naive(DAY + "01:10:00"), naive(DAY + "03:50:00"), 5, True, 3600.000001),
        ("a", naive(DAY + "04:50:00.000001"), naive(DAY + "04:50:00.000001"), 1, False, 599.999999),
        ("A", naive(DAY + "00:00:00"), naive(DAY + "00:00:00"), 1, False, 18000.0),
        (None, naive(DAY + "05:00:00"), naive(DAY + "05:00:00"), 1, False, 0.0),
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sessions_equal_a_walk_over_all_samples(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    samples = clean_samples(spark.read.parquet(f"{tables_dir}/sample_messages.parquet"), keep=["msg_key"])
    times = {}
    for r in samples.select("msg_key", "time_stamp").collect():
        times.setdefault(r.msg_key, []).append(r.time_stamp)
    latest = max(t for ts_ in times.values() for t in ts_)
    want = set()
    for device, seen in times.items():
        seen.sort()
        starts = [i for i, t in enumerate(seen) if i == 0 or t - seen[i - 1] > dt.timedelta(hours=1)]
        for i, following in zip(starts, [*starts[1:], len(seen)]):
            resumed = following < len(seen)
            silent = ((seen[following] if resumed else latest) - seen[following - 1]).total_seconds()
            want.add((device, seen[i], seen[following - 1], following - i, resumed, silent))
    assert {tuple(r) for r in streams.device_sessions(spark, tables_dir).collect()} == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_ids_are_close_in_every_window(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    ids, counts = {}, {}
    for r in batch.ingest_samples(spark, tables_dir).select("id", "time_stamp").collect():
        seconds = int(r.time_stamp.replace(tzinfo=dt.timezone.utc).timestamp())
        for length in (60, 300, 3600, 86_400):
            window = (length, seconds - seconds % length)
            ids.setdefault(window, set()).add(r.id)
            counts[window] = counts.get(window, 0) + 1
    rows = batch.distinct_sample_ids(spark, tables_dir).collect()
    got = {(r.length_s, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): r for r in rows}
    assert {w: r.n_samples for w, r in got.items()} == counts and len(rows) == len(got)
    assert all(abs(r.n_ids - len(ids[w])) <= max(1, 0.08 * len(ids[w])) for w, r in got.items())


def test_many_ids_redelivered_and_spread_over_minutes(spark):
    samples = spark.range(300_000).selectExpr(
        "case when id % 3 = 0 then '' else cast(id % 100000 as string) end as id", "timestamp_seconds(id % 7200) as time_stamp"
    )
    once = distinct_ids(id_summaries(samples)).where("length_s = 86400").first()
    twice = distinct_ids(id_summaries(samples.union(samples))).where("length_s = 86400").first()
    exact = samples.select("id").distinct().count()
    assert abs(once.n_ids - exact) <= 0.04 * exact
    assert (twice.n_samples, twice.n_ids) == (600_000, once.n_ids)
