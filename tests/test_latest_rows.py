"""A table of latest rows keeps its contents through compactions, stops and other writers."""

import os

import pytest

from classwatch.sources.latest_rows import LatestRows

SCHEMA = "k string, version bigint, x string"


def table(path, **options):
    return LatestRows(str(path), SCHEMA, ["k"], ["version"], **options)


def add(spark, rows, *values):
    rows.append(spark.createDataFrame(list(values), SCHEMA).coalesce(1))


def seen(spark, rows):
    return {(r.k, r.version, r.x) for r in rows.current(spark).collect()}


def test_latest_row_of_each_key(spark, tmp_path):
    rows = table(tmp_path)
    assert seen(spark, rows) == set()
    rows.compact(spark)
    add(spark, rows, ("a", 2, "new"), (None, 1, None))
    add(spark, rows, ("a", 1, "old"), ("b", 1, "only"))
    add(spark, rows, ("b", 2, None))
    want = {("a", 2, "new"), (None, 1, None), ("b", 2, None)}
    assert seen(spark, rows) == want
    rows.compact(spark)
    assert seen(spark, rows) == want == seen(spark, table(tmp_path))
    assert rows.rows(spark).count() == 3


def test_readers_open_few_parts_and_old_files_go(spark, tmp_path):
    rows = table(tmp_path, compact_every=4)
    for i in range(15):
        add(spark, rows, (f"k{i % 3}", i, str(i)))
        assert len(rows.listing(spark).parts) <= 4
    assert seen(spark, rows) == {("k0", 12, "12"), ("k1", 13, "13"), ("k2", 14, "14")}
    # two snapshots, the four appends of the newest one and the tail of three
    assert len(os.listdir(tmp_path / "data")) == 9


@pytest.mark.parametrize("stop_at", ["_write_text", "_store", "_remove"])
def test_a_compaction_that_stops_changes_nothing(spark, tmp_path, monkeypatch, stop_at):
    rows = table(tmp_path)
    for i in range(3):
        add(spark, rows, ("a", i, "first"), (f"b{i}", i, "second"))
        if i < 2:
            rows.compact(spark)
    before = seen(spark, rows)

    def stopped(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(rows, stop_at, stopped)
        with pytest.raises(RuntimeError):
            rows.compact(spark)
    assert seen(spark, rows) == before
    again = table(tmp_path)
    add(spark, again, ("a", 9, "later"))
    again.compact(spark)
    assert seen(spark, again) == {r for r in before if r[0] != "a"} | {("a", 9, "later")}


def test_writes_during_a_compaction_survive(spark, tmp_path, monkeypatch):
    rows, other = table(tmp_path), table(tmp_path)
    add(spark, rows, ("a", 1, "x"))
    store = rows._store

    def meanwhile(df, name):
        add(spark, other, ("a", 2, "y"), ("b", 1, "z"))
        store(df, name)

    with monkeypatch.context() as patched:
        patched.setattr(rows, "_store", meanwhile)
        rows.compact(spark)
    assert seen(spark, rows) == {("a", 2, "y"), ("b", 1, "z")}
    rows.compact(spark)
    add(spark, other, ("b", 2, "w"))
    other.compact(spark)
    assert seen(spark, rows) == {("a", 2, "y"), ("b", 2, "w")}
