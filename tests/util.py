"""Helpers for tests that build their own small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(spark: SparkSession, tables_dir: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")


ROLLUP_SCHEMA = "msg_offset bigint, window_start timestamp, window_end timestamp, confusion_matrix string, broker_ts timestamp"
MATRIX_SCHEMA = (
    "msg_offset bigint, query_id string, batch_id bigint, window_start timestamp, window_end timestamp, "
    "confusion_matrix string, broker_ts timestamp"
)
MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_key string, broker_ts timestamp, value string"
COEF_SCHEMA = "coef_id bigint, model_id string, class_label string, feature string, weight double"

WORKED = '{"1": {"1": 5, "2": 1}, "2": {"1": 2, "2": 3, "3": 1}, "3": {"3": 4}}'


def rollup_rows(matrices: list) -> list:
    start = ts("2026-03-02 00:00:00")
    end = ts("2026-03-02 00:05:00")
    return [(i, start, end, m, end) for i, m in enumerate(matrices)]


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def naive(text: str) -> dt.datetime:
    """A UTC instant as Spark returns it under a UTC session (without tzinfo)."""
    return dt.datetime.fromisoformat(text)
