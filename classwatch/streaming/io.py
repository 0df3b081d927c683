"""Stream sources and sinks with pass-through options.

Any streaming format works (Kafka in production, files in tests): sources
take a format and reader options, sinks a format, output mode, options,
checkpoint and trigger. Message sinks write one JSON ``value`` per row.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from classwatch.sources.tables import default_parallelism, table_path


def stream_source(
    spark: SparkSession, fmt: str, options: dict | None = None, schema=None, path: str | None = None
) -> DataFrame:
    """Open any streaming source; ``options`` pass straight to the reader (e.g. Kafka settings)."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka records in the message envelope: msg_offset, msg_partition, msg_key, broker_ts, value."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def message_stream(spark: SparkSession, source: dict) -> DataFrame:
    """A message stream from ``{"format": ..., "options": {...}, "schema": ...}``; Kafka records are mapped to the envelope."""
    stream = stream_source(spark, source["format"], source.get("options"), source.get("schema"))
    return from_kafka(stream) if source["format"] == "kafka" else stream


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a file stream (new files are picked up as they land).

    A table held in fewer files than the cluster has cores would decode in
    that many tasks, so such a stream is redistributed round-robin first; a
    table of many files is read as it is.
    """
    path = table_path(tables_dir, name)
    snapshot = spark.read.parquet(path)
    # a one-character class keeps the path a glob, so a single file is accepted as a stream source
    pattern = path[:-1] + f"[{path[-1]}]"
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    stream = stream_source(spark, "parquet", options, snapshot.schema, pattern)
    cores = default_parallelism(spark)
    if cores and len(snapshot.inputFiles()) < cores:
        stream = stream.repartition(cores)
    return stream


def to_messages(df: DataFrame, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> DataFrame:
    """Pack every column into one JSON ``value``, timestamps to the microsecond with zone."""
    return df.select(F.to_json(F.struct("*"), {"timestampFormat": timestamp_format}).alias("value"))


def stream_sink(
    df: DataFrame,
    fmt: str,
    checkpoint: str,
    output_mode: str = "append",
    options: dict | None = None,
    trigger: dict | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
) -> DataStreamWriter:
    """An unstarted writer with format, output mode, options, checkpoint and trigger."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).options(**(options or {}))
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start queries inside this block with ``partitions`` state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its shuffle (state) partition count in its checkpoint for good, so the
    count is chosen here, at the first start, and the session is left as it was.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer: DataStreamWriter, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``partitions`` state partitions (None keeps the session's)."""
    with state_partitions(spark, partitions):
        return writer.start()


def checkpoint_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a query's checkpoint; it survives restarts from that checkpoint."""
    line = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()
    return json.loads(line["value"])["id"]


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; if one ends with an error, stop the others and re-raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def supervise(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """When any of ``queries`` ends or fails, stop them all and raise its error.

    Other streaming queries of the session play no part.
    """
    until = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while all(q.isActive for q in queries) and (until is None or time.monotonic() < until):
            time.sleep(0.5)
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
