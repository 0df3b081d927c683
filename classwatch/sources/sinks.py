"""Writing job outputs to the shared work folder and reading them back.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir``
(or an explicit path, or the session's warehouse folder when neither is
given), never to a machine-local temporary folder. Writing an
intermediate table and reading it back also cuts lineage, so a lost executor
only recomputes from the last written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A session that names none falls back to its warehouse folder, where the
    cluster keeps managed tables.
    """
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:  # a Spark Connect session has no SparkContext
        path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/classwatch-work"
    return path.rstrip("/")


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for one output of one run."""
    return f"{shared_dir(spark)}/classwatch/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must not exist yet) and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` to ``output`` (or a fresh shared folder) and return the written table."""
    return write_table(df, output or new_output(spark, name))


def write_messages(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Write one message per line (a folder of text files), as a topic would receive them."""
    df.select(value_col).write.mode("errorifexists").text(path)
