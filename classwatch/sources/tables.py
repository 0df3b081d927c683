"""Reading the monitor's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAMPLE_MESSAGES = "sample_messages"
LABEL_MESSAGES = "label_messages"
WINE_RECORDS = "wine_records"
MATRIX_MESSAGES = "matrix_messages"
ROLLUP_MESSAGES = "rollup_messages"
BATCH_LEDGER = "batch_ledger"
MODEL_COEFFICIENTS = "model_coefficients"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes the columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding at least one input partition per core.

    A table stored in a few large row groups scans as a few tasks; it is then
    redistributed round-robin before decoding. Large inputs already have more
    splits than cores and pass through unchanged, so nothing is shuffled at scale.
    """
    target = default_parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a Spark Connect session exposes no RDDs
        return df
    if target and partitions < target:
        return df.repartition(target)
    return df


def default_parallelism(spark: SparkSession) -> int | None:
    """Cores of the cluster, or None when the session cannot tell."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        value = spark.conf.get("spark.default.parallelism", None)
        return int(value) if value else None


def read_messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A message table ready for decoding (see ``spread``)."""
    return spread(read_table(spark, tables_dir, name))
