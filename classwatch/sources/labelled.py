"""The labelled dataset: a delimited file with a header, features and a target column.

It feeds model training and can be replayed as sample and label records that
share an id, the way a producer publishes a labelled dataset to the monitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.functions.labels import normalize_label
from classwatch.functions.numbers import parse_decimal
from classwatch.functions.times import parse_event_time
from classwatch.sources.messages import FEATURES


def dataset_name(feature: str) -> str:
    """Column name of a sample feature in the labelled dataset ('Malic.acid' -> 'malic_acid')."""
    return feature.lower().replace(".", "_")


DATASET_FEATURES = [dataset_name(f) for f in FEATURES]


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a delimited text file with a header; every column stays text (no inference)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)


def require_target(df: DataFrame, target: str) -> None:
    """Fail before any work when the target column is absent."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} not found; columns are {df.columns}")


def typed_dataset(records: DataFrame, target: str = "target") -> DataFrame:
    """Features as doubles, the target normalized, time parsed; nothing is dropped."""
    require_target(records, target)
    return records.select(
        "record_no",
        "id",
        *[parse_decimal(F.col(f)).alias(f) for f in DATASET_FEATURES],
        normalize_label(F.col(target)).alias("target"),
        parse_event_time(F.col("time_stamp")).alias("time_stamp"),
    )


def _supplied_id_prefix(records: DataFrame) -> str:
    """A prefix no given id starts with, so supplied ids never collide with given ones."""
    k = 0
    while True:
        prefix = f"record-{k}-" if k else "record-"
        if records.where(F.col("id").startswith(prefix)).limit(1).count() == 0:
            return prefix
        k += 1


def _identity(records: DataFrame, fallback_time: str) -> tuple[Column, Column]:
    prefix = _supplied_id_prefix(records)
    sid = F.coalesce(F.col("id"), F.concat(F.lit(prefix), F.col("record_no").cast("string")))
    ts = F.coalesce(parse_event_time(F.col("time_stamp")), F.lit(fallback_time).cast("timestamp"))
    return sid, ts


DEFAULT_FALLBACK_TIME = "1970-01-01T00:00:00Z"


def split_labelled(
    records: DataFrame, target: str = "target", fallback_time: str = DEFAULT_FALLBACK_TIME
) -> tuple[DataFrame, DataFrame]:
    """Split dataset rows into sample records and label records sharing id and time.

    A missing id becomes ``record-<record_no>`` under a prefix no given id
    uses; a missing or unreadable time becomes ``fallback_time``. Both outputs
    are computed with the same rule, so they agree for every record.
    """
    require_target(records, target)
    sid, ts = _identity(records, fallback_time)
    samples = records.select("record_no", sid.alias("id"), *DATASET_FEATURES, ts.alias("time_stamp"))
    labels = records.select("record_no", sid.alias("id"), F.col(target).alias("true_label"), ts.alias("time_stamp"))
    return samples, labels
