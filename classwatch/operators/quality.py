"""Ingest quality: what decoding and cleaning drop, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.functions.labels import normalize_label
from classwatch.functions.times import utc_day
from classwatch.sources.messages import (
    LABEL_FIELDS,
    SAMPLE_FIELDS,
    complete,
    decode_labels,
    decode_samples,
    null_fields,
    q,
)


QUALITY_ENVELOPE = ("msg_offset", "msg_key", "broker_ts", "value")


def classify_samples(messages: DataFrame) -> DataFrame:
    """Decoded samples with ``status``: invalid_json, incomplete or kept."""
    decoded = decode_samples(messages, QUALITY_ENVELOPE)
    return decoded.withColumn(
        "status",
        F.when(F.col("malformed"), "invalid_json").when(~complete(SAMPLE_FIELDS), "incomplete").otherwise("kept"),
    )


def classify_labels(messages: DataFrame) -> DataFrame:
    """Decoded, normalized labels with ``status``: invalid_json, incomplete or kept."""
    decoded = decode_labels(messages, QUALITY_ENVELOPE).withColumn("true_label", normalize_label(F.col("true_label")))
    return decoded.withColumn(
        "status",
        F.when(F.col("malformed"), "invalid_json").when(~complete(LABEL_FIELDS), "incomplete").otherwise("kept"),
    )


def quarantine_samples(messages: DataFrame) -> DataFrame:
    """The sample messages cleaning drops, with the reason and the fields that failed.

    Rows are dropped by a generator: a filter would be pushed below decoding and repeat it.
    """
    classified = classify_samples(messages)
    row = F.array(F.struct(*[q(c).alias(c) for c in classified.columns]))
    dropped = classified.select(F.inline(F.when(F.col("status") != "kept", row)))
    return dropped.select(
        "msg_offset",
        "msg_key",
        "broker_ts",
        F.when(F.col("malformed"), "invalid_json").otherwise("incomplete").alias("reason"),
        F.when(F.col("malformed"), F.array(*[F.lit(f) for f in SAMPLE_FIELDS]))
        .otherwise(null_fields(SAMPLE_FIELDS))
        .alias("bad_fields"),
        "value",
    )


def daily_quality(classified: DataFrame, topic: str) -> DataFrame:
    """Daily received, malformed, incomplete and kept counts of one topic (UTC day of broker_ts)."""
    s = F.col("status")
    agg = classified.groupBy(utc_day(F.col("broker_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(s == "invalid_json", 1)).alias("n_invalid_json"),
        F.count(F.when(s == "incomplete", 1)).alias("n_incomplete"),
        F.count(F.when(s == "kept", 1)).alias("n_kept"),
    )
    return agg.select(
        F.lit(topic).alias("topic"),
        "day",
        "n_messages",
        "n_invalid_json",
        "n_incomplete",
        "n_kept",
        (F.col("n_kept") / F.col("n_messages")).alias("kept_share"),
    )
