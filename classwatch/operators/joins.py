"""Pairing samples with the labels that arrive after them.

The join is an equi-join on id with a time band: a label pairs with a sample
of the same id when ``sample_time <= label_time <= sample_time + tolerance``,
both ends inclusive. Spark has no native range join, so the band is
bucketized: each row gets the epoch bucket of its time (buckets are several
tolerances wide) and a sample is also offered to the next bucket only when its
band crosses into it. The join then runs on ``(id, bucket)``, so an id that
recurs all over the stream never multiplies rows outside a bucket, and the
band condition is kept in its additive form so a streaming join can evict
state behind the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE_SECONDS = 10
# Bucket width as a multiple of the tolerance: wider buckets duplicate fewer
# samples, narrower ones compare fewer rows for a recurring id.
BUCKET_TOLERANCES = 6


def _bucket_micros(tolerance_seconds: float) -> int:
    return max(int(tolerance_seconds * 1_000_000) * BUCKET_TOLERANCES, 1_000_000)


def band_join(
    samples: DataFrame,
    labels: DataFrame,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
    lower_seconds: float = 0.0,
    sample_cols: list[str] | None = None,
    label_cols: list[str] | None = None,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Every (sample, label) pair with equal id and label time in the band.

    Inputs need ``msg_offset``, ``id`` and ``time_stamp``. The band is
    ``[sample_time - lower_seconds, sample_time + tolerance_seconds]``;
    ``bucket_seconds`` overrides the bucket width.
    Output: sample_offset, label_offset, id, time_stamp (the sample's),
    label_time, plus ``sample_cols`` and ``label_cols``.
    """
    sample_cols = sample_cols or []
    label_cols = label_cols or []
    width = (
        int(bucket_seconds * 1_000_000) if bucket_seconds else _bucket_micros(tolerance_seconds + lower_seconds)
    )
    lo = int(lower_seconds * 1_000_000)
    hi = int(tolerance_seconds * 1_000_000)

    s_micros = F.unix_micros(F.col("time_stamp"))
    first = F.floor((s_micros - F.lit(lo)) / F.lit(width))
    last = F.floor((s_micros + F.lit(hi)) / F.lit(width))
    s = samples.select(
        F.col("msg_offset").alias("sample_offset"),
        F.col("id"),
        F.col("time_stamp"),
        *[F.col(f"`{c}`") for c in sample_cols],
        F.explode(F.sequence(first, last)).alias("_bucket"),
    )
    l_micros = F.unix_micros(F.col("time_stamp"))
    lab = labels.select(
        F.col("msg_offset").alias("label_offset"),
        F.col("id").alias("_label_id"),
        F.col("time_stamp").alias("label_time"),
        *[F.col(f"`{c}`") for c in label_cols],
        F.floor(l_micros / F.lit(width)).alias("_label_bucket"),
    )
    cond = (
        (s["id"] == lab["_label_id"])
        & (s["_bucket"] == lab["_label_bucket"])
        & (lab["label_time"] >= s["time_stamp"] - F.expr(f"INTERVAL {lo} MICROSECONDS"))
        & (lab["label_time"] <= s["time_stamp"] + F.expr(f"INTERVAL {hi} MICROSECONDS"))
    )
    return s.join(lab, cond, "inner").drop("_bucket", "_label_bucket", "_label_id")


def join_labels(
    samples: DataFrame,
    labels: DataFrame,
    tolerance_seconds: float = DEFAULT_TOLERANCE_SECONDS,
    sample_cols: list[str] | None = None,
    label_cols: list[str] | None = None,
) -> DataFrame:
    """Pairs with ``sample_time <= label_time <= sample_time + tolerance``.

    Repeated ids and repeated deliveries give every pair; unpaired rows vanish.
    """
    label_cols = label_cols if label_cols is not None else ["true_label"]
    return band_join(samples, labels, tolerance_seconds, 0.0, sample_cols, label_cols)
