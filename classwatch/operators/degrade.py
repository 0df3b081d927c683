"""Masking features at random to measure sensitivity to missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classwatch.sources.messages import q

_UNIT = float(2**53)


def unit_hash(*cols: Column) -> Column:
    """A deterministic value in [0, 1) from the given columns (53 bits of xxhash64)."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / _UNIT


def mask_features(df: DataFrame, features: Sequence[str], p: Column | float, seed: int = 0, key: str = "msg_offset") -> DataFrame:
    """Null each feature independently with probability ``p``.

    The draw for a row and feature is a hash of (seed, row key, feature
    name), so reruns give the same mask and rows need no shuffle.
    """
    p_col = p if isinstance(p, Column) else F.lit(float(p))
    return df.withColumns(
        {
            f: F.when(unit_hash(F.lit(seed), F.col(key), F.lit(f)) >= p_col, q(f))
            for f in features
        }
    )
