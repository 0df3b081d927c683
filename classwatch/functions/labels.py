"""Normalizing class labels so numeric and padded forms compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classwatch.functions.numbers import strip_spaces

# A decimal number whose value is integral: digits, then optionally a point
# and only zeros.
INTEGRAL_PATTERN = r"^([+-]?)(\d+)(\.0*)?$"


def normalize_label(raw: Column) -> Column:
    """Class key of a raw label text.

    White space is trimmed. Integral decimal text becomes the integer in plain
    decimal ('2.0', ' 2', '02' -> '2', '-0' -> '0'); other text stays as
    trimmed with its case; empty text and null give null. Works on digits as
    text, so arbitrarily long numbers never overflow.
    """
    trimmed = strip_spaces(raw)
    sign = F.regexp_extract(trimmed, INTEGRAL_PATTERN, 1)
    digits = F.regexp_replace(F.regexp_extract(trimmed, INTEGRAL_PATTERN, 2), "^0+", "")
    integer = (
        F.when(digits == "", F.lit("0"))
        .when(sign == "-", F.concat(F.lit("-"), digits))
        .otherwise(digits)
    )
    return (
        F.when(trimmed == "", F.lit(None).cast("string"))
        .when(trimmed.rlike(INTEGRAL_PATTERN), integer)
        .otherwise(trimmed)
    )
