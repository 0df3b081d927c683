"""Turning feature text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def strip_spaces(text: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as a double; empty, 'NA', 'NaN' and other text give null."""
    trimmed = strip_spaces(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
