"""Column-level helpers: parsing, normalizing and time bucketing."""

from classwatch.functions.labels import normalize_label
from classwatch.functions.numbers import parse_decimal
from classwatch.functions.times import (
    hour_start,
    parse_event_time,
    utc_day,
    window_start_of,
)

__all__ = [
    "normalize_label",
    "parse_decimal",
    "parse_event_time",
    "hour_start",
    "utc_day",
    "window_start_of",
]
