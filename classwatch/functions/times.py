"""Event-time parsing and epoch-aligned bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time with a space or 'T', up to six fraction digits and an
# optional 'Z'. Text without a zone is taken as UTC.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: Column) -> Column:
    """Read event-time text as a UTC timestamp; anything else gives null.

    The text is checked against the accepted shape first, then given an
    explicit 'Z' so the cast never depends on the session time zone.
    Impossible dates such as February 30 give null through ``try_cast``.
    """
    with_zone = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def window_start_of(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` aligned to the Unix epoch."""
    step = int(seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return window_start_of(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as a date, whatever the session time zone."""
    day_micros = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(day_micros)).cast("int"))
