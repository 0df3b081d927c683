"""Sessions of each device: stretches of samples parted by silence.

Samples are first counted per device and clock interval as long as the allowed gap. No silence
inside such an interval can part a session, so its first and last time and its count say all that
is needed. These summaries add up in any order, which lets late samples join sessions, and a
device that sends a third of all samples has no more of them than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classwatch.functions.times import MICROS_PER_SECOND, window_start_of

GAP_SECONDS = 3600
INTERVAL_KEY = ["msg_key", "interval_start"]
INTERVAL_SCHEMA = "msg_key string, interval_start timestamp, first timestamp, last timestamp, n bigint"


def device_intervals(samples: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """First and last time and number of samples per device and interval of ``gap_seconds``."""
    if gap_seconds <= 0:
        raise ValueError("the gap must be positive")
    return samples.groupBy("msg_key", window_start_of(F.col("time_stamp"), gap_seconds).alias("interval_start")).agg(
        F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last"), F.count(F.lit(1)).alias("n")
    )


def device_sessions(intervals: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions from the intervals of ``device_intervals``; silence of exactly the gap doesn't end one.

    ``silent_s`` runs to the device's next session or, after its last one, to the latest sample of any device.
    """
    latest = intervals.agg(F.max("last")).first()[0]
    in_order = Window.partitionBy("msg_key").orderBy("interval_start")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.coalesce(silence > int(gap_seconds) * MICROS_PER_SECOND, F.lit(False)).cast("long")
    numbered = intervals.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    sessions = numbered.groupBy("msg_key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_samples")
    )
    following = F.lead("session_start").over(Window.partitionBy("msg_key").orderBy("session"))
    sessions = sessions.withColumn("following", following)
    until = F.coalesce("following", F.lit(latest).cast("timestamp"))
    return sessions.select(
        "msg_key", "session_start", "session_end", "n_samples", F.col("following").isNotNull().alias("resumed"),
        ((F.unix_micros(until) - F.unix_micros("session_end")) / MICROS_PER_SECOND).alias("silent_s"),
    )
