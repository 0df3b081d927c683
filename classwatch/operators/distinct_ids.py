"""How many different sample ids came per minute and per longer window.

Each minute keeps a sketch of its ids. Sketches merge, so an id that recurs counts once in the
longer window too, which plain counts of the minutes can't give. The estimate is off by about 1%
as a rule, and exact for a few ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.functions.times import window_start_of
from classwatch.operators.confusion import check_multiple

LENGTHS = (60, 300, 3600, 86_400)
#: Binary logarithm of a sketch's registers: at most 8 KB a window.
SKETCH_BITS = 13


def id_summaries(samples: DataFrame, seconds: int = LENGTHS[0]) -> DataFrame:
    """Number of samples and sketch of ids per window of ``seconds``."""
    # sketches pass over empty text, so ids go in as hashes
    ids = F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS).alias("ids")
    window = window_start_of(F.col("time_stamp"), seconds).alias("window_start")
    return samples.groupBy(window).agg(F.count(F.lit(1)).alias("n_samples"), ids)


def merge_summaries(summaries: DataFrame, seconds: int) -> DataFrame:
    """The summaries of longer windows from those of shorter ones."""
    window = window_start_of(F.col("window_start"), seconds).alias("window_start")
    return summaries.groupBy(window).agg(F.sum("n_samples").alias("n_samples"), F.hll_union_agg("ids").alias("ids"))


def distinct_ids(summaries: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Samples and estimated different ids at every window length; ``summaries`` are of the first, each length is merged from the one before."""
    levels = [summaries]
    for shorter, longer in zip(lengths, lengths[1:]):
        check_multiple(longer, shorter)
        levels.append(merge_summaries(levels[-1], longer))
    counted = [
        level.select(F.lit(int(s)).cast("long").alias("length_s"), "window_start", "n_samples", F.hll_sketch_estimate("ids").alias("n_ids"))
        for s, level in zip(lengths, levels)
    ]
    return reduce(DataFrame.unionByName, counted)
