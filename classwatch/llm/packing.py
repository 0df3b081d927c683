"""Packing documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces of that length first. A
sequence is opened for the longest piece left. For each permitted length, its room is filled
by best fit from what is left to pack: always the piece that leaves the least room. The
lengths are then compared by their cost per unit of content, each shrunk to the cheapest
permitted length that still holds its contents, and the best of them becomes the sequence.

Pieces are dealt by hash into shards of about ``SHARD_PIECES``, each packed by one task
that sees ids and lengths only. An empty or null text is a piece of length 0. The same
rows give the same sequences whatever their order; repeated rows are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classwatch.llm.text import groups
from classwatch.sources.sinks import publish

LENGTHS = (2048, 4096, 8192, 16384, 32768)
SHARD_PIECES = 50_000
#: Cost of a sequence beside one unit per position: a fixed part, and attention's part that grows with the square.
FIXED_COST = 64.0
SQUARE_COST = 1 / 131072


def cost(length: int) -> float:
    """Cost of training on one sequence of ``length``."""
    return FIXED_COST + length + SQUARE_COST * length * length


def best_fit(room: int, counts: list[int], present: int) -> list[tuple[int, int]]:
    """(size, number) of the pieces that fill ``room``, each the longest that still fits.

    ``counts`` tells how many pieces of a size are left, and a bit of ``present`` whether there are any.
    """
    taken = []
    while fitting := present & ((2 << room) - 2):
        size = fitting.bit_length() - 1
        n = min(counts[size], room // size)
        room -= n * size
        taken.append((size, n))
        present &= ~(1 << size)
    return taken


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, given longest first, and each sequence's length."""
    price = {c: cost(c) for c in lengths}
    fitted = lambda used: min((c for c in lengths if c >= used), key=lambda c: (price[c], c))
    counts = np.bincount(sizes, minlength=max(lengths) + 1).tolist()
    following = np.searchsorted(-sizes, -np.arange(len(counts))).tolist()  # the next piece of every size
    present = sum(1 << size for size in np.unique(sizes).tolist() if size)
    place, offset, opened = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    while present:
        longest, best = present.bit_length() - 1, None
        counts[longest] -= 1
        rest = present if counts[longest] else present & ~(1 << longest)
        for room in (c - longest for c in lengths if c >= longest):
            taken = best_fit(room, counts, rest)
            used = longest + sum(size * n for size, n in taken)
            rate = price[fitted(used)] / used
            if best is None or rate < best[0]:
                best = rate, used, taken
        counts[longest] += 1
        at = 0
        for size, n in [(longest, 1), *best[2]]:
            pieces = slice(following[size], following[size] + n)
            place[pieces], offset[pieces] = len(opened), at + size * np.arange(n)
            following[size] += n
            counts[size] -= n
            at += size * n
            if not counts[size]:
                present &= ~(1 << size)
        opened.append(fitted(best[1]))
    # pieces without content take no room; they stand at the start of the first sequence
    return place, offset, np.array(opened or [fitted(0)] * bool(len(sizes)), np.int64)


def sequences(docs: DataFrame, id_column: str, length: Column, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per piece: its sequence and place there, and the part of the document it covers.

    ``length`` gives a document's length in the units of ``lengths``.
    """
    longest = max(lengths)
    sized = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("all"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("all") - 1, F.lit(0)), F.lit(longest).cast("long")))
    cut = sized.select("id", "all", starts.alias("start"))
    cut = cut.select("id", "start", F.least(F.col("all") - F.col("start"), F.lit(longest)).alias("size"))
    cut = publish(docs.sparkSession, cut, "packing-pieces")
    shards = -(-cut.count() // SHARD_PIECES) or 1
    dealt = cut.select(F.pmod(F.xxhash64("id", "start"), F.lit(shards)).alias("shard"), "id", "start", "size")
    dealt = dealt.repartition("shard").sortWithinPartitions("shard", F.desc("size"), "id", "start")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 1):
            sizes = table["size"].to_numpy()
            number, offset, fitted = pack(sizes, lengths)
            used = np.bincount(number, sizes).astype(np.int64)
            columns = {
                "sequence": table["shard"].to_numpy() * (1 << 32) + number,
                "capacity": fitted[number],
                "used": used[number],
                "offset": offset,
                "id": table["id"].combine_chunks(),
                "start": table["start"].to_numpy(),
                "size": sizes,
            }
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

    schema = "sequence long, capacity long, used long, offset long, id long, start long, size long"
    return dealt.mapInArrow(place, schema).withColumnRenamed("id", id_column)
