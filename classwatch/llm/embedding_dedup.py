"""Near-duplicate embeddings: all pairs of vectors with a cosine of at least 0.95.

Equal vectors become one class first. The classes are dealt at random into blocks of
limited size, and every two blocks, and every block with itself, are one unit of work.
So a task holds two blocks at most, however many vectors there are and however many of
them are alike. The units are run in rounds, which keeps the rows shuffled at a time in
proportion to the table; the number of units still grows with the square of the blocks.

Inside a unit, two exact bounds leave out what can't be linked. Vectors are sorted by the
nearest of a few centres and cut into tiles. By the triangle inequality, two vectors are at
least as far apart as their angles to any centre differ, which rules out whole tiles. For
the other tiles, a cosine is at most the product over the leading axes plus the product of
the lengths of the remainders. Only what reaches the limit by this bound is compared in
full. Centres and axes are fitted on a bounded sample; no link is missed, whatever it was.

Vectors that are null, empty, zero or hold a null or non-finite component link with
nothing. A shorter vector counts as ending in zeros. Rows that repeat an id are compared
like any other rows, and each gets its own result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.llm.collocations import without_old_shuffles
from classwatch.llm.components import components
from classwatch.llm.text import groups
from classwatch.sources.sinks import publish

COSINE = 0.95
SAMPLE_ROWS = 20_000
CELL_ROWS = 4096
CELLS = 32
BLOCK = 32_768
BLOCK_VALUES = 1 << 21
ROUND_VALUES = 1 << 26
TILE = 1024
AXES = 23
ITERATIONS = 8


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision, one row for each list."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: centres are the directions of their members' sums."""
    found = sample[:: max(1, len(sample) // cells)][:cells].copy()
    for _ in range(ITERATIONS):
        own = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1)
        found[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return np.unique(found, axis=0)


def leading_axes(sample: np.ndarray) -> np.ndarray:
    """The orthogonal directions, one a column, along which the sample is longest."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :AXES]


def forest(hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row, column) that connect what the True entries of ``hits`` connect."""
    left = hits.any(axis=1)
    while left.any():
        first = int(left.argmax())
        columns = hits[first]
        while True:
            rows = hits[:, columns].any(axis=1)
            wider = hits[rows].any(axis=0)
            if (wider == columns).all():
                break
            columns = wider
        found, rows = np.flatnonzero(columns), np.flatnonzero(rows)
        yield np.full(len(found), first), found
        yield rows, np.full(len(rows), found[0])
        left[rows] = False


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` rows that each one reaches by the links (a, b)."""
    low = np.arange(n)
    while True:
        least, new = np.minimum(low[a], low[b]), low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


class Tiles:
    """The vectors of a unit, sorted by side and nearest centre, in tiles of neighbours with their bounds."""

    def __init__(self, column: pa.Array, first: np.ndarray, size: int, middle: np.ndarray, axes: np.ndarray):
        n, self.column, self.size = len(column), column, size
        angles, rough = np.empty((n, len(middle)), np.float32), np.empty((n, axes.shape[1] + 1), np.float32)
        for at in range(0, n, TILE):
            part, rows = slice(at, at + TILE), matrix(column.slice(at, TILE), size)
            angles[part] = np.arccos(np.clip(rows @ middle.T, -1, 1))
            leading = rows @ axes
            rough[part] = np.column_stack([leading, np.sqrt(np.maximum(1 - (leading * leading).sum(axis=1), 0))])
        self.order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), ~first))
        self.rough, angles = rough[self.order], angles[self.order]
        half = int(first.sum())
        self.starts = np.array([*range(0, half, TILE), *range(half, n, TILE)])
        self.ends = np.append(self.starts[1:], n)
        self.first = self.starts < half
        self.low, self.high = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)

    def near(self, tile: int, others: np.ndarray) -> np.ndarray:
        """Those of the tiles ``others`` that could hold a partner of a vector in ``tile``."""
        apart = np.maximum(self.low[others] - self.high[tile], self.low[tile] - self.high[others]).max(axis=1)
        return others[apart <= math.acos(COSINE) + 1e-5]

    def full(self, rows: np.ndarray) -> np.ndarray:
        """Unit vectors in double precision."""
        return matrix(self.column.take(pa.array(self.order[rows])), self.size)

    def linked(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of two tiles, and a matrix that says which of them reach the limit."""
        most = self.rough[self.starts[a] : self.ends[a]] @ self.rough[self.starts[b] : self.ends[b]].T
        if most.max() < COSINE - 1e-4:
            return np.zeros(0, int), np.zeros(0, int), np.zeros((0, 0), bool)
        left = np.flatnonzero(most.max(axis=1) >= COSINE - 1e-4)
        right = np.flatnonzero(most[left].max(axis=0) >= COSINE - 1e-4)
        left, right = left + self.starts[a], right + self.starts[b]
        return left, right, self.full(left) @ self.full(right).T >= COSINE


def compare(size: int, middle: np.ndarray, axes: np.ndarray):
    """For each unit, the links that connect its vectors (n = 0) and how many others each is linked with (a = b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 2):
            first = table["first"].to_numpy()
            tiles = Tiles(table["vector"].combine_chunks(), first, size, middle, axes)
            ids, copies = table["class"].to_numpy()[tiles.order], table["copies"].to_numpy()[tiles.order].astype(float)
            alone, others, pairs = table["offset"][0].as_py() == 0, np.zeros(len(ids)), [np.zeros((2, 0), np.int64)]
            for b in range(len(tiles.starts)) if alone else np.flatnonzero(~tiles.first):
                for a in tiles.near(b, np.arange(b + 1) if alone else np.flatnonzero(tiles.first)):
                    left, right, hits = tiles.linked(a, b)
                    hits &= ids[left, None] != ids[right]
                    if not hits.any():
                        continue
                    others[left] += hits @ copies[right]
                    if a != b:
                        others[right] += copies[left] @ hits
                    few = hits.sum() <= sum(hits.shape)
                    pairs += [np.stack([left[i], right[j]]) for i, j in ([np.nonzero(hits)] if few else forest(hits))]
            low = roots(len(ids), *np.hstack(pairs))
            some, hung = np.flatnonzero(others), np.flatnonzero(low != np.arange(len(ids)))
            made = [ids[np.append(some, hung)], ids[np.append(some, low[hung])], np.append(others[some], 0 * hung).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=["a", "b", "n"])

    return run


def units(classes: DataFrame, blocks: int, offsets: range) -> DataFrame:
    """Every class in each unit that needs it: a block and the one ``offset`` further on, in a circle."""
    placed = classes.withColumn("block", F.pmod(F.xxhash64("class"), F.lit(blocks)))
    placed = placed.withColumn("offset", F.explode(F.array(*[F.lit(d).cast("long") for d in offsets])))
    placed = placed.withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    placed = placed.withColumn("unit", F.when(F.col("first"), F.col("block")).otherwise(F.pmod(F.col("block") - F.col("offset"), F.lit(blocks))))
    # a block meets itself once, and so do blocks on opposite sides of the circle
    placed = placed.where(f"(offset > 0 or first) and (2 * offset < {blocks} or unit < offset or offset = 0)")
    return placed.select("offset", "unit", "first", "class", "copies", "vector")


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's id, ``n_links`` (linked other vectors), ``component_id`` and whether it is ``kept``."""
    spark = vectors.sparkSession
    single = vectors.select(F.col(vector).alias("v")).schema["v"].dataType.simpleString() == "array<float>"
    values = F.col(vector) if single else F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector"))
    sound = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x != 0)"
    classes = rows.where(f"id is not null and {sound}").groupBy("vector")
    with without_old_shuffles(spark):
        classes = publish(spark, classes.agg(F.min("id").alias("class"), F.count("*").alias("copies")), "embedding-classes")
        n, size = classes.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
        size = size or 1
        chosen = F.pmod(F.xxhash64("class"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 30))
        sample = matrix(classes.where(chosen).orderBy("class").select("vector").toArrow()["vector"].combine_chunks(), size)
        middle = centres(sample, min(CELLS, -(-n // CELL_ROWS))) if len(sample) else np.eye(1, size)
        work = compare(size, middle, leading_axes(sample))

        blocks = max(1, -(-n // max(1, min(BLOCK, BLOCK_VALUES // size))))
        step = max(1, ROUND_VALUES // (2 * size * max(1, n)))
        links = []
        for start in range(0, blocks // 2 + 1, step):
            placed = units(classes, blocks, range(start, min(start + step, blocks // 2 + 1)))
            placed = placed.repartition("offset", "unit").sortWithinPartitions("offset", "unit")
            links.append(publish(spark, placed.mapInArrow(work, "a long, b long, n long"), "embedding-links"))
        links = reduce(DataFrame.unionByName, links)
        joined = components(links.where("a != b")).withColumnRenamed("node", "class")
    counts = links.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    found = classes.join(counts, "class", "left").join(joined, "class", "left")
    found = found.select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
