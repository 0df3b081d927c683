"""Hard negatives: for an anchor and each of its positives, the best-scoring rows of other labels below the positive.

Components are scaled and floored to whole numbers, so scores are exact. Reference
directions are fitted on a bounded sample, and every vector is stored with its angles to
them. By the triangle inequality, two vectors are at least as far apart as their angles to
any reference differ, and at most as far as these add up to. Times the norms, with a margin
for rounding, this bounds the scores of an anchor with a whole tile of rows at once. A tile
is scored only if its bounds overlap the window in which the anchor still looks for rows.

Anchors and rows are cut into blocks of limited size, and every pair of blocks is one unit
of work, so neither the number of anchors nor a label, direction or vector shared by many
rows makes a task grow.

Rows with a null id or label, a null vector or a null or non-finite component take no part,
nor do vectors whose scaled norm is 2^32 or more. Of the others, two rows whose score passes
64 bits aren't matched. A shorter vector counts as ending in zeros, an empty one as zero. Of rows that repeat an id,
the one with the smallest label and vector stands for all. Other columns play no part. An
empty table gives no rows, and so does an anchor without a positive or a negative.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classwatch.llm.embedding_dedup import centres, matrix
from classwatch.llm.text import groups
from classwatch.sources.sinks import publish

SCALE = 256
REFERENCES = 16
SAMPLE_ROWS = 20_000
ANCHOR_BLOCK = 4096
ROW_BLOCK = 4096
TILE = 128
NORM_LIMIT = 2.0**32
LOWEST, HIGHEST = 1 - (1 << 63), (1 << 63) - 1

STORED = "id long, label string, home int, angles array<double>, `values` array<{}>"
FOUND = "anchor long, slot int, id long, score long"


def dense(column: pa.Array, size: int, fill=0, dtype=np.float64) -> np.ndarray:
    """A list column as a matrix; shorter lists end in ``fill``."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.full((len(column), size), fill, dtype)
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def stored_rows(vectors: DataFrame, size: int, references: np.ndarray, wide: bool = False) -> DataFrame:
    """Every vector as whole numbers (of 64 bits if ``wide``, else 32), with its angles to the references and the nearest of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                whole = np.floor(SCALE * dense(batch.column(2), size))
                norms = np.linalg.norm(whole, axis=1)
            fits = norms < NORM_LIMIT
            whole, norms = whole[fits], norms[fits]
            angles = np.arccos(np.clip(whole @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))
            home = angles.argmin(axis=1) if len(angles) else np.zeros(0, np.int64)
            kept = batch.filter(pa.array(fits))
            made = [pa.array(list(angles), pa.list_(pa.float64())), pa.array(list(whole.astype(np.int64 if wide else np.int32)), pa.list_(pa.int64() if wide else pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array(home, pa.int32()), *made], names=["id", "label", "home", "angles", "values"]
            )

    return vectors.select("id", "label", "vector").mapInArrow(run, STORED.format("long" if wide else "int"))


class Best:
    """The first ``k`` rows of every anchor and slot: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.scores = np.full((slots, anchors, k), LOWEST, np.int64)
        self.ids = np.full((slots, anchors, k), HIGHEST, np.int64)

    def add(self, slot: int, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` (one row for each of ``who``) of the rows ``ids``, which are in ascending order."""
        k = self.scores.shape[2]
        better = scores.max(axis=1) >= np.maximum(self.scores[slot, who, -1], LOWEST + 1)
        who, scores = who[better], scores[better]
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        all_scores = np.hstack([self.scores[slot, who], np.take_along_axis(scores, order, axis=1)])
        all_ids = np.hstack([self.ids[slot, who], ids[order]])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        self.scores[slot, who] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[slot, who] = np.take_along_axis(all_ids, order, axis=1)


def score_bounds(angles: np.ndarray, norms: np.ndarray, tile_angles: np.ndarray, tile_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every anchor with any row of a tile."""
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1)
    farthest = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1)
    sizes = norms[:, None] * np.array([tile_norms.min(), tile_norms.max()])
    margin = 1 + 1e-6 * sizes[:, 1]  # angles of nearly parallel vectors are exact to about 1e-8
    return (sizes * np.cos(farthest)[:, None]).min(axis=1) - margin, (sizes * np.cos(nearest)[:, None]).max(axis=1) + margin


def compare(size: int, references: int, slots: int, k: int, same_label: bool):
    """For each pair of blocks, the best rows of every anchor and slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 2):
            is_anchor = table["is_anchor"].to_numpy()
            ids = table["id"].to_numpy()
            labels = table["label"].combine_chunks().dictionary_encode()
            labels = (labels.combine_chunks() if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
            whole = dense(table["values"].combine_chunks(), size)
            angles, norms = dense(table["angles"].combine_chunks(), references), np.linalg.norm(whole, axis=1)
            a, rows = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
            if not len(a) or not len(rows):
                continue
            if norms[a].max() * norms[rows].max() >= 2.0**53:
                whole = whole.astype(np.int64)  # slower, but doubles would round
            large = norms[a].max() * norms[rows].max() >= 2.0**62
            windows = [dense(table[c].combine_chunks().take(pa.array(a)), slots, fill, np.int64) for c, fill in (("low", HIGHEST), ("high", LOWEST))]
            best = Best(len(a), slots, k)
            for start in range(0, len(rows), TILE):
                tile = rows[start : start + TILE]
                tile = tile[np.argsort(ids[tile])]
                least, most = score_bounds(angles[a], norms[a], angles[tile], norms[tile])
                wanted = np.maximum(windows[0], best.scores[:, :, -1].T)
                open_slots = (most[:, None] >= wanted) & (least[:, None] <= windows[1])
                who = np.flatnonzero(open_slots.any(axis=1))
                if not len(who):
                    continue
                scores = (whole[a[who]] @ whole[tile].T).astype(np.int64)
                allowed = (labels[a[who], None] == labels[tile]) == same_label
                allowed &= ids[a[who], None] != ids[tile]
                if large:
                    allowed &= np.abs(whole[a[who]].astype(float) @ whole[tile].T.astype(float)) < 2.0**63 - 2.0**13
                for slot in range(slots):
                    own = open_slots[who, slot]
                    if own.any():
                        low, high = (w[who[own], slot, None] for w in windows)
                        inside = allowed[own] & (scores[own] >= low) & (scores[own] <= high)
                        best.add(slot, who[own], np.where(inside, scores[own], LOWEST), ids[tile])
            slot, anchor, place = np.nonzero(best.scores > LOWEST)
            made = [ids[a[anchor]], slot.astype(np.int32), best.ids[slot, anchor, place], best.scores[slot, anchor, place]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=["anchor", "slot", "id", "score"])

    return run


def search(rows: DataFrame, anchors: DataFrame, size: int, references: int, slots: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, slot, id, score, place): the first ``k`` rows in every window of every anchor.

    ``anchors`` are stored rows with their windows, the arrays ``low`` and ``high``.
    """
    groups_of_anchors = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    # rows that point the same way share a block, so that the bounds of its tiles are narrow
    sizes = dict(rows.groupBy("home").count().collect())  # one count for each reference
    blocks = [-(-sizes.get(home, 0) // ROW_BLOCK) for home in range(references)]
    before = [sum(blocks[:home]) for home in range(references)]
    own = lambda numbers: F.element_at(F.array(*[F.lit(n).cast("long") for n in numbers]), F.col("home") + 1)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    plain = ["id", "label", "angles", "values"]
    row_side = rows.select(
        every(groups_of_anchors).alias("a"), (own(before) + F.pmod(F.xxhash64("id"), own(blocks))).alias("b"), F.lit(False).alias("is_anchor"),
        F.element_at("angles", F.col("home") + 1).alias("angle"), *plain,
        F.expr("cast(null as array<long>)").alias("low"), F.expr("cast(null as array<long>)").alias("high"),
    )
    anchor_side = anchors.select(
        F.pmod(F.xxhash64("id"), F.lit(groups_of_anchors)).alias("a"), every(sum(blocks)).alias("b"), F.lit(True).alias("is_anchor"),
        F.lit(0.0).alias("angle"), *plain, "low", "high",
    )
    work = row_side.unionByName(anchor_side).repartition("a", "b").sortWithinPartitions("a", "b", "is_anchor", "angle")
    found = work.mapInArrow(compare(size, references, slots, k, same_label), FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row where ``anchors`` holds.

    The positives of an anchor are its first ``positives`` rows of the same label. A negative of one scores
    ``low_percent`` to ``high_percent`` of it. ``anchors`` is a condition on the column ``id``.
    """
    spark = vectors.sparkSession
    sound = "id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"),
    ).where(sound)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    rows = publish(spark, rows, "labelled-vectors")
    largest = F.max(F.expr("array_max(transform(vector, x -> abs(x)))"))
    n, size, largest = rows.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1)), largest).first()
    size, wide = size or 1, (largest or 0) * SCALE >= 2**31 - 1
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / max(1, n)) * (1 << 30))
    sample = rows.where(chosen & F.exists("vector", lambda x: x != 0)).orderBy("id").select("vector").toArrow()["vector"].combine_chunks()
    references = centres(matrix(sample, size), REFERENCES) if len(sample) else np.eye(1, size)
    stored = publish(spark, stored_rows(rows, size, references, wide), "stored-angles")

    asked = stored.where(anchors)
    everything = {"low": F.array(F.lit(LOWEST + 1)), "high": F.array(F.lit(HIGHEST))}
    near = search(stored, asked.withColumns(everything), size, len(references), 1, positives, True)
    near = publish(spark, near, "positives").select("anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # whole-number limits; a negative positive score leaves no room between them
    score = F.col("positive_score").cast("decimal(20, 0)")
    low, high = (F.expr(f"cast({x} as long)") for x in (f"ceil(wide * {low_percent} / 100)", f"floor(wide * {high_percent} / 100)"))
    limits = near.withColumn("wide", score).withColumn("low", low).withColumn("high", high)
    limits = limits.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "low", "high"))).alias("w"))
    limits = limits.select("id", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    far = search(stored, asked.join(limits, "id"), size, len(references), positives, negatives, False)
    far = far.select("anchor", (F.col("slot") + 1).alias("place"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
