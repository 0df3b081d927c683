"""Groups of documents whose sets of word shingles are similar.

Two documents link when the Jaccard similarity of their sets of five-word shingles
is at least 0.75, and a group is everything that links reach. No link is missed:

1. Equal sets become one class, held by its smallest id.
2. A set that links with another has at most a quarter of its shingles to itself.
   One pass over half of the shingle space drops the sets that have more.
3. What is left is joined on rare shingles: ordered by frequency, two linked sets
   share one among the first quarter of each. That gives blocks of candidates.
4. A signature tree finds the links inside each block. In a block with more shingles
   than ``BLOCK_SHINGLES``, every set is first held against the block's most typical
   one. Those that link with it are one group already, so only the others are compared
   with the rest, part by part in separate tasks.

A document with one to four words has its whole sequence as its only shingle. One
without words has an empty set, links with nothing and is its own group, as is one
with a null id. Rows that repeat an id are in that id's groups; the row's own text
decides its ``n_shingles``. Other columns play no part, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classwatch.llm.components import components
from classwatch.llm.signature_tree import similar
from classwatch.llm.text import (
    CODES,
    LOWERED,
    SPACE,
    groups,
    map_texts,
    mix,
    pieces,
    repeats,
    runs,
    span_hashes,
    text_bytes,
    windows,
)
from classwatch.sources.sinks import publish

SHINGLE_WORDS = 5
PERCENT = 75
BLOCK_SHINGLES = 250_000
#: Text that a worker shingles at once; its sets take many times that memory.
PIECE_BYTES = 1 << 19
#: Ids that are sent to every executor rather than joined by a shuffle, at most (8 bytes each).
BROADCAST_IDS = 2_000_000


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every distinct shingle, text by text."""
    data, offsets = text_bytes(column)
    starts, ends, owner = runs(~SPACE[data], offsets)
    words = span_hashes(data, starts, ends, CODES[LOWERED])
    hashes, first = windows(words, owner, SHINGLE_WORDS)
    found, of = [hashes], [owner[first]]
    n_words = np.bincount(owner, minlength=len(column))
    for n in range(1, SHINGLE_WORDS):
        short = n_words[owner] == n
        hashes, first = windows(words[short], owner[short], n)
        found.append(hashes)
        of.append(owner[short][first])
    hashes, owner = np.concatenate(found), np.concatenate(of)
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    earlier, _ = repeats(hashes, owner)
    return owner[~earlier], hashes[~earlier]


def signatures(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit value for each text that depends on its set of shingles alone."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    edges = np.searchsorted(owner, np.arange(n + 1))
    return (total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def profile(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``n_shingles`` and ``signature`` of every document."""

    def measure(column: pa.Array) -> list:
        owner, hashes = shingle_sets(column)
        return [np.bincount(owner, minlength=len(column)), signatures(owner, hashes, len(column))]

    return map_texts(docs, text, "n_shingles long, signature long", measure, keep, PIECE_BYTES)


def half_of_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles from half of the hash space, with the signature of their set.

    A shingle that several sets of a piece hold is sent once and marked, and a set that
    the task has already sent is left out, so common passages and copies stay small.
    """
    sent: set[int] = set()
    for batch in batches:
        for piece in pieces(batch, PIECE_BYTES):
            owner, hashes = shingle_sets(piece.column(0))
            marks = signatures(owner, hashes, len(piece))
            new = np.zeros(len(piece), bool)
            for i, mark in enumerate(marks.tolist()):
                if mark not in sent:
                    sent.add(mark)
                    new[i] = True
            keep = new[owner] & (hashes >> np.uint64(63) == 0)
            owner, hashes = owner[keep], hashes[keep]
            order = np.argsort(hashes, kind="stable")
            owner, hashes = owner[order], hashes[order]
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
            many = np.diff(np.concatenate([np.flatnonzero(first), [len(hashes)]])) > 1
            columns = [hashes[first].view(np.int64), marks[owner[first]], many]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["shingle", "signature", "shared"])


def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of every document with its id and the size of its set, from (text, id, signature).

    A text whose set isn't the one of that signature is another row of a repeated id.
    """
    for batch in batches:
        for piece in pieces(batch, PIECE_BYTES):
            owner, hashes = shingle_sets(piece.column(0))
            same = signatures(owner, hashes, len(piece)) == piece.column(2).to_numpy()
            owner, hashes = owner[same[owner]], hashes[same[owner]]
            sizes = np.bincount(owner, minlength=len(piece))
            columns = [piece.column(1).take(pa.array(owner)), pa.array(sizes[owner]), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "shingle"])


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside every block, from rows (block, part, other part, id, size, shingles, near) sorted by block."""
    for table in groups(batches, 3):
        if len(table) < 2:
            continue
        ids = table["id"].to_numpy()
        sets = [x.values.to_numpy().view(np.uint64) for x in table["shingles"]]
        links = similar(sets, table["size"].to_numpy(), PERCENT, table["near"].to_numpy())
        if links:
            i, j = np.array(links).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], names=["a", "b"])


def shared_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, size, shingle, n_sets) of the shingles that at least two sets hold, for sets that can link."""
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    halves = texts.mapInArrow(half_of_shingles, "shingle long, signature long, shared boolean")
    single = halves.groupBy("shingle").agg(
        F.min("signature").alias("signature"), F.max("signature").alias("other"), F.max("shared").alias("shared")
    )
    own = single.where("signature = other and not shared").groupBy("signature").agg(F.count("*").alias("own"))
    open_sets = classes.join(own, "signature", "left").where(f"coalesce(own, 0) * 100 <= {100 - PERCENT} * n_shingles")
    ids = publish(spark, open_sets.select(F.col("id").alias("open_id"), "signature"), "jaccard-open")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, F.col("id") == F.col("open_id")).select(F.col("text").cast("string"), F.col("open_id").cast("long"), "signature")
    sets = publish(spark, texts.mapInArrow(all_shingles, "id long, size long, shingle long"), "jaccard-sets")
    n_sets = sets.groupBy("shingle").agg(F.count("*").alias("n_sets"), F.min("id").alias("first"), F.max("id").alias("last"))
    n_sets = n_sets.where("first < last").drop("first", "last")
    return publish(spark, sets.join(n_sets, "shingle").distinct(), "jaccard-shared")


def candidate_blocks(shared: DataFrame) -> DataFrame:
    """(node, component) of sets that share a shingle among the rarest quarter of each."""
    rank = "row_number() over (partition by id order by n_sets, shingle)"
    n_shared = "count(*) over (partition by id)"
    ranked = shared.select("id", "size", "shingle", F.expr(rank).alias("rank"), F.expr(n_shared).alias("n_shared"))
    first = f"size * {100 - PERCENT} div 100 + 1"
    rare = ranked.where(f"100 * n_shared >= {PERCENT} * size and rank <= {first} - (size - n_shared)")
    rare = publish(shared.sparkSession, rare.select("id", "shingle"), "jaccard-rare")
    lowest = rare.groupBy("shingle").agg(F.min("id").alias("lowest"))
    return components(rare.join(lowest, "shingle").where("id > lowest").select(F.col("id").alias("a"), F.col("lowest").alias("b")))


def judge_large_blocks(sets: DataFrame, centres: DataFrame) -> DataFrame:
    """The sets of large blocks with ``near``: whether they are or link with the centre of their block.

    The centre is near even if too few of its shingles are shared to show it, so every large block has a near set.
    """
    both = F.size(F.array_intersect("shingles", "centre_shingles"))
    near = (F.col("id") == F.col("centre")) | (100 * both >= PERCENT * (F.col("size") + F.col("centre_size") - both))
    return sets.join(centres, "component").select("component", "id", "size", "shingles", "n", "centre", near.alias("near"))


def cut_large_blocks(judged: DataFrame) -> DataFrame:
    """Every two parts of a large block whose sets may still bring new links, as rows for ``compare_blocks``.

    Parts of sets near the centre have negative numbers and never meet each other.
    """
    def parts(of: str) -> Column:
        return F.ceil(F.sum(F.when(F.expr(of), F.col("n"))) / BLOCK_SHINGLES)

    cuts = judged.groupBy("component").agg(parts("near").alias("near_parts"), parts("not near").alias("far_parts"))
    placed = judged.join(cuts.where("far_parts > 0"), "component").select(
        "*",
        F.expr("if(near, -1 - pmod(xxhash64(id), near_parts), pmod(xxhash64(id), far_parts))").alias("part"),
        F.expr("explode(sequence(if(near, 0L, -near_parts), far_parts - 1))").alias("other"),
    )
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    return placed.where("part != other").select("component", low, high, "id", "size", "shingles", "near")


def links(shared: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (a, b) that connect similar sets, found block by block."""
    spark = shared.sparkSession
    blocks = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())
    rows = shared.join(blocks, F.col("id") == F.col("node")).groupBy("component", "id", "size")
    typical = (F.sum("n_sets") / F.col("size")).alias("typical")
    sets = publish(spark, rows.agg(F.collect_list("shingle").alias("shingles"), F.count("*").alias("n"), typical), "jaccard-blocks")

    most_typical = F.max(F.struct("typical", "id")).getField("id").alias("centre")
    large = sets.groupBy("component").agg(F.sum("n").alias("total"), most_typical).where(f"total > {BLOCK_SHINGLES}")
    own = sets.select(F.col("id").alias("centre"), F.col("size").alias("centre_size"), F.col("shingles").alias("centre_shingles"))
    centres = publish(spark, large.drop("total").join(own, "centre"), "jaccard-centres")
    judged = publish(spark, judge_large_blocks(sets, centres), "jaccard-judged")

    none = F.lit(0).cast("long")
    small = sets.join(centres, "component", "left_anti").select(
        "component", none.alias("low"), none.alias("high"), "id", "size", "shingles", F.lit(False).alias("near")
    )
    placed = small.unionByName(cut_large_blocks(judged)).repartition("component", "low", "high")
    found = placed.sortWithinPartitions("component", "low", "high").mapInArrow(compare_blocks, "a long, b long")
    return found.unionByName(judged.where("near").select(F.col("id").alias("a"), F.col("centre").alias("b")))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    profiles = publish(spark, profile(docs, "text", ["id"]), "jaccard-profiles")
    classes = profiles.where("n_shingles > 0 and id is not null").groupBy("signature", "n_shingles").agg(F.min("id").alias("id"))
    classes = publish(spark, classes, "jaccard-classes")
    shared = shared_sets(docs, classes)
    joined = components(links(shared, candidate_blocks(shared)))
    found = classes.join(joined, F.col("id") == F.col("node"), "left")
    found = found.select("signature", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    named = profiles.join(found, ["signature", "n_shingles"], "left")
    return named.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
