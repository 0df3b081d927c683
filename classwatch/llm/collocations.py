"""Frequent phrases whose words belong together, found by Rabin-Karp fingerprints.

A text is lower-cased (A-Z), cut into pieces at punctuation and line ends, and the pieces
into words at blanks. Prefix polynomials over the words give every phrase of up to
``max_words`` words a 64-bit fingerprint in a few numpy calls. A phrase can only be frequent
if the phrases in it are, so the lengths are counted one after the other, and a bitmap of
fixed size tells which fingerprints can be frequent. It lets some others pass, the more the
fuller it is, but never stops a frequent one.

What passes is shuffled, each fingerprint with its count, a checksum and a pointer to one
occurrence. The text is read again where a pointer of a frequent fingerprint leads, which
gives the phrase its words. The checksum is the sum of a second hash over all occurrences: if it isn't the
phrase's own hash times its count, different phrases share the fingerprint, and those are
counted anew under both hashes.

Everything is counted per language. A phrase of several words scores count^2 / (left x
right) at its weakest cut, as floored millionths in exact arithmetic, and is left out if a
longer frequent phrase around it is at least half as frequent.

A null text counts as empty and a null language as ``und``. Every row counts, repeated ones
too. Other columns play no part, whatever their names; an empty table gives no phrases.
Texts of any length are read in pieces of about two megabytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classwatch.llm.text import BASE, BYTES, CODES, LOWERED, PIECE_BYTES, mix, pieces, powers, runs, span_hashes, text_bytes
from classwatch.sources.sinks import publish

MIN_COUNT = 10
MAX_WORDS = 3
UNKNOWN = "und"
#: A phrase goes if a longer one has at least this percentage of its count.
ABSORBED = 50

BREAK = np.isin(BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
INSIDE = ~BREAK & ~np.isin(BYTES, [0x20, 0x09])
WORD_AT = re.compile(rb"[\x20\x09]*([^\x20\x09-\x0D.,;:!?]+)")

#: Codes of the second hash, one for each byte value.
OTHER = mix(CODES)
PRIME = np.uint64((1 << 31) - 1)
#: The bitmap has two to this power bits (16 MB), enough for some ten million frequent phrases.
FILTER_BITS = 27
#: Room for the number of words in a pointer, beside the byte where the phrase starts.
SIZES = 8


class Words:
    """The words of lower-cased bytes, with prefix polynomials that give the hashes of any phrase."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, ends, self.owner = runs(INSIDE[data], offsets)
        self.line = np.cumsum(BREAK[data])[self.starts] + self.owner
        weights = powers(BASE, len(self.starts))
        self.sums = []
        for codes in (CODES, OTHER):
            terms = span_hashes(data, self.starts, ends, codes) * weights
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]))

    def phrases(self, size: int) -> np.ndarray:
        """The first word of every phrase of ``size`` words; there is one phrase of no words at each word."""
        first = np.arange(len(self.starts) - max(size, 1) + 1)
        return first[self.line[first] == self.line[first + max(size, 1) - 1]]

    def hashes(self, first: np.ndarray, size: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint and 31-bit second hash of the ``size`` words from each ``first`` on, under their language's seed."""
        back = powers(pow(BASE, -1, 1 << 64), len(self.sums[0]) + 1)[first]
        one, two = (mix((x[first + size] - x[first]) * back) for x in self.sums)
        return mix(one ^ mix(seeds + np.uint64(size))), mix(two ^ seeds) % PRIME + np.uint64(1)


def parts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``PIECE_BYTES`` that end at punctuation or line ends, which no phrase crosses."""
    start = 0
    if len(data) > PIECE_BYTES:
        ends = np.flatnonzero(BREAK[data]) + 1
        while len(data) - start > PIECE_BYTES and len(ends) and ends[-1] > start:
            i = max(np.searchsorted(ends, start + PIECE_BYTES, side="right") - 1, np.searchsorted(ends, start, side="right"))
            yield start, int(ends[i])
            start = int(ends[i])
    yield start, len(data)


def passes(prints: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each fingerprint can be frequent."""
    place = prints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of (text, seed, doc) rows piece by piece, with the seed and doc of every text and where it starts."""
    for batch in batches:
        for piece in pieces(batch):
            data, offsets = text_bytes(piece.column(0))
            seeds, docs = (piece.column(k).to_numpy().view(np.uint64) for k in (1, 2))
            for low, high in parts(data):
                words = Words(LOWERED[data[low:high]], np.clip(offsets - low, 0, high - low))
                if len(words.starts):
                    yield words, seeds, docs, offsets[:-1] - low


def possible(docs: DataFrame, size: int, shorter: np.ndarray, min_count: int, mask: np.uint64) -> np.ndarray:
    """A bitmap of the phrases of ``size`` words that can be frequent, given those of the shorter ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seeds, _, _ in read_words(batches):
            first = words.phrases(size)
            for skip in (0, 1) if size > 1 else ():
                first = first[passes(words.hashes(first + skip, size - 1, seeds[words.owner[first]])[0] & mask, shorter)]
            keys, n = np.unique(words.hashes(first, size, seeds[words.owner[first]])[0] & mask, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["print", "n"])

    counted = docs.select("text", "seed", "doc").mapInArrow(run, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    return bits(counted.where(F.col("n") >= min_count), "print")


def bits(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the values in ``column``, to be asked with ``passes``; it is put together by Spark."""
    place = rows.select(F.shiftrightunsigned(column, 64 - FILTER_BITS).alias("place"))
    slots = place.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return bitmap


def occurrences(docs: DataFrame, max_words: int, bitmap: np.ndarray, mask: np.uint64, apart: bool) -> DataFrame:
    """Fingerprints of each piece of text: (print, n, sum, doc, at), ``at`` pointing to one occurrence in ``doc``.

    ``sum`` adds up the second hashes. With ``apart``, phrases that differ in them get rows of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seeds, docs_of, begins in read_words(batches):
            sets = []
            for size in range(max_words + 1):
                first = words.phrases(size)
                owner = words.owner[first]
                keys, checks = words.hashes(first, size, seeds[owner])
                keys &= mask
                kept = passes(keys, bitmap) if size else slice(None)
                places = (words.starts[first] - begins[owner]) * SIZES + size
                sets.append([x[kept] for x in (keys, checks, docs_of[owner], places)])
            keys, checks, where, places = (np.concatenate(x) for x in zip(*sets))
            order = np.lexsort((checks, keys)) if apart else np.argsort(keys)
            keys, checks = keys[order], checks[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            if apart:
                new[1:] |= checks[1:] != checks[:-1]
            at = np.flatnonzero(new)
            made = [
                keys[at].view(np.int64), np.diff(at, append=len(keys)),
                np.add.reduceat(checks, at).view(np.int64), where[order[at]].view(np.int64), places[order[at]],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=["print", "n", "sum", "doc", "at"])

    return docs.select("text", "seed", "doc").mapInArrow(run, "print long, n long, sum long, doc long, at long")


def phrase_at(text: bytes, at: int) -> bytes:
    """The words that a pointer leads to, joined by single spaces."""
    place, size = divmod(at, SIZES)
    words = []
    while len(words) < size and (m := WORD_AT.match(text, place)):
        words.append(m[1])
        place = m.end()
    return b" ".join(words)


def read_phrases(docs: DataFrame, counted: DataFrame, mask: np.uint64) -> DataFrame:
    """The phrases behind counted fingerprints: (lang, phrase, words, n, print, sound), read from the texts.

    ``sound`` is false where different phrases share the fingerprint.
    """
    spots = counted.groupBy("doc").agg(F.collect_list(F.struct("print", "n", "sum", "at")).alias("spots"))
    wanted = bits(counted.select(F.xxhash64("doc").alias("doc")), "doc")

    def pointed_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(4).to_numpy().view(np.uint64), wanted)))

    hashed = docs.select("text", "seed", "lang", "doc", F.xxhash64("doc").alias("hash"))
    pointed = hashed.mapInArrow(pointed_at, hashed.schema).join(spots, "doc").select("text", "seed", "lang", "spots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                spots = piece.column(3)
                owner = np.repeat(np.arange(len(piece)), spots.value_lengths().to_numpy())
                keys, n, sums, at = (x.to_numpy() for x in spots.flatten().flatten())
                texts = [None] * len(piece)
                phrases = []
                for i, place in zip(owner.tolist(), at.tolist()):
                    if texts[i] is None:
                        texts[i] = LOWERED[np.frombuffer(piece.column(0)[i].as_py().encode(), np.uint8)].tobytes()
                    phrases.append(phrase_at(texts[i], place))
                data, offsets = text_bytes(pa.array(phrases, pa.binary()))
                words, seeds = Words(data, offsets), piece.column(1).to_numpy().view(np.uint64)[owner]
                size = np.bincount(words.owner, minlength=len(phrases))
                first = np.cumsum(size) - size
                found, checks = np.zeros(len(phrases), np.uint64), np.zeros(len(phrases), np.uint64)
                for k in np.unique(size).tolist():
                    own = size == k
                    found[own], checks[own] = words.hashes(first[own], k, seeds[own])
                sound = checks * n.view(np.uint64) == sums.view(np.uint64)
                # a row that shares its id with the pointer's may hold anything at that place
                right = np.flatnonzero((found & mask) == keys.view(np.uint64))
                made = [
                    piece.column(2).take(pa.array(owner[right])),
                    pa.array(phrases, pa.binary()).take(pa.array(right)).cast(pa.string()),
                    *[pa.array(x[right]) for x in (size, n, keys, sound)],
                ]
                yield pa.RecordBatch.from_arrays(made, names=["lang", "phrase", "words", "n", "print", "sound"])

    found = pointed.mapInArrow(run, "lang string, phrase string, words long, n long, print long, sound boolean")
    return found.distinct()  # rows that repeat a document are all read


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let every job in this block remove its shuffle files when it ends, since no later one reads them."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def frequent_phrases(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, bits: int = 64
) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``max_words`` words with at least ``min_count`` occurrences.

    The phrase of no words stands for all words of its language. ``bits`` is the length of the fingerprints.
    """
    if not 1 <= max_words < SIZES:
        raise ValueError(f"max_words must be from 1 to {SIZES - 1}, not {max_words}")
    spark = docs.sparkSession
    mask = np.uint64((1 << 64) - (1 << (64 - bits)))
    number = F.col(f"`{key}`").cast("long") if isinstance(docs.schema[key].dataType, T.IntegralType) else F.xxhash64(F.col(f"`{key}`").cast("string"))
    rows = docs.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.when(F.col(f"`{key}`").isNotNull(), number).otherwise(F.xxhash64(F.col(f"`{text}`"))).alias("doc"))
    rows = rows.where("text != ''").select("text", "lang", F.xxhash64("lang").alias("seed"), "doc")

    def counted(found: DataFrame, *keys: str) -> DataFrame:
        # pointers to the smallest id leave many texts without any, and those needn't be read again
        sums = [F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.min("doc").alias("doc"), F.min_by("at", "doc").alias("at")]
        return publish(spark, found.groupBy(*keys).agg(*sums).where(F.col("n") >= min_count), "fingerprints")

    with without_old_shuffles(spark):
        bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        for size in range(1, max_words + 1):
            bitmap = bitmap | possible(rows, size, bitmap, min_count, mask)
        every = counted(occurrences(rows, max_words, bitmap, mask, apart=False), "print")
        phrases = publish(spark, read_phrases(rows, every, mask), "phrases")
        clashes = phrases.where("not sound").select("print").distinct()
        if not clashes.isEmpty():
            again = occurrences(rows, max_words, bitmap, mask, apart=True).join(clashes, "print", "left_semi")
            again = counted(again.withColumn("own", F.expr("sum div n")), "print", "own").drop("own")
            phrases = phrases.where("sound").unionByName(publish(spark, read_phrases(rows, again, mask).where("sound"), "clashing-phrases"))
    return phrases.select("lang", "phrase", "words", "n")


def collocations(phrases: DataFrame) -> DataFrame:
    """Score frequent phrases of two or more words: (lang, phrase, a, l, r, score), absorbed ones left out.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts.
    """
    several = phrases.where("words >= 2").withColumnRenamed("n", "a")
    split = several.withColumn("parts", F.split("phrase", " ")).withColumn("k", F.explode(F.expr("sequence(1, int(words) - 1)")))
    part = "array_join(slice(parts, {}, {}), ' ')"
    cut = split.select(
        "lang", "phrase", "a", "k", F.expr(part.format("1", "k")).alias("left"), F.expr(part.format("k + 1", "int(words) - k")).alias("right")
    )
    counts = phrases.select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))) div ({wide('l')} * {wide('r')})")
    weakest = cut.withColumn("score", score).groupBy("lang", "phrase", "a")
    weakest = weakest.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    longer = several.where("words >= 3").withColumn("parts", F.split("phrase", " "))
    longer = longer.withColumn("size", F.explode(F.expr("sequence(2, int(words) - 1)")))
    longer = longer.withColumn("first", F.explode(F.expr("sequence(1, int(words) - size + 1)")))
    around = longer.groupBy("lang", F.expr(part.format("first", "size")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {ABSORBED} * a")
    return kept.select("lang", "phrase", "a", "l", "r", "score")


def ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` collocations of every language with their ``rank``: by score, count and phrase (in byte order).

    ``n`` is the number of words of the language.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = collocations(phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(phrases.where("words = 0").select("lang", "n"), "lang")
