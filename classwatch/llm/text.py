"""Vectorised views of Arrow text columns, shared by the corpus operators.

A batch of texts is handled as one array of UTF-8 bytes plus the offsets where
each text begins, so words, lines and counts of many texts come out of a few
numpy calls. Work memory is bounded: batches are cut into pieces of about
``PIECE_BYTES`` of text (a single longer text is one piece).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 1 << 21

BYTES = np.arange(256)
SPACE = np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
#: Byte values with A-Z mapped to a-z.
LOWERED = np.where(UPPER, BYTES + 0x20, BYTES).astype(np.uint8)
#: False for the bytes that continue a UTF-8 character, so that a sum counts code points.
LEADS = (BYTES & 0xC0) != 0x80


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 offsets of its texts; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text in its first column."""
    if len(batch) == 0:
        return
    _, offsets = text_bytes(batch.column(0))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
    size: int = PIECE_BYTES,
) -> DataFrame:
    """Append the columns ``added`` (a DDL string) that ``compute`` derives from the texts.

    ``keep`` names the columns to carry through (all of them when None). A carried
    column whose name is also in ``added`` is replaced.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([*[df.schema[c] for c in kept], *new.fields])
    plain = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(kept)]
    source = df.select(F.col(f"`{text}`").cast("string").alias("text"), *plain)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece.column(0))]
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *made], names=names)

    return source.mapInArrow(run, schema)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte array over each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of True bytes; runs end where their text ends."""
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | border))
    ends = np.flatnonzero(before & (~after | border))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One odd 64-bit number for each byte value, and the base of the polynomial hash with its inverse.
CODES = mix(BYTES.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
BASE = 0x5851F42D4C957F2F
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n - 1, modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal for equal bytes wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * powers(BASE, len(data)), dtype=np.uint64)])
    back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of one text, and the index of their first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[first + k]
    return mix(total), first


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item equals an earlier one of its text, and whether it equals any other one."""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return earlier, shared


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, from batches sorted by them."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(len(batch) - 1, bool)
        for v in values:
            change |= v[1:] != v[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(v[start] for v in values)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)
