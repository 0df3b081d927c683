"""Quality rules: word counts, repetition and compression bands.

Text that compresses far better than prose of its length repeats itself, and
text that hardly compresses is encoded or random. Each document's zstandard
ratio (bytes before / bytes after) must lie inside the band for its length, and
so must those of at least half of its fixed-size chunks, which catches long
documents that are bad only in most of their parts.

A null text counts as empty; empty and very short texts fail the word minimum.
Repeated rows are judged alike, and columns named like an output are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from classwatch.llm.text import LEADS, SPACE, map_texts, per_text, repeats, runs, span_hashes, text_bytes, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CHUNK_BYTES = 4096
LEVEL = 3
#: Bytes up to which a band holds, lowest and highest accepted ratio. Short texts
#: carry the frame's fixed cost and long ones give the compressor more to refer to.
BANDS = [(512, 0.7, 3.0), (2048, 1.15, 4.0), (16384, 1.4, 5.0), (float("inf"), 1.45, 7.0)]

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def in_band(raw: int, ratio: float) -> bool:
    """Whether a ratio is ordinary for a text of ``raw`` bytes."""
    low, high = next((low, high) for most, low, high in BANDS if raw <= most)
    return low <= ratio <= high


def compression(data: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of its full chunks outside their band, and the verdict."""
    if not len(data):
        return 0.0, 0.0, False
    ratio = len(data) / len(compressor.compress(data))
    chunks = range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)
    bad = [not in_band(CHUNK_BYTES, CHUNK_BYTES / len(compressor.compress(data[i : i + CHUNK_BYTES]))) for i in chunks]
    share = sum(bad) / max(1, len(bad))
    return ratio, share, in_band(len(data), ratio) and share <= 0.5


def measure(column: pa.Array) -> list:
    """The columns of ``COLUMNS`` for every text of an Arrow array."""
    data, offsets = text_bytes(column)
    n = len(column)
    inside = ~SPACE[data]
    starts, ends, owner = runs(inside, offsets)
    n_words = np.bincount(owner, minlength=n)

    hashes, first = windows(span_hashes(data, starts, ends), owner, 3)
    _, shared = repeats(hashes, owner[first])
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[first[shared] + k] = True

    line_starts, line_ends, line_owner = runs(data != 0x0A, offsets)
    words_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    full = words_before[1] > words_before[0]
    line_hashes = span_hashes(data, line_starts[full], line_ends[full])
    again, _ = repeats(line_hashes, line_owner[full])

    n_repeat = np.bincount(owner[repeated], minlength=n)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    compressor, raw = zstandard.ZstdCompressor(level=LEVEL), memoryview(data)
    found = [compression(raw[a:b], compressor) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return [
        n_words,
        per_text(inside & LEADS[data], offsets),
        per_text(SYMBOLS[data], offsets),
        np.bincount(line_owner[full][again], minlength=n),
        n_repeat,
        np.array([x[0] for x in found]),
        np.array([x[1] for x in found]),
        failed,
        ~failed & np.array([x[2] for x in found], bool),
    ]


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with their measures and the verdict ``kept``."""
    return map_texts(docs, text, COLUMNS, measure, keep)
