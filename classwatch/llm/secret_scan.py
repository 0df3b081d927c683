"""Finding and redacting secrets in texts.

Three known forms are matched exactly: a value assigned to a telling name, a cloud
access key and a long hexadecimal string. What remains is found by entropy: long
runs of token characters are candidates, and a window slides over each of them. The
counts of the window's characters change by one in and one out at every step, and so
does its Shannon entropy. A window is random when it exceeds the limit of its
character class. Known forms are cut out of a candidate, as are UUIDs, placeholders and
sequences on the allow-list, and what remains on either side is judged alone.

Spans are in code points with an exclusive end. A null or empty text has none. Every row is
scanned, repeated ones too, and a column named ``spans`` is replaced. Texts may have any length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classwatch.llm.text import BYTES, LEADS, map_texts, runs, text_bytes

ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Lowest entropy in bits per character of a random window, by what the window consists of.
LIMITS = [
    (re.compile(rb"[0-9a-fA-F]+"), 3.0),
    (re.compile(rb"[a-z0-9]+|[A-Z0-9]+"), 3.5),
    (re.compile(rb"[A-Za-z0-9]+"), 3.85),
    (re.compile(rb"[A-Za-z0-9+/_=-]+"), 3.95),
]
#: Harmless stretches: UUIDs, the start of "your-key" and sample keys of 40 characters from cloud manuals.
ALLOWED = re.compile(
    rb"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?i:your)[_-]"
    rb"|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{29}[A-Za-z0-9]EXAMPLEKEY(?![A-Za-z0-9+/])"
)
#: Words and sequences that make the letters and digits around them harmless, up to the next separator.
ALLOWED_WORDS = re.compile(rb"(?i)example|placeholder|changeme|dummy|sample|abcdefgh|12345678|qwerty")
WORD = re.compile(rb"[A-Za-z0-9]+")

TOKEN = np.isin(BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
#: n log2 n, for counts within a window.
LOGS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]

SPANS = "spans array<struct<kind:string,start:long,end:long>>"


def random_part(word: bytes) -> tuple[int, int] | None:
    """Start and end of the part of a candidate that random windows cover, or None."""
    counts, total, first, last = [0] * 256, 0.0, None, 0
    for i, byte in enumerate(word):
        total += LOGS[counts[byte] + 1] - LOGS[counts[byte]]
        counts[byte] += 1
        if i >= WINDOW:
            out = word[i - WINDOW]
            total -= LOGS[counts[out]] - LOGS[counts[out] - 1]
            counts[out] -= 1
        start = i - WINDOW + 1
        if start >= 0 and math.log2(WINDOW) - total / WINDOW >= LIMITS[0][1]:
            window = word[start : i + 1]
            limit = next(limit for kind, limit in LIMITS if kind.fullmatch(window))
            mixed = any(0x30 <= b <= 0x39 for b in window) and any(b > 0x39 for b in window)
            if mixed and math.log2(WINDOW) - total / WINDOW >= limit:
                first, last = (start if first is None else first), i + 1
    return None if first is None else (first, last)


def known(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the known forms, in bytes."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), 2) for m in HEX.finditer(text)]


def harmless(text: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """The stretches of a range that the allow-list covers."""
    words = [m.span() for m in WORD.finditer(text, start, end) if ALLOWED_WORDS.search(m[0])]
    return words + [m.span() for m in ALLOWED.finditer(text, start, end)]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def between(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range outside the taken ones, which overlap it, that are long enough for a window."""
    for s, e in [*joined(taken), (end, end)]:
        if s - start >= WINDOW:
            yield start, s
        start = max(start, e)


def secrets(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, end, kind) of the secrets of every text, in bytes of the text, by start and kind."""
    raw = data.tobytes()
    found = [known(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    starts, ends, owner = runs(TOKEN[data], offsets)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    wanted = (ends - starts >= WINDOW) & (digits[ends] > digits[starts])
    text, cover, at = -1, [], 0
    for a, b, i in zip(starts[wanted].tolist(), ends[wanted].tolist(), owner[wanted].tolist()):
        first = int(offsets[i])
        if i != text:
            text, cover, at = i, joined([(first + s, first + e) for s, e, _ in found[i]]), 0
        while at < len(cover) and cover[at][1] <= a:
            at += 1
        stop = at
        while stop < len(cover) and cover[stop][0] < b:
            stop += 1
        taken = cover[at:stop]
        if any(random_part(raw[s:e]) for s, e in between(a, b, taken)):
            for start, end in between(a, b, taken + harmless(raw, a, b)):
                if part := random_part(raw[start:end]):
                    found[i].append((start - first + part[0], start - first + part[1], 3))
    return [sorted(own, key=lambda x: (x[0], x[2])) for own in found]


def find(column: pa.Array) -> list:
    """The spans of every text of an Arrow array."""
    data, offsets = text_bytes(column)
    points = np.concatenate([[0], np.cumsum(LEADS[data])])
    spans = []
    for first, own in zip(offsets.tolist(), secrets(data, offsets)):
        point = lambda x, first=first: int(points[first + x] - points[first])
        spans.append([{"kind": KINDS[k], "start": point(s), "end": point(e)} for s, e, k in own])
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return [pa.array(spans, pa.list_(kind))]


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``spans``, ordered by start and kind."""
    return map_texts(docs, text, SPANS, find, keep)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Documents with every secret replaced by ``mark``; spans that touch or overlap become one mark."""

    def run(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        texts = column.to_pylist()
        for i, own in enumerate(secrets(data, offsets)):
            if own:
                raw, parts, at = data[offsets[i] : offsets[i + 1]].tobytes(), [], 0
                for start, end in joined([(s, e) for s, e, _ in own]):
                    parts += [raw[at:start], mark.encode()]
                    at = end
                texts[i] = b"".join([*parts, raw[at:]]).decode()
        return [pa.array(texts, pa.string())]

    return map_texts(docs, text, f"`{text}` string", run).select(*[f"`{c}`" for c in docs.columns])
