"""A quality classifier that is a sum of lookup tables.

The model is a generalised additive model with pairwise interactions. Every feature is
cut into bins. Boosting goes round the features again and again: a shallow tree over
one feature's bins is fitted to what the sum of all tables still gets wrong, and a part
of it is added to that feature's table. The pairs of features that explain most of the
rest then get tables of their own in the same way. A score is the sum of one entry from
each table, so each feature's part in it can be read off.

Features are computed from the text alone. A null text counts as empty and gets a score
like any other. Without both labels to learn from, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.llm.text import (
    BYTES,
    LEADS,
    LOWERED,
    SPACE,
    UPPER,
    map_texts,
    per_text,
    repeats,
    runs,
    span_hashes,
    text_bytes,
    windows,
)

FEATURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "mark_share",
    "other_share",
    "distinct_words",
    "repeated_triples",
    "repeated_lines",
    "words_per_line",
)
#: Labelled rows used for fitting, at most on average. They are chosen by a hash of their key.
TRAINING_ROWS = 50_000
BINS = 24
PAIR_BINS = 6
PAIRS = 4
LEAVES = 3
ROUNDS = 60
RATE = 0.2
#: Keeps small bins near 0.
SHRINK = 5.0

DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
MARK = np.isin(BYTES, list(b".,;:!?'\"()-"))
LETTER = ((LOWERED >= 0x61) & (LOWERED <= 0x7A)) | (BYTES >= 0x80)


def measure(column: pa.Array) -> list:
    """One float array per feature."""
    data, offsets = text_bytes(column)
    n = len(column)
    inside = ~SPACE[data]
    starts, ends, owner = runs(inside, offsets)
    words = np.bincount(owner, minlength=n)
    hashes = span_hashes(data, starts, ends)
    again, _ = repeats(hashes, owner)
    triples, first = windows(hashes, owner, 3)
    triple_again, _ = repeats(triples, owner[first])
    line_starts, line_ends, line_owner = runs(data != 0x0A, offsets)
    line_again, _ = repeats(span_hashes(data, line_starts, line_ends), line_owner)
    lines = np.bincount(line_owner, minlength=n)
    chars = per_text(inside & LEADS[data], offsets)
    share = lambda part, whole: part / np.maximum(whole, 1)
    return [
        np.log1p(words),
        share(chars, words),
        share(per_text(UPPER[data], offsets), chars),
        share(per_text(DIGIT[data], offsets), chars),
        share(per_text(MARK[data], offsets), chars),
        share(per_text(~(LETTER | DIGIT | MARK | SPACE)[data], offsets), chars),
        1 - share(np.bincount(owner[again], minlength=n), words),
        share(np.bincount(owner[first][triple_again], minlength=n), words),
        share(np.bincount(line_owner[line_again], minlength=n), lines),
        share(words, lines),
    ]


def features(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with a double column for each of ``FEATURES``."""
    return map_texts(docs, text, ", ".join(f"{f} double" for f in FEATURES), measure, keep)


@dataclass
class QualityModel:
    """Bin edges and lookup tables; the sum of a row's entries is the log-odds of label 1."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[k], x[:, k], side="right") for k in (i, j))]
        return 1 / (1 + np.exp(-total))


def tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Steps for a row of bins: at most ``LEAVES`` intervals, each with the value that suits it best."""
    gain = lambda g, h: g * g / (h + SHRINK)
    cuts = [0, len(gradient)]
    for _ in range(LEAVES - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                won = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
                best = max(best, (float(won.max()), a + int(won.argmax()) + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    steps = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SHRINK)
    return steps


def boost(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the tables to rows of features and labels 0 and 1."""
    if len(y) == 0 or y.min() == y.max():
        return QualityModel()
    cut = lambda n: [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n + 1)[1:-1])) for k in range(x.shape[1])]
    model = QualityModel(float(np.log(y.mean() / (1 - y.mean()))), cut(BINS), [], cut(PAIR_BINS))
    bins = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables):
            g, h = residual()
            step = RATE * tree(np.bincount(own, g, len(table)), np.bincount(own, h, len(table)))
            table += step
            total += step[own]

    coarse = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.pair_edges)]
    widths = [len(e) + 1 for e in model.pair_edges]
    cells = {(i, j): coarse[i] * widths[j] + coarse[j] for i, j in combinations(range(x.shape[1]), 2)}
    g, h = residual()
    gain = lambda ij: (np.bincount(cells[ij], g) ** 2 / (np.bincount(cells[ij], h) + SHRINK)).sum()
    for i, j in sorted(cells, key=gain, reverse=True)[:PAIRS]:
        model.pairs[i, j] = np.zeros((widths[i], widths[j]))
    for _ in range(ROUNDS // 2):
        for (i, j), table in model.pairs.items():
            g, h = (np.bincount(cells[i, j], v, table.size).reshape(table.shape) for v in residual())
            halves = tree(g.sum(axis=1), h.sum(axis=1))
            step = np.empty(table.shape)
            for value in np.unique(halves):
                rows = halves == value
                step[rows] = tree(g[rows].sum(axis=0), h[rows].sum(axis=0))
            table += RATE * step
            total += RATE * step.ravel()[cells[i, j]]
    return model


def fit(measured: DataFrame, label: str, key: str, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from about ``rows`` of the measured documents that have a label."""
    labelled = measured.where(F.col(label).isin(0, 1))
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    table = chosen.orderBy(key).select(*FEATURES, F.col(label).cast("double").alias("label")).toArrow()
    values = np.column_stack([c.to_numpy() for c in table.columns]) if len(table) else np.zeros((0, len(FEATURES) + 1))
    return boost(values[:, :-1], values[:, -1])


def score(measured: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """``keep`` and the ``score`` of every measured document."""
    kept = [c for c in keep if c.lower() != "score"]
    schema = measured.select(*kept).schema.add("score", "double")

    def add(batches):
        for batch in batches:
            x = np.column_stack([batch.column(len(kept) + k).to_numpy() for k in range(len(FEATURES))])
            columns = [*batch.columns[: len(kept)], pa.array(model.score(x))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return measured.select(*kept, *FEATURES).mapInArrow(add, schema)
