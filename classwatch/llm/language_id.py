"""Language identification by inferring each document's mixture of languages.

``fit`` counts byte trigrams of words for every labelled language. ``identify``
turns them into the likelihood of each word under each language and runs
expectation-maximisation per document: every word is shared out among the
languages, and the shares give the document's proportions. Languages are then
dropped one at a time, weakest first, and the set with the best penalised
likelihood is kept.

The prediction is the language with the largest proportion, which is also the
score. A null text, or one without a letter, is ``und`` with score 0; so is
every text when nothing was learned. Equal proportions go to the language first
in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.llm.text import BYTES, LOWERED, map_texts, pieces, runs, text_bytes

GRAM_BITS = 16
SMOOTHING = 0.5
ROUNDS = 6
#: Log-likelihood that one more language must gain, per logarithm of the word count.
PENALTY = 2.0
UNKNOWN = "und"

ASCII_LETTER = (LOWERED >= 0x61) & (LOWERED <= 0x7A)
IN_WORD = ASCII_LETTER | (BYTES >= 0x80)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every trigram slot under each language."""

    languages: list[str]
    log_p: np.ndarray


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the slot of the trigram around it; what is outside words or the text reads as a space."""
    letters = np.where(IN_WORD[data], LOWERED[data], 0x20).astype(np.uint32)
    before, after = np.full(len(data), 0x20, np.uint32), np.full(len(data), 0x20, np.uint32)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = 0x20, 0x20
    gram = (before << np.uint32(16)) | (letters << np.uint32(8)) | after
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a label. The driver receives one count table per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch):
                data, offsets = text_bytes(piece.column(0))
                grams, inside = trigrams(data, offsets), IN_WORD[data]
                labels = piece.column(1).dictionary_encode()
                of_byte = np.repeat(labels.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
                for k, label in enumerate(labels.dictionary.to_pylist()):
                    found = np.bincount(grams[inside & (of_byte == k)], minlength=1 << GRAM_BITS)
                    totals[label] = totals.get(label, 0) + found
        for label, found in totals.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(slots), pa.string()), pa.array(slots), pa.array(found[slots])],
                names=["lang", "slot", "n"],
            )

    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(text).cast("string"), F.col(lang).cast("string"))
    counted = labelled.mapInArrow(count, "lang string, slot long, n long")
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = table["lang"].to_numpy()
    languages = sorted(set(names))
    counts = np.full((len(languages), 1 << GRAM_BITS), SMOOTHING)
    rows = np.searchsorted(np.array(languages, dtype=object), names)
    counts[rows, table["slot"].to_numpy()] += table["n"].to_numpy()
    log_p = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel([str(x) for x in languages], log_p)


def share_out(likely: np.ndarray, first: np.ndarray, n: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likely`` has a row of likelihoods per word, ``first`` the first word of each
    document, ``n`` its words and ``share`` its starting proportions. Returns the
    fitted proportions and their log-likelihood.
    """
    for _ in range(ROUNDS):
        joint = likely * np.repeat(share, n, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint, first, axis=0) / n[:, None]
    total = (likely * np.repeat(share, n, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(total), first)


def mixtures(likely: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Language proportions of every document, zero outside its selected set."""
    first = np.cumsum(n) - n
    size = likely.shape[1]
    share, fitted = share_out(likely, first, n, np.full((len(n), size), 1.0 / size))
    best, cost = share, PENALTY * np.log(n + 1.0)
    best_value = fitted - cost * size
    for k in range(size - 1, 0, -1):
        weakest = np.where(share > 0, share, np.inf)[:, ::-1].argmin(axis=1)
        share = share.copy()
        share[np.arange(len(n)), size - 1 - weakest] = 0
        share = np.where(share > 0, np.maximum(share, 1e-6), 0)
        share /= share.sum(axis=1, keepdims=True)
        if k > 1:
            share, fitted = share_out(likely, first, n, share)
        else:
            fitted = np.add.reduceat(np.log((likely * np.repeat(share, n, axis=0)).sum(axis=1)), first)
        better = fitted - cost * k > best_value
        best = np.where(better[:, None], share, best)
        best_value = np.maximum(best_value, fitted - cost * k)
    return best


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Documents with ``lang_pred``, ``score`` and ``lang_set`` (all selected languages, largest first)."""
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        shares = np.zeros((len(column), len(model.languages)))
        starts, ends, owner = runs(IN_WORD[data], offsets)
        if len(starts) and len(model.languages):
            grams = trigrams(data, offsets)
            logs = np.empty((len(starts), len(model.languages)))
            for k, table in enumerate(model.log_p):
                total = np.concatenate([[0.0], np.cumsum(table[grams], dtype=np.float64)])
                logs[:, k] = total[ends] - total[starts]
            likely = np.maximum(np.exp(logs - logs.max(axis=1, keepdims=True)), 1e-12)
            docs_with, n = np.unique(owner, return_counts=True)
            shares[docs_with] = mixtures(likely, n)
            plain = np.bincount(owner, np.add.reduceat(ASCII_LETTER[data], starts), len(column)) > 0
            for i in np.flatnonzero(~plain & (shares.sum(axis=1) > 0)):
                if not any(c.isalpha() for c in column[int(i)].as_py()):
                    shares[i] = 0
        known = shares.sum(axis=1) > 0
        order = np.argsort(-shares, axis=1, kind="stable") if len(model.languages) else np.zeros((len(column), 0), int)
        top = np.where(known, order[:, 0], -1) if len(model.languages) else np.full(len(column), -1)
        score = np.where(known, shares.max(axis=1, initial=0), 0).clip(0, 1)
        sets = [languages[row[:k]].tolist() for row, k in zip(order, (shares > 0).sum(axis=1))]
        return [pa.array(languages[top], pa.string()), score, pa.array(sets, pa.list_(pa.string()))]

    return map_texts(docs, text, "lang_pred string, score double, lang_set array<string>", predict, keep)
