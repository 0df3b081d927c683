"""SentencePiece encoding and decoding of whole batches by suffix-array matching.

The distinct words of a batch are joined into one text, and an array of its positions is
sorted by what follows them. The occurrences of every vocabulary piece are then one range
of that array, found by binary search. Each occurrence is an edge from its first to its
last position. Edges are sorted by where they end and relaxed in that order: a position
keeps the one edge whose piece byte-pair merging would leave standing after the piece
that ends where the edge begins. Following the kept edges back from a word's end gives
the pieces that the model's own encoder returns.

Normalisation is the model's. A character without a piece becomes its byte pieces. A null
or empty text has no pieces. Models must be of the byte-pair kind with byte pieces, and
none of their pieces may run on into a next word. Every row is encoded, repeated ones
too, and a column that is named like a result is replaced by it. Texts may have any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from classwatch.llm.text import map_texts, span_hashes, text_bytes

SPACE = "▁"
#: Encoded words that a worker remembers before it starts anew.
KNOWN_WORDS = 1_500_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start .. start + length - 1 of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def slots(pairs: np.ndarray) -> np.ndarray:
    """A slot for each pair in a table that tells most pairs that don't merge from those that do."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def merge(word: str, rank: dict[str, float]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """Byte-pair merging as defined: the best pair first, the leftmost of equal ones; and each merge's parts."""
    parts, made = list(word), {}
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    waiting = [(rank[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
    heapify(waiting)
    while waiting:
        _, i, joined = heappop(waiting)
        j = after[i]
        if not parts[i] or j == len(parts) or parts[i] + parts[j] != joined:
            continue  # one of the two has been merged with another since
        made[joined] = (parts[i], parts[j])
        parts[i], parts[j], after[i] = joined, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(parts) and parts[a] + parts[b] in rank:
                heappush(waiting, (rank[parts[a] + parts[b]], a, parts[a] + parts[b]))
    return [part for part in parts if part], made


@dataclass
class Vocabulary:
    """A model's pieces. Numbers run by merging order, ``ids`` are the model's."""

    proto: bytes
    ids: np.ndarray
    pieces: list[bytes]
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    bytes_from: int
    rank: dict[str, float]

    @cached_property
    def listed(self) -> np.ndarray:
        table = np.zeros(1 << 22, bool)
        table[slots(self.pairs)] = True
        return table

    @classmethod
    def of(cls, proto: bytes) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        rank = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in rank):
            raise ValueError("the model has pieces that run on into a next word")
        parts = {}
        for piece in rank:
            found, made = merge(piece, rank)
            if found == [piece]:
                parts[piece] = made.get(piece)
        order = sorted((i for i in plain if model.id_to_piece(i) in parts), key=lambda i: (-model.get_score(i), i))
        names = [model.id_to_piece(i) for i in order]
        number = {p: k for k, p in enumerate(names)}
        halves = [parts[p] and (number[parts[p][0]], number[parts[p][1]]) for p in names]
        joined = sorted(
            (number[p[:i]] * len(names) + number[p[i:]], k)
            for k, p in enumerate(names)
            for i in range(1, len(p))
            if p[:i] in number and p[i:] in number
        )
        return cls(
            proto,
            np.array(order, np.int32),
            [p.replace(SPACE, " ").encode() for p in names],
            np.array([h[0] if h else k for k, h in enumerate(halves)]),
            np.array([h[1] if h else k for k, h in enumerate(halves)]),
            np.array([p for p, _ in joined]),
            np.array([k for _, k in joined]),
            model.piece_to_id("<0x00>"),
            rank,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a model file from wherever Spark can read."""
        return cls.of(bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))

    def stands(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b side by side.

        Both are taken apart again, the later merge first. They would not stand if, at
        some time, the parts that touched had formed a pair that was to be merged sooner.
        """
        fine, rows = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), len(self.ids))
        while len(rows):
            pair = a * len(self.ids) + b
            sooner = self.listed[slots(pair)]
            ask = np.flatnonzero(sooner)
            at = np.minimum(np.searchsorted(self.pairs, pair[ask]), len(self.pairs) - 1)
            sooner[ask] = (self.pairs[at] == pair[ask]) & (self.merged[at] < limit[ask])
            fine[rows[sooner]] = False
            # of equal merges the left one is made first, so it is undone last
            undo_a = (self.left[a] != a) & ((a > b) | (self.left[b] == b))
            undo_b = ~undo_a & (self.left[b] != b)
            limit = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_b, self.left[b], b)
            on = (undo_a | undo_b) & ~sooner
            a, b, limit, rows = a[on], b[on], limit[on], rows[on]
        return fine


class Encoder:
    """Encodes words in bulk and remembers them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.proto)
        self.lengths = np.array([len(p) for p in vocabulary.pieces])
        self.single = np.array([len(p.decode()) == 1 for p in vocabulary.pieces])
        keys = lambda fill: b"".join(p.ljust(16, fill)[:16] for p in vocabulary.pieces)
        self.low, self.high = (np.frombuffer(keys(x), ">u8").reshape(-1, 2).astype(np.uint64) for x in (b"\0", b"\xff"))
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece in ``data``, where words end with the byte 255."""
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        eight = np.zeros(len(data) + 8, np.uint64)
        for k in range(8):
            eight = (eight << np.uint64(8)) | padded[k : k + len(eight)]
        order = np.lexsort((eight[8:], eight[:-8]))
        first, second = eight[:-8][order], eight[8:][order]
        a = np.searchsorted(first, self.low[:, 0], side="left")
        b = np.searchsorted(first, self.high[:, 0], side="right")
        for k in np.flatnonzero((self.lengths > 8) & (b > a)):
            part = second[a[k] : b[k]]
            a[k], b[k] = a[k] + np.searchsorted(part, self.low[k, 1]), a[k] + np.searchsorted(part, self.high[k, 1], side="right")
        pieces = np.repeat(np.arange(len(a)), b - a)
        starts = order[ranges(a, b - a)]
        long = np.flatnonzero(self.lengths[pieces] > 16)
        if len(long):
            raw, texts = padded.tobytes(), self.vocabulary.pieces
            wrong = [i for i in long.tolist() if not raw.startswith(texts[pieces[i]], starts[i])]
            starts, pieces = np.delete(starts, wrong), np.delete(pieces, wrong)
        return starts, pieces

    def learn(self, words: list[bytes], hashes: np.ndarray) -> None:
        """Encode new words and remember them."""
        v = self.vocabulary
        data = np.frombuffer(b"\xff".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        begins = np.concatenate([[0], ends[:-1] + 1])
        starts, pieces = self.edges(data)
        stops = starts + self.lengths[pieces]

        # characters without a piece of their own are edges numbered from len(ids) on
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.concatenate([lead, [len(data)]]))
        alone = np.zeros(len(data), bool)
        alone[starts[self.single[pieces]]] = True
        missing = ~alone[lead] & (data[lead] != 0xFF)
        starts = np.concatenate([starts, lead[missing]])
        stops = np.concatenate([stops, lead[missing] + width[missing]])
        pieces = np.concatenate([pieces, np.full(missing.sum(), -1)])

        word_of = np.cumsum(data == 0xFF)
        step = stops - begins[word_of[starts]]
        order = np.argsort(step, kind="stable")
        starts, stops, pieces, step = starts[order], stops[order], pieces[order], step[order]
        kept, back = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
        fresh = np.zeros(len(data) + 1, bool)
        fresh[begins] = True
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(step)]
        for a, b in zip(cuts, cuts[1:]):
            s, e, p = starts[a:b], stops[a:b], pieces[a:b]
            before = kept[s]
            fine = fresh[s] | (p < 0) | (before < 0)
            ask = np.flatnonzero(~fine)
            fine[ask] = v.stands(before[ask], p[ask])
            kept[e[fine]], back[e[fine]] = p[fine], s[fine]

        at, live, found = ends.copy(), np.arange(len(words)), []
        while len(live):
            found.append((live, kept[at[live]], back[at[live]], at[live]))
            at[live] = back[at[live]]
            live = live[at[live] > begins[live]]
        word, piece, start, stop = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((start, word))
        word, piece, start, stop = word[order], piece[order], start[order], stop[order]
        widths = np.where(piece < 0, stop - start, 1)
        tokens = np.repeat(v.ids[piece], widths)
        raw = np.repeat(piece < 0, widths)
        tokens[raw] = v.bytes_from + data[ranges(start[piece < 0], widths[piece < 0])]
        counts = np.bincount(word, widths, len(words)).astype(np.int64)
        self.add(hashes, counts, tokens)

    def add(self, hashes: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> None:
        starts = len(self.tokens) + np.cumsum(counts) - counts
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of every text."""
        normal = self.model.normalize([t or "" for t in texts])
        # pieces never hold a plain space, so it stands for the three bytes of the space sign
        data, offsets = text_bytes(pa.array([t.replace(SPACE, " ") for t in normal], pa.large_string()))
        gap = data == 0x20
        opens = np.zeros(len(data), bool)
        opens[offsets[:-1][offsets[:-1] < len(data)]] = True
        opens[1:] |= gap[1:] & ~gap[:-1]
        starts = np.flatnonzero(opens)
        ends = np.concatenate([starts[1:], [len(data)]]) if len(starts) else starts
        hashes = span_hashes(data, starts, ends)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        unique, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(unique, self.hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            words = [raw[starts[i] : ends[i]] for i in first[new].tolist()]
            odd = np.array([w.startswith(b"  ") for w in words])
            for word, mark in zip([w for w, o in zip(words, odd) if o], unique[new][odd]):
                ids = self.by_definition(word.decode().replace(" ", SPACE))
                self.add(np.array([mark]), np.array([len(ids)]), np.array(ids))
            if not odd.all():
                self.learn([w for w, o in zip(words, odd) if not o], unique[new][~odd])
        where = np.searchsorted(self.hashes, unique)[same]
        counts = self.counts[where]
        total = np.concatenate([[0], np.cumsum(counts)])
        tokens = self.tokens[ranges(self.starts[where], counts)]
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, offsets)], pa.int32()), pa.array(tokens))

    def by_definition(self, word: str) -> list[int]:
        """Ids of a word whose merges can tie, such as one after several spaces."""
        v, ids = self.vocabulary, []
        for part in merge(word, v.rank)[0]:
            ids += [self.model.piece_to_id(part)] if part in v.rank else [v.bytes_from + b for b in part.encode()]
        return ids


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.proto)
        self.pieces = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace(SPACE, " ").encode()
            if model.is_byte(i):
                piece = bytes([i - vocabulary.bytes_from])
            self.pieces.append(b"" if model.is_control(i) or model.is_unknown(i) else piece)

    def decode(self, lists: pa.Array) -> list[str]:
        """The text of every list, without the space that encoding puts first; ids of no piece are skipped."""
        ids, pieces = lists.flatten().to_numpy(zero_copy_only=False), self.pieces
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        if len(ids) and not (0 <= ids.min() and ids.max() < len(pieces)):
            pieces, ids = [*pieces, b""], np.where((ids >= 0) & (ids < len(pieces)), ids, len(pieces))
        parts = list(map(pieces.__getitem__, ids.tolist()))
        return [b"".join(parts[a:b]).decode(errors="replace").removeprefix(" ") for a, b in zip([0, *ends], ends)]


_TOOLS: dict[bytes, tuple[Encoder, Decoder]] = {}


def tools(vocabulary: Vocabulary) -> tuple[Encoder, Decoder]:
    """The worker's encoder and decoder; they stay with it from task to task, and so do the words they know."""
    if vocabulary.proto not in _TOOLS:
        _TOOLS.clear()
        _TOOLS[vocabulary.proto] = Encoder(vocabulary), Decoder(vocabulary)
    return _TOOLS[vocabulary.proto]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Documents with their ``pieces``, and ``exact``: whether decoding gives the text back.

    It doesn't where normalisation changed the text, or where it holds the space sign itself.
    """

    def run(column: pa.Array) -> list:
        encoder, decoder = tools(vocabulary)
        texts = column.to_pylist()
        found = encoder.encode(texts)
        return [found, np.array([a == (b or "") for a, b in zip(decoder.decode(found), texts)], bool)]

    return map_texts(docs, text, "pieces array<int>, exact boolean", run, keep)


def decode(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """The rows with the ``text`` that their pieces spell."""
    rest = [c for c in encoded.columns if c.lower() != text.lower()]
    schema = encoded.select(*rest).schema.add(text, "string")

    def run(batches):
        tool = Decoder(vocabulary)
        for batch in batches:
            texts = pa.array(tool.decode(batch.column(rest.index(pieces))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.fieldNames())

    return encoded.select(*rest).mapInArrow(run, schema)
