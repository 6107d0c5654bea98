"""Packing of tokenised documents into training windows.

Every task packs the documents it reads in blocks, so no text moves between
machines. Documents longer than a window fill windows of their own. The rest of
each is sorted into length classes; all combinations of up to three classes that
fill a window are listed, and non-negative least squares finds how often to use
each so that the block's histogram is met. What rounding leaves over becomes a
stream of tokens that closes the small gaps and then fills windows by itself.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.staging import memory_returned, utf8

CLASSES = 64
BLOCK_TOKENS = 4_000_000
#: Bytes of text reduced to distinct words at once, and bytes of words encoded at once.
TOGETHER, ENCODED = 4_000_000, 200_000
#: A worker remembers words of up to ``SHORT`` bytes, and so many bytes of them.
SHORT, REMEMBERED = 40, 16_000_000


class WordTokenizer:
    """Token ids of texts whose tokenizer never joins words across white space.

    Each block of texts is reduced to its distinct words. Short ones are remembered in Arrow
    arrays up to a fixed number of bytes, common words first; new ones are encoded many at a time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = pa.array([], pa.string())
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        words = words.cast(pa.binary()).to_pylist()
        ids, sizes = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        length = np.cumsum([len(w) + 1 for w in words])
        edges = np.unique(length // ENCODED, return_index=True)[1].tolist()
        for i, to in zip(edges, [*edges[1:], len(words)]):
            part = [w.decode("utf-8", "replace") for w in words[i:to]]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begin = np.cumsum([0, *(len(w) + 1 for w in part)])
            starts = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
            ids.append(np.array(found.ids, "<u4"))
            sizes.append(np.diff(np.searchsorted(starts, begin)))
        return np.concatenate(ids), np.concatenate(sizes)

    def _block(self, texts: pa.Array) -> list[np.ndarray]:
        cut = pc.ascii_split_whitespace(texts)
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary
        at = pc.index_in(distinct, value_set=self.known)
        short = pc.less_equal(pc.binary_length(distinct), SHORT)
        row, total = pc.fill_null(at, 0).to_numpy().copy(), len(self.known)
        ids, sizes = [self.ids], [self.sizes]
        for kind in (short, pc.invert(short)):
            new = pc.and_(pc.is_null(at), kind)
            found = distinct.filter(new)
            row[new.to_numpy(zero_copy_only=False)] = np.arange(total, total + len(found))
            total += len(found)
            for held, more in zip((ids, sizes), self._encoded(found)):
                held.append(more)
            if kind is short and self.known.nbytes + found.nbytes <= REMEMBERED:
                self.known = pa.concat_arrays([self.known, found])
                self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        ids, size = np.concatenate(ids), np.concatenate(sizes)
        first = np.cumsum(size) - size
        place = row[words.indices.to_numpy()]
        done = np.r_[0, np.cumsum(size[place])]
        found = ids[np.repeat(first[place] - done[:-1], size[place]) + np.arange(done[-1])]
        edges = done[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        return [found[i:to] for i, to in zip(edges, edges[1:])]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, as unsigned 32-bit numbers. ``texts`` is binary without nulls."""
        texts = pc.cast(texts, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
        size = pc.binary_length(texts).to_numpy().astype(np.int64)
        edges = np.unique(np.cumsum(size) // TOGETHER, return_index=True)[1].tolist()
        return [ids for i, to in zip(edges, [*edges[1:], len(texts)]) for ids in self._block(texts[i:to])]


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, which keeps its words between tasks."""
    return WordTokenizer(path)


def window_fillings(classes: int = CLASSES) -> np.ndarray:
    """Counts per length class of every combination of one to three that fills a window."""
    rows = []
    for a in range(1, classes + 1):
        for b in range(0, a + 1):
            c = classes - a - b
            if 0 <= c <= b:
                rows.append(np.bincount([a, b, c], minlength=classes + 1)[1:])
    return np.array(rows, float)


def repeat_counts(fillings: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each filling: non-negative least squares, rounded down to fit."""
    gram, target = fillings @ fillings.T, fillings @ histogram
    counts = np.full(len(fillings), histogram.sum() / len(fillings) + 1e-9)
    for _ in range(steps):
        counts *= (target + 1e-9) / (gram @ counts + 1e-9)
    counts, left = np.floor(counts + 0.5).astype(int), histogram.astype(int)
    for i in np.argsort(-counts):
        uses = fillings[i].astype(int)
        counts[i] = min(counts[i], (left[uses > 0] // uses[uses > 0]).min())
        left -= counts[i] * uses
    return counts


def pack(lengths: list[int], window: int, fillings: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    Sequences have ``window`` tokens, but for the last tokens, which are cut into
    powers of two so that none needs padding, and for fillings whose gap nothing
    is left to close.
    """
    pieces, sequence = [], 0
    members: dict[int, list] = defaultdict(list)
    for doc, length in enumerate(lengths):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if rest := length % window:
            members[-(-rest * CLASSES // window)].append((doc, length - rest, rest))
    histogram = np.array([len(members[c]) for c in range(1, CLASSES + 1)])
    gaps = []
    for filling, count in zip(fillings, repeat_counts(fillings, histogram)):
        used = [c + 1 for c in np.flatnonzero(filling) for _ in range(int(filling[c]))]
        for _ in range(count):
            offset = 0
            for c in used:
                doc, start, length = members[c].pop()
                pieces.append((doc, start, length, sequence, offset))
                offset += length
            if offset < window:
                gaps.append((sequence, offset, window - offset))
            sequence += 1
    stream = [m for c in range(CLASSES, 0, -1) for m in members[c]]
    total = sum(m[2] for m in stream) - sum(g[2] for g in gaps)
    while total > 0:
        size = window if total >= window else 1 << (total.bit_length() - 1)
        gaps.append((sequence, 0, size))
        sequence += 1
        total -= size
    room = iter(gaps)
    at, offset, size = 0, 0, 0
    for doc, start, length in stream:
        while length:
            if not size:
                at, offset, size = next(room)
            taken = min(length, size)
            pieces.append((doc, start, taken, at, offset))
            start, length, offset, size = start + taken, length - taken, offset + taken, size - taken
    return pieces


def packed(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Every document's tokens, dealt to sequences of at most ``window``.

    Each document is its text's ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns a row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (where it lies there, without
    gaps). Repeated rows are packed each on its own; no rows give no pieces. Sequence
    ids are unique but not consecutive: their high bits name the task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, fillings = word_tokenizer(tokenizer_path), window_fillings()
        first = TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4")
        doc_ids: list = []
        tokens: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            pieces = pack([len(t) for t in tokens], window, fillings)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            ids = [tokens[d][s:s + n].tobytes() for d, s, n, _, _ in pieces]
            out = pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(ids, pa.binary()), pa.array(np.array([len(t) for t in tokens])[doc]),
                 pa.array(sequence + first), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(sequence.max()) + 1
            doc_ids.clear(), tokens.clear()
            return out

        held = 0
        for batch in batches:
            doc_ids += batch.column("doc_id").to_pylist()
            new = [np.r_[t, end] for t in words.encode(batch.column("text"))]
            tokens += new
            held += sum(map(len, new))
            if held >= BLOCK_TOKENS:
                yield block()
                held = 0
        if tokens:
            yield block()

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text")).mapInArrow(
        memory_returned(run), "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")


def windows(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``tokens`` (array) of every training window, from the pieces packed in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda done, part: F.concat(done, part.ids)).alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(ids.as_py(), "<u4").astype(np.int32) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), pa.array(tokens, pa.list_(pa.int32()))], ["sequence_id", "tokens"])

    return joined.mapInArrow(run, "sequence_id bigint, tokens array<int>")
