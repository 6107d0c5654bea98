"""Removal of passages that occur more than once in a corpus.

A passage counts when ``width`` bytes occur at two starts anywhere. Equal
strings have the same smallest hash among their short grams, so that hash deals
the starts out: all starts of one string meet in one task, and neighbouring
starts mostly travel together as one stretch of text. Stretches whose hash
occurs once, in one place, are dropped by a count, equal stretches are merged into one with a
number of copies, and suffix arrays over the rest find every repeated string.
Where too many different stretches share a hash for one task, as around a passage
that very many texts quote, their strings are dealt out one by one and counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import memory_returned, utf8, whole_groups
from strata.llm.suffix_array import common_prefixes, suffix_array
from strata.workspace import staged

GRAM = 32
BLOCK = 1 << 20
MOST_STARTS = 512
#: The most bytes of different stretches that one suffix array covers.
MOST_SORTED = 4 << 20
#: Smaller groups are sorted together up to about so many bytes: more would only need more memory.
SORTED_TOGETHER = 1 << 20
ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each start, from those of half the length."""
    h = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)) * ODD[0]
    h ^= h >> np.uint64(32)
    for half in (8, 16):
        h = h[:-half] * ODD[1] + h[half:]
        h ^= h >> np.uint64(29)
        h *= ODD[2]
        h ^= h >> np.uint64(32)
    return h


def smallest_hashes(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest gram hash of the ``width`` bytes at each start."""
    low, span, wanted = grams, 1, width - GRAM + 1
    while 2 * span <= wanted:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(low) - (wanted - span)], low[wanted - span:])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and where each begins."""
    begin = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[begin[0]:begin[-1]], (begin - begin[0]).astype(np.int64)


def _stretches(width: int):
    """Runs of starts with one smallest hash, for every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begin = _bytes(batch.column("text"))
            view = memoryview(data)
            for low in range(0, len(data) - width + 1, BLOCK):
                high = min(low + BLOCK, len(data) - width + 1)
                grams = gram_hashes(data[low:high + width - 1])
                key = smallest_hashes(grams, width)
                texts = begin[(begin > low) & (begin < high)]
                ends = begin[1:] - width + 1
                ends = ends[(ends > low) & (ends < high)]
                cuts = np.flatnonzero(key[1:] != key[:-1]) + low + 1
                start = np.unique(np.r_[low, cuts, texts, ends])
                size = np.diff(np.r_[start, high])
                pieces = -(-size // MOST_STARTS)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(np.repeat(size, pieces) - piece * MOST_STARTS, MOST_STARTS)
                start = np.repeat(start, pieces) + piece * MOST_STARTS
                text = np.searchsorted(begin, start, side="right") - 1
                whole = start + width <= begin[text + 1]
                start, size, text = start[whole], size[whole], text[whole]
                inside = [np.count_nonzero(grams[a:b] == k) > 1 for k, a, b in zip(
                    key[start - low], (start - low).tolist(),
                    (start - low + size + width - GRAM).tolist())]
                content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in
                           zip(start.tolist(), (start + size + width - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[start - low].view(np.int64)),
                     pa.array(np.array(content, np.uint64).view(np.int64)),
                     batch.column("digest").take(pa.array(text)),
                     pa.array(start - begin[text]), pa.array(size), pa.array(inside, pa.bool_())],
                    ["key", "content", "digest", "start", "starts", "inside"])

    return run


def _cut_out(width: int):
    """The bytes of the stretches asked for, from the text they lie in."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begin = _bytes(batch.column("text"))
            asked = batch.column("asked")
            text = np.repeat(np.arange(len(batch)), np.diff(asked.offsets.to_numpy()))
            fields = asked.flatten()
            start = begin[text] + fields.field("start").to_numpy()
            end = start + fields.field("starts").to_numpy() + width - 1
            view = memoryview(data)
            yield pa.RecordBatch.from_arrays(
                [fields.field("key"), fields.field("content"), fields.field("copies"),
                 pa.array([bytes(view[a:b]) for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                ["key", "content", "copies", "stretch"])

    return run


def repeated_runs(data: np.ndarray, begin: np.ndarray, copies: np.ndarray, width: int) -> tuple:
    """Runs of starts whose ``width`` bytes occur more than once.

    ``data`` holds the stretches one after another, ``begin`` where each begins
    and, at the end, where the last one ends; a stretch counts ``copies`` times.
    Returns each run's stretch, and its first start and length within it.
    """
    size = np.diff(begin)
    stretch = np.repeat(np.arange(len(size)), size + 1)
    text = np.ones(len(stretch) + 1, np.uint16)
    text[-1] = 0
    fresh = begin[:-1] + np.arange(len(size))
    text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data.astype(np.uint16) + 2
    order = suffix_array(text, width)
    shared = common_prefixes(text, order, fresh, MOST_STARTS + 2 * width)
    string = np.empty(len(text), np.int64)
    string[order] = np.cumsum(shared[order] < width)
    starts = np.flatnonzero(np.arange(len(stretch)) - fresh[stretch] <= size[stretch] - width)
    counted = np.bincount(string[starts], copies[stretch[starts]])
    again = starts[counted[string[starts]] > 1]
    first = np.flatnonzero(np.r_[True, np.diff(again) > 1][:len(again)])
    return stretch[again[first]], again[first] - fresh[stretch[again[first]]], np.diff(np.r_[first, len(again)])


def _sorted_together(groups: pa.Table) -> Iterator[pa.Table]:
    """Whole groups of stretches cut into tables of about ``SORTED_TOGETHER`` bytes or one group."""
    key = groups.column("key").to_numpy()
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = pc.binary_length(groups.column("stretch")).to_numpy().astype(np.int64)
    before = (np.cumsum(size) - size)[first]
    edges = first[np.unique(before // SORTED_TOGETHER, return_index=True)[1]].tolist()
    for start, end in zip(edges, [*edges[1:], len(groups)]):
        yield groups.slice(start, end - start).combine_chunks()


def _search(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (part for groups in whole_groups(batches, ["key"]) for part in _sorted_together(groups)):
            data, begin = _bytes(table.column("stretch").chunk(0))
            stretch, start, starts = repeated_runs(
                data, begin, table.column("copies").to_numpy(), width)
            found = table.select(["key", "content"]).take(pa.array(stretch))
            yield from found.append_column("first", pa.array(start)).append_column(
                "length", pa.array(starts + width - 1)).to_batches()

    return run


def _strings(width: int):
    """A hash of the ``width`` bytes at each start of every stretch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), MOST_STARTS):
                batch = whole.slice(low, MOST_STARTS)
                data, begin = _bytes(batch.column("stretch"))
                view, starts = memoryview(data), np.diff(begin) - width + 1
                stretch = np.repeat(np.arange(len(batch)), starts)
                first = np.arange(len(stretch)) - np.repeat(np.cumsum(starts) - starts, starts)
                string = [xxhash.xxh3_64_intdigest(view[a:a + width]) for a in (begin[stretch] + first).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).take(pa.array(stretch)) for c in ("key", "content", "copies")],
                     pa.array(first), pa.array(np.array(string, np.uint64).view(np.int64))],
                    ["key", "content", "copies", "first", "string"])

    return run


def _counted_runs(stretches: DataFrame, width: int) -> DataFrame:
    """What ``_search`` finds, by counting each string in a group of its own."""
    strings = staged(stretches.mapInArrow(
        memory_returned(_strings(width)), "key bigint, content bigint, copies bigint, first bigint, string bigint"), "single-strings")
    again = strings.groupBy("key", "string").agg(F.sum("copies").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("key", "content").orderBy("first"))
    return (strings.join(again, ["key", "string"], "left_semi")
            .select("key", "content", "first", (F.col("first") - place).alias("run"))
            .groupBy("key", "content", "run")
            .agg(F.min("first").alias("first"), (F.count(F.lit(1)) + width - 1).alias("length")).drop("run"))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its runs."""
    for batch in batches:
        data, begin = _bytes(batch.column("text"))
        removed, spans, kept = [], [], []
        for i, runs in enumerate(batch.column("runs")):
            text = data[begin[i]:begin[i + 1]]
            if not runs.is_valid:
                removed.append(0), spans.append(0), kept.append(text.tobytes())
                continue
            runs = runs.values
            edge = np.zeros(len(text) + 1, np.int32)
            first = runs.field("first").to_numpy()
            np.add.at(edge, first, 1)
            np.add.at(edge, first + runs.field("length").to_numpy(), -1)
            gone = np.cumsum(edge)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), pa.array(np.diff(begin)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["digest", "n_bytes", "n_removed", "n_spans", "kept"])


def _whole_characters(kept: pd.Series) -> pd.Series:
    return kept.map(lambda text: text.decode("utf-8", "ignore"))


def text_digest():
    """What identifies a text: its SHA-256."""
    return F.unhex(F.sha2(utf8("text"), 256))


def without_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """Every distinct text of ``docs`` without the bytes that repeated strings cover.

    Texts are taken as UTF-8 bytes, a null one as empty. A byte goes if it lies in
    a string of ``width`` bytes that starts at a second place, in any document or
    the same one; both places count even where they overlap, and strings are
    judged on the input. A text that occurs in several rows therefore loses all
    its bytes, unless it is shorter than ``width``. Returns ``digest`` (SHA-256 of
    the text), ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``
    (binary).
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM} bytes")
    texts = docs.select(utf8("text").alias("text"), text_digest().alias("digest"))
    stretches = staged(
        texts.where(F.octet_length("text") >= width).mapInArrow(
            memory_returned(_stretches(width)),
            "key bigint, content bigint, digest binary, start bigint, starts bigint, "
            "inside boolean"), "stretches")
    again = stretches.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.max("inside").alias("inside")).where("n > 1 or inside")
    members = staged(
        stretches.join(again, "key", "left_semi").groupBy("key", "content", "digest", "start", "starts")
        .agg(F.count(F.lit(1)).alias("copies")), "repeated-stretches")
    one_each = members.groupBy("key", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("digest", "start", "starts")).alias("at"))
    large = staged(one_each.groupBy("key").agg(F.sum(F.col("at.starts") + width - 1).alias("size")).where(
        F.col("size") > MOST_SORTED).select("key"), "large-groups")
    distinct = texts.groupBy("digest").agg(F.first("text").alias("text"))

    def cut_out(kind: str) -> DataFrame:
        asked = one_each.join(F.broadcast(large), "key", kind).groupBy("at.digest").agg(F.collect_list(
            F.struct("at.start", "at.starts", "key", "content", "copies")).alias("asked"))
        return distinct.join(asked, "digest").select("text", "asked").mapInArrow(
            memory_returned(_cut_out(width)), "key bigint, content bigint, copies bigint, stretch binary")

    found = staged(
        cut_out("left_anti").repartition("key").sortWithinPartitions("key")
        .mapInArrow(memory_returned(_search(width)), "key bigint, content bigint, first bigint, length bigint"),
        "repeated-strings")
    if not large.isEmpty():
        found = found.unionByName(staged(_counted_runs(cut_out("left_semi"), width), "counted-strings"))
    runs = members.join(found, ["key", "content"]).groupBy("digest").agg(F.collect_list(
        F.struct((F.col("start") + F.col("first")).alias("first"), "length")).alias("runs"))
    return distinct.join(runs, "digest", "left").select("digest", "text", "runs").mapInArrow(
        memory_returned(_without), "digest binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def drop_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; all rows and columns stay.

    Null texts stay null. Where a cut splits a character, what is left of it goes too.
    """
    whole = F.pandas_udf(_whole_characters, "string")
    kept = without_repeats(docs, width).select("digest", whole("kept").alias("kept"))
    named = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
                        F.col("text").isNull().alias("none"), text_digest().alias("digest"))
    cut = named.join(kept, "digest").select("row", F.when(~F.col("none"), F.col("kept")).alias("text"))
    return cut.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c)
                        for c in docs.columns])
