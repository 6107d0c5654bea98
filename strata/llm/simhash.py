"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

Fingerprints that differ in few bits agree on most blocks of bits, so each one
is dealt to the buckets of its block pairs. A bucket sorts its fingerprints by
Gray rank, where neighbours differ in few bits, and builds a tree over them: an
upper node keeps the bits all fingerprints below it share, a lower node only
those its parent lacks. A search adds up the differences on the way down and
leaves a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import utf8, whole_groups
from strata.operators.components import connected_components
from strata.workspace import staged

BITS = 64
FAN_OUT = 8
QUERY_BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set where over half the shingle hashes set it.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    each time. A text shorter than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint, the 64 bits) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words, seed) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The tree over distinct codes; ``bucket`` numbers the code's bucket, ascending."""

    def __init__(self, codes: np.ndarray, bucket: np.ndarray):
        self.codes = codes
        ones = ~np.zeros(len(codes), np.uint64)
        self.levels = [{"common": codes, "shared": ones, "bucket": bucket}]
        while True:
            below = self.levels[-1]
            first = np.flatnonzero(np.r_[True, below["bucket"][1:] != below["bucket"][:-1]])
            if len(first) == len(below["bucket"]):
                break
            place = np.arange(len(below["bucket"])) - np.repeat(
                first, np.diff(np.r_[first, len(below["bucket"])]))
            start = np.flatnonzero(place % FAN_OUT == 0)
            common = np.bitwise_and.reduceat(below["common"], start)
            anywhere = np.bitwise_or.reduceat(below["common"] | ~below["shared"], start)
            shared = ~(common ^ anywhere) & np.bitwise_and.reduceat(below["shared"], start)
            size = np.diff(np.r_[start, len(below["bucket"])])
            below["own"] = below["shared"] & ~np.repeat(shared, size)
            self.levels.append({"common": common, "shared": shared, "start": start, "size": size,
                                "bucket": below["bucket"][start]})
        self.levels[-1]["own"] = self.levels[-1]["shared"]
        self.top = np.searchsorted(self.levels[-1]["bucket"], bucket)

    def groups(self, limit: int) -> np.ndarray:
        """For each code, the first code it reaches over links of at most ``limit`` bits."""
        group = np.arange(len(self.codes))
        for begin in range(0, len(self.codes), QUERY_BLOCK):
            query = np.arange(begin, min(begin + QUERY_BLOCK, len(self.codes)))
            group = joined(group, *self._links(query, limit, group))
        return group

    def _links(self, query: np.ndarray, limit: int, group: np.ndarray) -> tuple:
        """Pairs within ``limit`` bits that are not in one group yet."""
        low, high, end = [group], [group], [np.arange(len(group))]
        for level in self.levels[1:]:
            low.append(np.minimum.reduceat(low[-1], level["start"]))
            high.append(np.maximum.reduceat(high[-1], level["start"]))
            end.append(np.maximum.reduceat(end[-1], level["start"]))
        node, apart = self.top[query], np.zeros(len(query), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            apart = apart + np.bitwise_count(
                (self.codes[query] ^ level["common"][node]) & level["own"][node])
            one_group = (low[depth][node] == high[depth][node]) & (low[depth][node] == group[query])
            kept = (apart <= limit) & (end[depth][node] > query) & ~one_group
            query, node, apart = query[kept], node[kept], apart[kept]
            if depth:
                size = level["size"][node]
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                query, apart = np.repeat(query, size), np.repeat(apart, size)
                node = np.repeat(level["start"][node], size) + step
        return query, node


def joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after linking ``a[i]`` with ``b[i]``; a group is named by its first member."""
    while True:
        one, other = group[a], group[b]
        apart = one != other
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while not np.array_equal(further := group[group], group):
            group = further


def _bucket_links(limit: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["pair", "bits", "cell"]):
            codes = table.column("fingerprint").to_numpy().view(np.uint64)
            new = np.zeros(len(codes), bool)
            for key in ("pair", "bits", "cell"):
                values = table.column(key).to_numpy()
                new[1:] |= values[1:] != values[:-1]
            bucket = np.cumsum(new)
            shared = np.bincount(bucket)[bucket] > 1
            codes, bucket = codes[shared], bucket[shared]
            if not len(codes):
                continue
            order = np.lexsort((gray_rank(codes), bucket))
            codes, bucket = codes[order], bucket[order]
            first = GrayIndex(codes, bucket).groups(limit)
            linked = np.flatnonzero(first != np.arange(len(codes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[linked].view(np.int64)), pa.array(codes[first[linked]].view(np.int64))],
                ["a", "b"])

    return run


def fingerprint_links(codes: DataFrame, limit: int = 3, bucket_rows: int = 1_000_000) -> DataFrame:
    """Links that connect all distinct fingerprints within ``limit`` bits of each other.

    Two such fingerprints agree on at least two of ``limit + 2`` blocks of bits,
    so they meet in the bucket of that pair of blocks. A bucket yields one link
    per member at most, however dense it is. One with more than ``bucket_rows``
    members is cut into slices, and every two slices meet in a cell of their own.
    """
    edges = np.linspace(0, BITS, limit + 3).astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    dealt = codes.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])
    ).alias("pair", "bits"))
    large = (dealt.groupBy("pair", "bits").count().where(F.col("count") > bucket_rows)
             .select("pair", "bits", F.ceil(F.col("count") / bucket_rows).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    mine = F.pmod(F.xxhash64("fingerprint"), slices)
    cells = (dealt.join(large, ["pair", "bits"], "left")
             .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
             .select("pair", "bits", (F.least(mine, "other") * slices + F.greatest(mine, "other"))
                     .cast("bigint").alias("cell"), "fingerprint"))
    return (cells.repartition("pair", "bits", "cell").sortWithinPartitions("pair", "bits", "cell")
            .mapInArrow(_bucket_links(limit), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, limit: int = 3) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` it is linked to.

    Documents link when their fingerprints differ in at most ``limit`` bits, and
    links chain. Returns ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, a row for each row of ``docs``: repeated rows repeat. A null
    text counts as empty, and texts without words (fingerprint 0) link like any
    others. A null ``doc_id`` keeps its row and never names a component, so the
    component is null where no member has an id. Other columns are ignored.
    """
    prints = staged(with_fingerprint(docs, shingle_words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), limit))
    named = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(first, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, limit: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one of smallest ``doc_id``.

    Rows without a ``doc_id`` stay, as nothing can name them; of rows that repeat
    the chosen ``doc_id`` one stays. All columns are kept.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    chosen = near_duplicate_groups(named, shingle_words, limit).where(
        "doc_id = component_id").select("doc_id").distinct()
    one_each = named.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
