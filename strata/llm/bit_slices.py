"""Exact search for the highest integer inner products with a bit-sliced index.

The index holds, for every tile of vectors and every component, one bitmap for each
binary digit: bit i of a bitmap belongs to vector i. A query's scores are sums of
multiples of its components' slices, added for all vectors of a tile at once with
bitmap operations. The highest scores are then read from the most significant slice
of the sum downward: vectors with a set bit pass those without, until the wanted
number is reached. Vectors that are equal in every slice are the boundary, of which
those with the smallest ids are taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import tiles
from strata.workspace import staged

TILE_ROWS = 8192
BLOCK_QUERIES = 1024
#: Queries whose sums are formed together; their bitmaps fit a processor's cache.
TOGETHER = 64
#: Query components are read in digits of this many bits.
DIGIT = 4
ALL = np.uint64(2**64 - 1)


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of whole numbers from 0 on, per column and binary digit, lowest digit first."""
    digits = max(1, int(values.max()).bit_length())
    bits = np.zeros((values.shape[1], digits, -(-len(values) // 64) * 64), np.uint8)
    for digit in range(digits):
        bits[:, digit, :len(values)] = (values.T >> digit) & 1
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def add(total: np.ndarray, part: np.ndarray) -> None:
    """Adds numbers in slices to ``total``, whose first axis is the binary digit and wide enough."""
    carry = np.zeros_like(total[0])
    for digit, held in enumerate(total):
        if digit < len(part):
            odd = held ^ part[digit]
            over = (held & part[digit]) | (odd & carry)
        else:
            odd, over = held.copy(), held & carry
        np.bitwise_xor(odd, carry, out=held)
        carry = over


def multiples(index: np.ndarray) -> np.ndarray:
    """The slices of 0 to 15 times every component: ``[factor, component, digit]``."""
    components, digits, words = index.shape
    found = np.zeros((1 << DIGIT, digits + DIGIT, components, words), np.uint64)
    one = index.transpose(1, 0, 2)
    for factor in range(1, 1 << DIGIT):
        if factor % 2:
            found[factor] = found[factor - 1]
            add(found[factor], one)
        else:
            found[factor, 1:] = found[factor // 2, :-1]
    return found.transpose(0, 2, 1, 3)


def sums(queries: np.ndarray, multiple: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of every query's scores, ``[digit, query]``, and what each query's are too high by."""
    _, components, digits, words = multiple.shape
    size = np.abs(queries)
    places = -(-max(1, int(size.max()).bit_length()) // DIGIT)
    width = digits + places * DIGIT + components.bit_length()
    total = np.zeros((width, len(queries), words), np.uint64)
    surplus = np.zeros(len(queries), np.int64)
    for place in range(places):
        factor = (size >> (place * DIGIT)) & ((1 << DIGIT) - 1)
        # A negative multiple is added as its complement, which is too high by a constant.
        turned = (queries < 0) & (factor > 0)
        surplus += turned.sum(axis=1) * ((1 << digits) - 1) << (place * DIGIT)
        for component in range(components):
            part = multiple[factor[:, component], component]
            part ^= np.where(turned[:, component], ALL, np.uint64(0))[:, None, None]
            add(total[place * DIGIT:], part.transpose(1, 0, 2))
    return total, surplus


def highest(total: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows surely among each query's ``k`` highest, and of those that tie at the boundary."""
    sure, tied = np.zeros_like(allowed), allowed
    for digit in total[::-1]:
        above = sure | (tied & digit)
        full = (np.bitwise_count(above).sum(axis=1) >= k)[:, None]
        sure = np.where(full, sure, above)
        tied = np.where(full, tied & digit, tied & ~digit)
    return sure, tied


def places_of(bitmap: np.ndarray) -> np.ndarray:
    """The set bits of one query's bitmap."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search(queries: np.ndarray, own: np.ndarray, index: np.ndarray, ids: np.ndarray, low: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best rows of a tile; ``own`` are the queries' ids."""
    scores = np.full((len(queries), k), tiles.NO_SCORE)
    found = np.full((len(queries), k), tiles.NO_ID)
    multiple = multiples(index)
    rows = np.packbits(np.arange(index.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
    for first in range(0, len(queries), TOGETHER):
        part = slice(first, first + TOGETHER)
        total, surplus = sums(queries[part], multiple)
        allowed = np.repeat(rows[None], len(surplus), axis=0)
        inside = np.flatnonzero(ids[at[part]] == own[part])
        self_at = at[part][inside]
        allowed[inside, self_at // 64] &= ~(np.uint64(1) << (self_at % 64).astype(np.uint64))
        for i, (sure, tied) in enumerate(zip(*highest(total, allowed, k))):
            best = places_of(sure)
            best = np.r_[best, places_of(tied)[:k - len(best)]]
            bits = (total[:, i, best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)
            score = (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0)
            scores[first + i, :len(best)] = score - surplus[i] + queries[first + i] @ low
            found[first + i, :len(best)] = ids[best]
    return tiles.best_of(scores, found, k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors of highest integer inner product with each query, without error.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as ``floor(scale * x)``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a query never finds its own id. With fewer than ``k`` other vectors all
    are returned. Zero vectors take part; rows that ``tiles.whole_vectors`` leaves out don't, and
    neither do vectors of another length than most. Repeated ids count once. Other columns
    are ignored; empty tables give no rows.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    rows = staged(tiles.whole_vectors(vectors, scale).select("vec_id", "embedding"), "whole-vectors")
    size = tiles.commonest_length(rows)
    if size is None:
        return spark.createDataFrame([], result)
    alike = F.size("embedding") == size
    asked = tiles.whole_vectors(queries, scale).select("vec_id", "embedding").where(alike)

    def indexed(rows: pa.Table) -> dict:
        values = tiles.matrix(rows)
        low = values.min(axis=0)
        return {"ids": rows.column("vec_id").to_numpy().tobytes(), "low": low.tobytes(),
                "slices": slices(values - low).tobytes()}

    def plain(rows: pa.Table) -> dict:
        return {"own": rows.column("vec_id").to_numpy().tobytes(), "queries": tiles.matrix(rows).tobytes()}

    index, count = tiles.tiled(rows.where(alike), TILE_ROWS, indexed, "ids binary, low binary, slices binary")
    blocks, _ = tiles.tiled(asked, BLOCK_QUERIES, plain, "own binary, queries binary")
    index = staged(index, "bit-slices")
    blocks = staged(blocks.withColumnRenamed("tile", "block"), "query-blocks")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *data in zip(*[c.to_pylist() for c in batch.columns]):
                own, wanted, ids, low = [np.frombuffer(d, np.int64) for d in data[:4]]
                bitmaps = np.frombuffer(data[4], np.uint64).reshape(size, -1, -(-len(ids) // 64))
                best = search(wanted.reshape(-1, size), own, bitmaps, ids, low, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), *[pa.array([b.tobytes()], pa.binary()) for b in best]],
                    ["block", "scores", "ids"])

    pairs = tiles.every_pair(blocks, index, count).select("block", "own", "queries", "ids", "low", "slices")
    best = tiles.merged(pairs.mapInArrow(compare, tiles.BEST), k)

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in zip(*[c.to_pylist() for c in batch.columns]):
                own, scores, ids = [np.frombuffer(d, np.int64) for d in data]
                real = ids != tiles.NO_ID
                rank = np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v[real]) for v in (np.repeat(own, k), rank, ids, scores)],
                    ["query_id", "rank", "vec_id", "score"])

    return blocks.select("block", "own").join(best, "block").select("own", "scores", "ids").mapInArrow(lines, result)
