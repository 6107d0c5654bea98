"""Hard negatives: for an anchor and one of its positives, other-label vectors that score nearly as high.

Scores are integer inner products of tiles of anchors with tiles of candidates, by
Strassen's recursive multiplication: seven products of half-sized matrices instead of
eight, with zeros where a side can't be halved, and exact 64-bit additions. Two passes
go over the tiles. The first keeps a list of the best same-label rows for each anchor;
once merged over all tiles, these positives fix the windows of scores for which the
second pass keeps lists of negatives.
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
BLOCK_ANCHORS = 256
#: Matrices with a side up to this long are multiplied directly.
DIRECT = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers by Strassen's recursion."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    top_a, next_a, low_a, last_a = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    top_b, next_b, low_b, last_b = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    both = product(top_a + last_a, top_b + last_b)
    left = product(low_a + last_a, top_b)
    right = product(top_a, next_b - last_b)
    down = product(last_a, low_b - top_b)
    up = product(top_a + next_a, last_b)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = both + down - up + product(next_a - last_a, low_b + last_b)
    out[:r, c:] = right + up
    out[r:, :c] = left + down
    out[r:, c:] = both - left + right + product(low_a - top_a, top_b + next_b)
    return out[:rows, :columns]


def positives_in(scores: np.ndarray, alike: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of a tile for each anchor among those marked in ``alike``."""
    kept = np.where(alike, scores, tiles.NO_SCORE)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :k]  # equal scores stay in order of id
    best = np.take_along_axis(kept, order, 1)
    gap = ((0, 0), (0, k - best.shape[1]))
    return (np.pad(best, gap, constant_values=tiles.NO_SCORE),
            np.pad(np.where(best == tiles.NO_SCORE, tiles.NO_ID, ids[order]), gap, constant_values=tiles.NO_ID))


def negatives_in(scores: np.ndarray, other: np.ndarray, ids: np.ndarray, positive: np.ndarray, k: int,
                 window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each of its positives' scores, the ``k`` best other-label rows in the window."""
    lines, places = positive.shape
    best = np.full((lines * places, k), tiles.NO_SCORE)
    names = np.full((lines * places, k), tiles.NO_ID)
    low, high = window
    for line in range(lines):
        known = positive[line] != tiles.NO_SCORE
        if not known.any():
            continue
        at = np.flatnonzero(other[line])
        order = at[np.argsort(~scores[line, at], kind="stable")]
        falling = ~scores[line, order]
        for place in np.flatnonzero(known):
            score = int(positive[line, place])
            most, least = high * score // 100, -(-low * score // 100)
            first, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, side="right")
            chosen = order[first:min(first + k, end)]
            best[line * places + place, :len(chosen)] = scores[line, chosen]
            names[line * places + place, :len(chosen)] = ids[chosen]
    return best, names


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Triples of an anchor, a positive and a negative for contrastive training.

    Both tables have ``vec_id``, ``embedding`` and a whole-number ``label``; each component x counts
    as ``floor(scale * x)``. An anchor's positives are the ``n_positives`` other rows of its label
    with the highest scores. For each, the first ``n_negatives`` rows of other labels are
    returned whose score lies within ``window``, in per cent of the positive's score. Higher
    scores come first, ties by the smaller id; with fewer rows all are taken. A positive
    without a row in its window gives none. Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a label take no part, nor do those that ``tiles.whole_vectors`` leaves out and
    vectors of another length than most. Repeated ids count once; empty tables give no rows.
    """
    spark = vectors.sparkSession
    result = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
              "positive_score bigint, negative_score bigint")
    labelled = F.col("label").isNotNull()
    rows = staged(tiles.whole_vectors(vectors.where(labelled), scale), "labelled-vectors")
    size = tiles.commonest_length(rows)
    if size is None:
        return spark.createDataFrame([], result)
    alike = F.size("embedding") == size

    def shaped(rows: pa.Table) -> dict:
        return {"ids": rows.column("vec_id").to_numpy().tobytes(), "labels": rows.column("label").to_numpy().tobytes(),
                "vectors": tiles.matrix(rows).tobytes()}

    kind = "ids binary, labels binary, vectors binary"
    candidates, count = tiles.tiled(rows.where(alike), TILE_ROWS, shaped, kind)
    candidates = staged(candidates, "candidate-tiles")
    blocks, _ = tiles.tiled(tiles.whole_vectors(anchors.where(labelled), scale).where(alike), BLOCK_ANCHORS, shaped, kind)
    blocks = staged(blocks.toDF("block", "own", "own_labels", "anchors"), "anchor-blocks")
    data = ["own", "own_labels", "anchors", "ids", "labels", "vectors"]

    def compared(batches: Iterable[pa.RecordBatch], mine: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *values in zip(*[c.to_pylist() for c in batch.columns]):
                own, own_labels, anchor, ids, labels, vectors, *positive = [np.frombuffer(v, np.int64) for v in values]
                scores = product(anchor.reshape(-1, size), np.ascontiguousarray(vectors.reshape(-1, size).T))
                same = own_labels[:, None] == labels
                if mine:
                    best = positives_in(scores, same & (own[:, None] != ids), ids, n_positives)
                else:
                    best = negatives_in(scores, ~same, ids, positive[0].reshape(-1, n_positives), n_negatives, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int32()), *[pa.array([b.tobytes()], pa.binary()) for b in best]],
                    ["block", "scores", "ids"])

    pairs = tiles.every_pair(blocks, candidates, count).select("block", *data)
    positives = tiles.merged(pairs.mapInArrow(lambda b: compared(b, True), tiles.BEST), n_positives)
    known = staged(blocks.hint("merge").join(
        positives.toDF("block", "positive_scores", "positives"), "block"), "positives")
    pairs = tiles.every_pair(known, candidates, count).select("block", *data, "positive_scores")
    negatives = tiles.merged(pairs.mapInArrow(lambda b: compared(b, False), tiles.BEST), n_negatives)

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*[c.to_pylist() for c in batch.columns]):
                own, positive, positive_score, score, ids = [np.frombuffer(v, np.int64) for v in values]
                real = ids != tiles.NO_ID
                rank = np.tile(np.arange(1, n_negatives + 1, dtype=np.int32), len(positive))
                columns = (np.repeat(own, n_positives * n_negatives), np.repeat(positive, n_negatives), rank, ids,
                           np.repeat(positive_score, n_negatives), score)
                yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], [
                    "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return known.hint("merge").join(negatives, "block").select(
        "own", "positives", "positive_scores", "scores", "ids").mapInArrow(lines, result)
