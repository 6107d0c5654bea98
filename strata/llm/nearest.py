"""Nearest neighbours by inner product, scanning few dimensions of most candidates.

Vectors get one more component that makes all of them equally long, so that the
largest inner product is the smallest distance. They are turned by a random
rotation, which spreads each distance evenly over the dimensions, and dealt to
lists around centres. Within a probed list the dimensions are read in blocks: a
candidate whose distance so far is already too large to end below the current
limit, by a test on random projections, is left early.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import hash_share
from strata.workspace import staged

BLOCK = 16
#: Width of the early test in standard deviations.
CONFIDENCE = 2.5
#: Candidates and queries compared in one task, about.
CELL_ROWS, QUERY_ROWS = 20_000, 5_000
#: Pairs of a query and a point held in memory at once.
PAIRS = 1_000_000


class Lists:
    """Rotation and list centres, fitted on a bounded sample."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.longest = longest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0].astype(np.float32)
        points = self.place(sample)
        centres = points[rng.permutation(len(points))[:lists]]
        for _ in range(10):
            near = self.order(points, centres, 1)[:, 0]
            total = np.zeros_like(centres)
            np.add.at(total, near, points)
            count = np.bincount(near, minlength=len(centres))
            centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
        self.centres = centres

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the balancing component, rotated; a query's is 0."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(
            np.maximum(self.longest ** 2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.c_[vectors, rest].astype(np.float32) @ self.rotation

    @staticmethod
    def order(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest centres of each point."""
        far = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]


def scan(queries: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a point that may be among its ``k`` nearest, found block by block.

    All queries are compared at once: in matrices while many pairs are left, then pair by pair.
    """
    size = points.shape[1]

    def distances(part: slice) -> np.ndarray:
        near, far = queries[:, part], points[:, part]
        return (far ** 2).sum(axis=1)[None] - 2 * near @ far.T + (near ** 2).sum(axis=1)[:, None]

    partial = distances(slice(0, BLOCK))
    start = np.argpartition(partial, min(16 * k, len(points) - 1), axis=1)[:, :16 * k + 1]
    apart = points[start] - queries[:, None]
    exact = np.sort(np.einsum("qpd,qpd->qp", apart, apart), axis=1)
    limit = exact[:, k] if exact.shape[1] > k else np.full(len(queries), np.inf, exact.dtype)
    live, pairs = np.ones(partial.shape, bool), None
    for read in range(BLOCK, size, BLOCK):
        most = limit * (1 + CONFIDENCE / np.sqrt(read)) ** 2 + 1e-6
        part = slice(read, min(read + BLOCK, size))
        if pairs is None:
            live &= partial * (size / read) <= most[:, None]
            if 8 * np.count_nonzero(live) > live.size:
                partial += distances(part)
                continue
            pairs = np.nonzero(live)
            partial = partial[pairs]
        else:
            keep = partial * (size / read) <= most[pairs[0]]
            pairs, partial = (pairs[0][keep], pairs[1][keep]), partial[keep]
        partial = partial + ((points[pairs[1], part] - queries[pairs[0], part]) ** 2).sum(axis=1)
    if pairs is None:
        pairs = np.nonzero(live)
        partial = partial[pairs]
    most = limit + 1e-4 * (1 + np.where(np.isfinite(limit), np.abs(limit), 0))
    keep = partial <= most[pairs[0]]
    return pairs[0][keep], pairs[1][keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, probes: float = 0.7,
            max_sample: int = 20_000, max_lists: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller ``vec_id``. A query never finds its own id. Rows without an id, and
    vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part; repeated rows count once. Rotation and
    centres are fitted to about ``max_sample`` vectors at most, drawn by hash; all vectors
    are indexed. The number of lists grows with the square root of the table up to
    ``max_lists``, the share ``probes`` of them is searched, and long lists are cut into
    cells that are searched one by one, for one block of queries at a time.
    """
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda v: v != 0)
    rows = staged(vectors.where(usable).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(
        "array<double>")).dropDuplicates(["vec_id"]), "vectors")
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda s, v: s + v * v)).alias("longest")).orderBy(F.desc("n"), "size").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])
    sample = (rows.where(hash_share("vec_id", sizes["n"], max_sample))
              .orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").toPandas())
    lists = int(np.clip(np.sqrt(sizes["n"]) / 2, 1, max_lists))
    index = Lists(np.array(sample.embedding.tolist()), float(np.sqrt(sizes["longest"])), lists)
    probed = max(1, int(np.ceil(probes * len(index.centres))))

    def places(batches, query, n):
        for batch in batches:
            if len(batch):
                points = index.place(np.array(batch.embedding.tolist()), query)
                yield batch.assign(list=list(index.order(points, index.centres, n).astype(np.int32)))

    kind = "vec_id bigint, embedding array<double>, list array<int>"
    dealt = staged(rows.mapInPandas(lambda b: places(b, False, 1), kind)
                   .select("vec_id", "embedding", F.col("list")[0].alias("list")), "vector-lists")
    cells = dealt.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("cells"))
    wanted = queries.where(usable & (F.size("embedding") == sizes["size"])).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    members = dealt.join(F.broadcast(cells), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "cells").cast("int").alias("cell"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding",
        F.lit(False).alias("asks"))
    asked = (wanted.mapInPandas(lambda b: places(b, True, probed), kind)
             .select("vec_id", "embedding", F.explode("list").alias("list")).join(F.broadcast(cells), "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"),
                     F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding",
                     F.lit(True).alias("asks")))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell.asks.to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data, ids = np.array(cell.embedding.tolist()), cell.vec_id.to_numpy()
        asking, held = data[asks], data[~asks]
        points, known, names, out = index.place(held), ids[~asks], ids[asks], []
        together = max(1, min(256, PAIRS // len(points)))
        for i in range(0, len(names), together):
            query, near = scan(index.place(asking[i:i + together], True), points, k)
            query = query + i
            other = known[near] != names[query]
            query, near = query[other], near[other]
            score = (held[near] * asking[query]).sum(axis=1)
            order = np.lexsort((known[near], -score, query))
            query, near, score = query[order], near[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out.append(pd.DataFrame({"query_id": names[query[best]], "vec_id": known[near[best]], "score": score[best]}))
        return pd.concat(out)

    found = members.unionByName(asked).groupBy("list", "cell", "block").applyInPandas(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
