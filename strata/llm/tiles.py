"""Whole-number vectors in tiles of bounded size, and best lists merged over tiles.

An exact search compares a stated set of queries with all rows. Both are dealt to
tiles by a hash, so that a task compares one tile with one block of queries at a
time, and what it finds is a list of fixed length for each query. Such lists merge
in any order, so nothing grows in a task but the number of tiles that it works through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components lie below this, so that inner products of up to 2^15 components are exact.
LARGEST = 1 << 24
#: What an empty place of a list holds: it comes after every true entry.
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
BEST = "block int, scores binary, ids binary"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vectors`` with each component x of ``embedding`` as the integer ``floor(scale * x)``.

    Only columns named ``vec_id``, ``embedding`` and ``label`` stay. Rows without an id are left
    out, and so are vectors that are null, empty, or hold components that are null, not
    finite, or scaled to 2^24 or more. Repeated ids count once.
    """
    scaled = F.col("embedding").cast("array<double>")
    kept = [c for c in vectors.columns if c in ("vec_id", "label")]
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select(
        *[F.col(c).cast("bigint") for c in kept], F.transform(scaled, lambda v: v * scale).alias("scaled"))
    sound = F.forall("scaled", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < LARGEST), F.lit(False)))
    return rows.where(sound).select(
        *kept, F.transform("scaled", lambda v: F.floor(v)).alias("embedding")).dropDuplicates(["vec_id"])


def commonest_length(rows: DataFrame) -> int | None:
    """How many components most vectors have; none for an empty table."""
    found = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found and found["size"]


def tiled(rows: DataFrame, size: int, shape: Callable[[pa.Table], dict], schema: str) -> tuple[DataFrame, int]:
    """``rows`` in tiles of about ``size`` by a hash of their ids, and the number of tiles.

    ``shape`` turns the rows of a tile, in order of ``vec_id``, into its values for ``schema``;
    column ``tile`` goes before them.
    """
    tiles = max(1, -(-rows.count() // size))

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        values = shape(rows.sort_by("vec_id"))
        return pa.table({"tile": pa.array([key[0].as_py()], pa.int32()), **{k: [v] for k, v in values.items()}})

    dealt = rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int"))
    return dealt.groupBy("tile").applyInArrow(packed, f"tile int, {schema}"), tiles


def matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of a tile as rows of a matrix."""
    values = rows.column("embedding").combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def every_pair(blocks: DataFrame, tiles: DataFrame, count: int) -> DataFrame:
    """Each block of queries beside each of ``count`` tiles, joined on the tile's number.

    Blocks are repeated for every tile, which Spark's size estimate leaves out. The hint
    keeps it from broadcasting them, as all these copies would pass through the driver.
    """
    repeated = blocks.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    return repeated.hint("merge").join(tiles, "tile")


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line the ``k`` entries of highest score, ties to the smaller id."""
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def merged(found: DataFrame, k: int) -> DataFrame:
    """The lists of ``k`` entries that tiles gave for each block, merged into one row per block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), *[pa.array([b.tobytes()], pa.binary()) for b in best]],
                ["block", "scores", "ids"])

        for batch in batches:
            for name, *lists in zip(*[c.to_pylist() for c in batch.columns]):
                new = [np.frombuffer(b, np.int64).reshape(-1, k) for b in lists]
                if name == block:
                    best = best_of(*[np.concatenate(pair, axis=1) for pair in zip(best, new)], k)
                    continue
                if best:
                    yield row()
                block, best = name, new
        if best:
            yield row()

    return found.select("block", "scores", "ids").repartition("block").sortWithinPartitions("block").mapInArrow(run, BEST)
