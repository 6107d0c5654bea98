"""Helpers the corpus operators share: staged tables, binary text, whole groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.readers import read_or_empty


def finished_steps(spark: SparkSession, folder: str) -> dict[str, str]:
    """The steps of a run that finished in ``folder``, and where each one's table lies."""
    return {r.step: r.path for r in read_or_empty(
        spark, f"{folder}/finished", T.StructType.fromDDL("step string, path string")).collect()}


def finish_step(df: DataFrame, folder: str, step: str) -> str:
    """Writes a step's table to a new place in ``folder``, and notes it there once it is whole."""
    path = f"{folder}/{step.replace(' ', '-')}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    df.sparkSession.createDataFrame([(step, path)], "step string, path string").coalesce(1).write.mode(
        "append").parquet(f"{folder}/finished")
    return path


def hash_share(key: Column | str, rows: int, most: int) -> Column:
    """Whether a row is in a sample of about ``most`` of ``rows`` rows, drawn by the hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1.0, most / max(rows, 1)) * (1 << 30))


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def utf8(column: Column | str) -> Column:
    """The text as bytes, empty for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def memory_returned(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, after which the worker gives the memory it has freed back to the system.

    Spark keeps idle workers for later tasks, and a step of several Python functions starts
    several for each task, so what they hold on to would be missing in the steps that follow.
    """
    def lean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return lean


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, cut anew so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
            if held:
                new[0] |= values[0] != held[-1].column(key)[-1].as_py()
        starts = np.flatnonzero(new)
        if len(starts):
            last = int(starts[-1])
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
