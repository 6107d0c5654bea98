"""Compaction of a partitioned table beside its readers, into a new version of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import PARTITION_KEYS
from strata.sources import read_partitioned
from strata.sources.versions import current_folder, new_folder, publish

TARGET_FILE_BYTES = 256 * 1024 * 1024


def _wanted_files(table: DataFrame, keys: Sequence[str], file_bytes: int) -> DataFrame:
    """Per partition, how many files its rows should fill: by size, but fewer
    than now unless there is one."""
    meta = F.col("_metadata")
    files = (table.select(*keys, meta.file_path.alias("file"), meta.file_size.alias("size"))
             .groupBy(*keys, "file").agg(F.max("size").alias("size")))
    by_size = F.ceil(F.sum("size") / F.lit(file_bytes))
    fewer = F.greatest(F.count("file") - 1, F.lit(1))
    return files.groupBy(*keys).agg(F.least(by_size, fewer).cast("int").alias("files"))


def compact_table(spark: SparkSession, path: str, schema: T.StructType,
                  keys: Sequence[str] = PARTITION_KEYS,
                  file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrites the table into fewer files per partition, every row, repeat and
    stamp kept, and returns its new folder.

    A stop before the end leaves the table as it was. The old folder stays for readers
    that still use it, and later loads append to the new one. Rows appended to it while a compaction runs would
    be left behind: run loads and compactions one after another.
    """
    table = read_partitioned(spark, current_folder(spark, path), schema)
    wanted = _wanted_files(table, keys, file_bytes)
    wanted = wanted.withColumnsRenamed({k: f"of_{k}" for k in keys})
    same_keys = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    rows = table.join(wanted, same_keys).select(*schema.names, "files")
    data = [c for c in schema.names if c not in keys]
    part = F.pmod(F.xxhash64(*data), F.col("files"))
    new_path = new_folder(path)
    # One task for each file to be: all its rows share the keys and ``part``.
    (rows.withColumn("part", part).repartition(*keys, "part").drop("files", "part")
     .write.partitionBy(*keys).parquet(new_path))
    publish(spark, path, new_path)
    return new_path
