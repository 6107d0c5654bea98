"""Tables whose rows are replaced beside their readers, and partitions replaced without loss.

Parquet folders can't be replaced in one step. A table that is rewritten as a whole gets a
new folder, and a small log says which folder holds it now; a reader that has found its
folder keeps it. Single partitions are replaced from a copy stored next to the table, so
that a stop between removing the old files and adding the new ones can be made good.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import PARTITION_KEYS
from strata.sources.readers import read_or_empty
from strata.sources.writers import write_table

_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                            T.StructField("folder", T.StringType())])


def _log(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, f"{path}_versions/log", _LOG_SCHEMA)


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the rows of the table at ``path``: that of the newest version,
    or ``path`` itself if it was never rewritten."""
    newest = _log(spark, path).agg(F.max_by("folder", "version")).first()[0]
    return f"{path}_versions/{newest}" if newest else path


def all_folders(spark: SparkSession, path: str) -> list[str]:
    """Every folder that has held the table, the first one first."""
    log = _log(spark, path).orderBy("version").collect()
    return [path, *[f"{path}_versions/{r.folder}" for r in log]]


def new_folder(path: str) -> str:
    """Where the next version of the table at ``path`` can be written."""
    return f"{path}_versions/data-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, folder: str) -> None:
    """Makes a finished folder from ``new_folder`` the table at ``path``. The entry is written last
    and as one file, so a stop before it leaves the table as it was."""
    last = _log(spark, path).agg(F.max("version")).first()[0] or 0
    entry = spark.createDataFrame([(last + 1, folder.rsplit("/", 1)[1])], _LOG_SCHEMA).coalesce(1)
    write_table(entry, f"{path}_versions/log", "append")


def clear(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Leaves a table without rows at ``path``."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def finish_replacement(spark: SparkSession, path: str, schema: T.StructType,
                       keys: Sequence[str] = PARTITION_KEYS, in_place: bool = False) -> None:
    """Carries on a replacement of partitions that was stopped; without one nothing happens."""
    rows = read_or_empty(spark, f"{path}_replacement", schema, verify=False, partition_keys=())
    if not rows.isEmpty():
        write_table(rows, path, "overwrite", keys, replace_partitions=True, in_place=in_place)
        clear(spark, f"{path}_replacement", schema)


def replace_partitions(rows: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS,
                       in_place: bool = False) -> None:
    """Replaces the partitions of ``path`` that ``rows`` fall in, all others stay.

    The rows, which may come from the partitions they replace, are first stored at
    ``<path>_replacement``. After a stop the next call, or ``finish_replacement``, replaces the
    partitions from there. ``in_place`` is meant for rows that lie together by key, as in
    ``write_table``.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path, rows.schema, keys)
    write_table(rows, f"{path}_replacement", "overwrite")
    finish_replacement(spark, path, rows.schema, keys, in_place)
