"""Golden sales: distinct order shipments, loaded insert-only.

Each load appends the shipment tuples of silver that the table does not hold
yet. Rows are never changed or removed: a corrected shipment is added beside
its old row, and rows whose source line was deleted stay. Rerunning on the
same silver appends nothing, and a rerun after a stopped append adds exactly
what is still missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import new_rows, rename_columns, with_dataset_root, with_run_timestamp
from strata.schemas import GOLD_SALES_COLUMNS, GOLD_SALES_SCHEMA, PARTITION_KEYS, SHIPMENT_KEY
from strata.sources import append_if_nonempty, read_or_empty, read_partitioned
from strata.sources.versions import current_folder

# Silver names of the shipment columns that the sales table renames.
SHIPMENT_RENAMES = {"ship_date": "shipment_date", "ship_mode": "shipment_mode"}


def shipment_tuples(silver: DataFrame) -> DataFrame:
    """The eight shipment columns of silver rows, renamed for the sales table
    (not yet distinct)."""
    return rename_columns(silver, SHIPMENT_RENAMES).select(*SHIPMENT_KEY)


def shipment_candidates(silver: DataFrame) -> DataFrame:
    """The distinct shipment tuples of silver, nulls matching nulls."""
    return shipment_tuples(silver).distinct()


def sales_delta(silver: DataFrame, target: DataFrame, dataset_root: str,
                run_ts: dt.datetime) -> DataFrame:
    """Shipments of silver that equal no row of ``target`` on the eight
    shipment columns (nulls matching), shaped as sales rows: ``file_path`` is
    the silver dataset root and ``execution_datetime`` the run time.

    Silver and target are compared in one grouped pass, so the candidates'
    distinct and the comparison share a single shuffle.
    """
    delta = new_rows(shipment_tuples(silver), target.select(*SHIPMENT_KEY), SHIPMENT_KEY)
    delta = with_run_timestamp(with_dataset_root(delta, dataset_root), run_ts)
    return delta.select(*GOLD_SALES_COLUMNS)


# Separator and null marker used to encode a partition's keys as one text
# value; neither can occur in a partition directory name.
_KEY_SEP = "\u001f"
_KEY_NULL = "\u0000"


def partition_key(keys: Iterable[str] = PARTITION_KEYS) -> Column:
    """The partition keys of a row encoded as one text value, nulls
    included, so that a set of partitions can be matched with one ``IN``."""
    return F.concat_ws(_KEY_SEP, *[F.coalesce(F.col(k).cast("string"), F.lit(_KEY_NULL))
                                   for k in keys])


def _encode(values: tuple) -> str:
    return _KEY_SEP.join(_KEY_NULL if v is None else str(v) for v in values)


def partition_filter(partitions: list[tuple], keys: Iterable[str] = PARTITION_KEYS) -> Column:
    """A filter selecting exactly the given partitions, null keys included.

    It references the partition columns only, so Spark applies it to the
    partition listing and never opens the other partitions' files.
    """
    return partition_key(keys).isin([_encode(p) for p in partitions])


def in_partitions_of(table: DataFrame, rows: DataFrame,
                     keys: Iterable[str] = PARTITION_KEYS) -> DataFrame:
    """The rows of ``table`` in partitions that ``rows`` has keys of.

    A semi-join on the partition columns alone. There are few keys beside rows, so they go to
    every task and the table isn't shuffled; Spark can also prune its partitions with them.
    """
    touched = rows.select(partition_key(keys).alias("_touched")).distinct()
    return table.join(F.broadcast(touched), partition_key(keys) == F.col("_touched"), "left_semi")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the sales table at ``path``, wherever its newest version lies."""
    return read_partitioned(spark, current_folder(spark, path), GOLD_SALES_SCHEMA)


def read_target(spark: SparkSession, silver: DataFrame, target_path: str,
                prune_partitions: bool = False) -> DataFrame:
    """The sales target a load compares ``silver`` with.

    A missing path or empty directory is a table with no rows; any other read
    failure raises. With ``prune_partitions`` only the partitions whose keys
    occur in ``silver`` are compared; this gives the same delta
    because the keys are among the compared columns.
    """
    target = read_or_empty(spark, target_path, GOLD_SALES_SCHEMA)
    if prune_partitions:
        target = in_partitions_of(target, shipment_tuples(silver))
    return target


def load_gold_sales(spark: SparkSession, silver: DataFrame, target_path: str,
                    dataset_root: str, run_ts: dt.datetime, staging_path: str,
                    prune_partitions: bool = False) -> tuple[int, DataFrame]:
    """Appends the new shipments of ``silver`` to the sales table at
    ``target_path``, or to its newest version if it was compacted or repaired (see
    ``read_target`` for how the target is read).

    Returns the number of appended rows and the appended rows. Nothing is
    written when there are none.
    """
    target_path = current_folder(spark, target_path)
    target = read_target(spark, silver, target_path, prune_partitions)
    delta = sales_delta(silver, target, dataset_root, run_ts)
    return append_if_nonempty(delta, target_path, staging_path, PARTITION_KEYS)
