"""Lineage and audit columns: where a row came from and when it was loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schemas import EXECUTION_DATETIME, FILE_PATH


def with_source_file(df: DataFrame, column: str = FILE_PATH) -> DataFrame:
    """Adds the path of the file each row was read from.

    Must be applied to a file scan. It uses the scan's ``_metadata`` column,
    which keeps its value through later shuffles (unlike
    ``input_file_name()``, which is empty after one).
    """
    return df.select("*", F.col("_metadata.file_path").alias(column))


def with_run_timestamp(df: DataFrame, run_ts: dt.datetime,
                       column: str = EXECUTION_DATETIME) -> DataFrame:
    """Stamps every row with one load time, replacing any earlier stamp."""
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def with_dataset_root(df: DataFrame, root: str, column: str = FILE_PATH) -> DataFrame:
    """Records the root of the source dataset on every row, for tables whose
    rows derive from many files."""
    return df.withColumn(column, F.lit(root))
