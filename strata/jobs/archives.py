"""Jobs over the landed zip archives: bronze rows, quarantine and header
drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import RUN_TS, fresh_layout, landing, table
from strata.plans import load_bronze
from strata.plans.archive_folder import ARCHIVE_BRONZE_SCHEMA, archive_bronze_rows
from strata.schemas import BRONZE_SCHEMA, PARTITION_KEYS
from strata.sources import archives as zipped
from strata.sources import write_table
from strata.sources.files import data_files
from strata.sources.writers import write_counted

def archive_bronze_load(spark: SparkSession, tables_dir: str,
                        run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Loads bronze from the landed lines, then appends the archives' rows
    beside them; returns the appended rows, read from the files the append
    added."""
    layout = fresh_layout(spark, "archive_bronze_load")
    load_bronze(landing(spark, tables_dir), layout.bronze, run_ts)
    before = data_files(spark, layout.bronze)
    write_counted(archive_bronze_rows(table(spark, tables_dir, "landing_archives"), run_ts),
                  layout.bronze, "append", PARTITION_KEYS)
    added = sorted(data_files(spark, layout.bronze) - before)
    if not added:
        return spark.createDataFrame([], ARCHIVE_BRONZE_SCHEMA)
    return (spark.read.schema(BRONZE_SCHEMA).option("basePath", layout.bronze)
            .parquet(*added).select(*ARCHIVE_BRONZE_SCHEMA.names))


def archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be opened or read, written as a quarantine list
    beside bronze and returned read back."""
    layout = fresh_layout(spark, "archive_quarantine")
    path = f"{layout.root}/bronze/quarantine_archives"
    bad = zipped.unreadable_archives(table(spark, tables_dir, "landing_archives"))
    write_table(bad, path, "errorifexists")
    return spark.read.schema(bad.schema).parquet(path)


def archive_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV members whose header differs from the standard export header."""
    return zipped.header_drift(table(spark, tables_dir, "landing_archives"))
