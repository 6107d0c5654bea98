"""The layered load from a folder of zipped exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import with_run_timestamp
from strata.plans.bronze import bronze_frame
from strata.plans.erasure import without_erased
from strata.plans.gold_customer import load_customer
from strata.plans.gold_sales import load_gold_sales
from strata.plans.layout import Layout
from strata.plans.silver import load_silver, silver_frame
from strata.schemas import (
    AUDIT_COLUMNS,
    BRONZE_SCHEMA,
    EXPORT_COLUMNS,
    GOLD_SALES_SCHEMA,
    LANDING_AUDIT,
    PARTITION_KEYS,
)
from strata.sources import read_or_empty, read_partitioned, write_table
from strata.sources.versions import clear
from strata.sources.archives import list_archives, unreadable_archives, zip_csv_rows

ARCHIVE_BRONZE_SCHEMA = T.StructType(
    [f for f in BRONZE_SCHEMA.fields if f.name not in LANDING_AUDIT])
_ARCHIVE_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def archive_bronze_rows(archives: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Bronze rows of the archives' data lines: export columns, member-level
    ``file_path``, the load time and text keys from the order date."""
    rows = zip_csv_rows(archives).drop("line_no")
    return bronze_frame(rows, run_ts, lineage_column=None).select(
        *EXPORT_COLUMNS, *AUDIT_COLUMNS, *PARTITION_KEYS)


def load_new_archives(spark: SparkSession, folder: str, layout: Layout,
                      run_ts: dt.datetime) -> None:
    """Appends to bronze the lines of the archives under ``folder`` that no earlier
    run has loaded.

    Archives that can't be read go whole to the list ``quarantine_archives`` beside
    bronze; later runs try them again. Loaded archives are noted after their rows are
    written, so a run that follows a stopped one adds only the rows still missing.
    """
    noted = f"{layout.root}/bronze/loaded_archives"
    quarantine = f"{layout.root}/bronze/quarantine_archives"
    done = read_or_empty(spark, noted, _ARCHIVE_SCHEMA)
    new = list_archives(spark, folder).join(done, "path", "left_anti")
    write_table(unreadable_archives(new), quarantine, "overwrite")

    staged = layout.staging(f"archives-{uuid.uuid4().hex[:12]}")
    write_table(without_erased(archive_bronze_rows(new, run_ts), layout), staged, "errorifexists")
    rows = spark.read.schema(ARCHIVE_BRONZE_SCHEMA).parquet(staged)
    bronze = read_or_empty(spark, layout.bronze, ARCHIVE_BRONZE_SCHEMA, verify=False)
    left = bronze.join(rows.select("file_path").distinct(), "file_path", "left_semi")
    compared = [c for c in rows.columns if c != "execution_datetime"]
    missing = with_run_timestamp(rows.select(*compared).exceptAll(left.select(*compared)), run_ts)
    write_table(missing.select(*rows.columns), layout.bronze, "append", PARTITION_KEYS)
    clear(spark, staged, rows.schema)

    bad = spark.read.schema(_ARCHIVE_SCHEMA).parquet(quarantine)
    write_table(new.select("path").join(bad, "path", "left_anti"), noted, "append")


def run_archive_folder(spark: SparkSession, folder: str, layout: Layout, run_ts: dt.datetime,
                       as_of: dt.date) -> None:
    """Loads the new archives under ``folder`` into bronze, then rebuilds silver,
    appends new shipments to the sales table and rebuilds the customer table."""
    load_new_archives(spark, folder, layout, run_ts)
    bronze = read_or_empty(spark, layout.bronze, ARCHIVE_BRONZE_SCHEMA, verify=False)
    load_silver(bronze, layout.silver, run_ts)
    silver = read_partitioned(spark, layout.silver, silver_frame(bronze, run_ts).schema)
    delta = layout.staging(f"sales_delta-{uuid.uuid4().hex[:12]}")
    load_gold_sales(spark, silver, layout.sales, layout.silver_lineage, run_ts, delta)
    clear(spark, delta, GOLD_SALES_SCHEMA)
    load_customer(silver, layout.customer, as_of, run_ts, layout.silver_lineage)
