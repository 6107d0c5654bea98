"""Jobs that exercise the readers and writers on the layers' tables: scans
of partitioned tables, the target reader, partitioned and flat writes, save
modes and the guarded append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.jobs.common import (
    AS_OF,
    RUN_TS,
    fresh_layout,
    prior_sales,
    seed_sales_target,
)
from strata.jobs.reports import SILVER_ROOT, silver_rows
from strata.plans import customer_summary, sales_delta
from strata.schemas import GOLD_SALES_SCHEMA, PARTITION_KEYS, SILVER_SCHEMA
from strata.sources import (
    SAVE_MODES,
    append_if_nonempty,
    read_by_format,
    read_or_empty,
    read_partitioned,
    write_table,
)
from strata.sources.files import data_files
from strata.workspace import staged


def parquet_scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prior sales written partitioned by year, month, day and read back
    with a declared schema: keys stay text ('03' stays '03'), null keys stay
    null."""
    layout = fresh_layout(spark, "parquet_scan_partitioned")
    seed_sales_target(spark, tables_dir, layout)
    return read_partitioned(spark, layout.sales, GOLD_SALES_SCHEMA)


def target_read_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing sales target read through the guarded reader."""
    layout = fresh_layout(spark, "target_read_or_empty")
    seed_sales_target(spark, tables_dir, layout)
    return read_or_empty(spark, layout.sales, GOLD_SALES_SCHEMA)


def partitioned_parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows written partitioned by year, month, day under a fresh path
    (few files per directory) and read back with text keys."""
    layout = fresh_layout(spark, "partitioned_parquet_write")
    write_table(silver_rows(spark, tables_dir), layout.silver, "errorifexists", PARTITION_KEYS)
    return read_partitioned(spark, layout.silver, SILVER_SCHEMA)


def flat_parquet_write(spark: SparkSession, tables_dir: str, on_missing: str = "flat") -> DataFrame:
    """The customer summary written with partitioning by year, month, day
    requested: it has no such columns, so it is written flat with a warning
    (or the write fails with ``on_missing='error'``); read back."""
    layout = fresh_layout(spark, "flat_parquet_write")
    summary = customer_summary(silver_rows(spark, tables_dir), AS_OF, RUN_TS, SILVER_ROOT)
    write_table(summary, layout.customer, "errorifexists", PARTITION_KEYS, on_missing=on_missing)
    return spark.read.schema(summary.schema).parquet(layout.customer)


def read_by_format_job(spark: SparkSession, tables_dir: str, file_format: str = "parquet") -> DataFrame:
    """The landed order lines read through the one-entry reader."""
    return read_by_format(spark, file_format, f"{tables_dir.rstrip('/')}/order_lines_raw.parquet")


_MODE_RESULT = T.StructType([
    T.StructField("mode", T.StringType(), False),
    T.StructField("outcome", T.StringType(), False),
    T.StructField("rows_after", T.LongType(), False),
])


def sink_save_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the sales delta into a fresh copy of the prior sales table under
    each save mode and reports what each left behind: outcome 'written',
    'skipped' or 'error', and the target's rows afterwards."""
    layout = fresh_layout(spark, "sink_save_modes")
    delta = _staged_delta(spark, tables_dir, layout)
    results = []
    for mode in SAVE_MODES:
        target = f"{layout.root}/{mode}/golden/sales"
        write_table(prior_sales(spark, tables_dir), target, "errorifexists", PARTITION_KEYS)
        before = data_files(spark, target)
        try:
            write_table(delta, target, mode, PARTITION_KEYS)
            outcome = "written" if data_files(spark, target) != before else "skipped"
        except Exception:
            outcome = "error"
        rows = read_partitioned(spark, target, GOLD_SALES_SCHEMA).count()
        results.append((mode, outcome, rows))
    return spark.createDataFrame(results, _MODE_RESULT)


def _staged_delta(spark: SparkSession, tables_dir: str, layout) -> DataFrame:
    """The sales delta against the prior sales, written once to staging so
    every mode writes the same rows."""
    delta = sales_delta(silver_rows(spark, tables_dir), prior_sales(spark, tables_dir),
                        SILVER_ROOT, RUN_TS)
    path = layout.staging("sales_delta")
    write_table(delta, path, "errorifexists")
    return spark.read.schema(delta.schema).parquet(path)


_APPEND_RESULT = T.StructType([
    T.StructField("call", T.IntegerType(), False),
    T.StructField("appended", T.LongType(), False),
    T.StructField("target_rows", T.LongType(), False),
    T.StructField("new_files", T.BooleanType(), False),
])


def append_if_nonempty_job(spark: SparkSession, tables_dir: str,
                           run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Appends the sales delta twice on the same inputs: the first call
    appends it all, the second appends nothing and adds no file."""
    layout = fresh_layout(spark, "append_if_nonempty")
    seed_sales_target(spark, tables_dir, layout)
    silver = staged(silver_rows(spark, tables_dir, run_ts), "silver")
    results = []
    for call in (1, 2):
        target = read_or_empty(spark, layout.sales, GOLD_SALES_SCHEMA)
        before = data_files(spark, layout.sales)
        delta = sales_delta(silver, target, SILVER_ROOT, run_ts)
        n, _ = append_if_nonempty(delta, layout.sales, layout.staging(f"delta_{call}"),
                                  PARTITION_KEYS)
        after = data_files(spark, layout.sales)
        rows = read_partitioned(spark, layout.sales, GOLD_SALES_SCHEMA).count()
        results.append((call, n, rows, after != before))
    return spark.createDataFrame(results, _APPEND_RESULT)
