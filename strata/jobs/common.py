"""Shared pieces of the jobs: the pinned run clock and table access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import Layout
from strata.schemas import GOLD_SALES_SCHEMA, PARTITION_KEYS
from strata.sources import write_table
from strata.workspace import new_workspace

UTC = dt.timezone.utc

# The scheduled run the jobs reproduce: its clock and the day its trailing
# windows end on.
RUN_TS = dt.datetime(2025, 1, 1, 6, 0, tzinfo=UTC)
AS_OF = dt.date(2025, 1, 1)

# Split point used by the jobs that load in two steps: rows landed before it
# form the earlier load, rows landed from it on form the later one.
SPLIT_LANDED_AT = dt.datetime(2024, 7, 1, tzinfo=UTC)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order lines."""
    return table(spark, tables_dir, "order_lines_raw")


def prior_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table as earlier runs left it, in golden column order."""
    return table(spark, tables_dir, "golden_sales_prior").select(*GOLD_SALES_SCHEMA.names)


def fresh_layout(spark: SparkSession, name: str) -> Layout:
    """A new lake root for one run of a job."""
    return Layout(new_workspace(spark, name))


def seed_sales_target(spark: SparkSession, tables_dir: str, layout: Layout) -> None:
    """Writes the prior sales table as the lake's partitioned sales target."""
    write_table(prior_sales(spark, tables_dir), layout.sales, "errorifexists", PARTITION_KEYS)
