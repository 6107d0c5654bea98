"""One job per building block, each applied to the landed tables, so every
operator of the library can be run and checked on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    date_piece,
    days_since,
    name_part,
    pad_key,
    parse_amount,
    parse_strict_date,
)
from strata.jobs.common import AS_OF, RUN_TS, landing, prior_sales, table
from strata.jobs.reports import SILVER_ROOT, silver_rows
from strata.operators import (
    dedupe_rows,
    distinct_projection,
    except_all,
    group_count,
    rename_columns,
    select_columns,
    trailing_counts,
    with_dataset_root,
    with_run_timestamp,
    with_source_file,
)
from strata.operators.metrics import window_conditions
from strata.plans.gold_sales import SHIPMENT_RENAMES, shipment_candidates
from strata.schemas import CUSTOMER_GROUP, EXPORT_COLUMNS, SHIPMENT_KEY
from strata.sources import archives as zipped

_ROW = ["row_id", "source_file"]


def zip_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of the readable zipped exports, as export columns with
    the archive member as ``file_path`` and the line's number in it."""
    return zipped.zip_csv_rows(table(spark, tables_dir, "landing_archives"))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the path of the file they were scanned from."""
    scan = spark.read.parquet(f"{tables_dir.rstrip('/')}/order_lines_raw.parquet")
    return with_source_file(scan).select(*_ROW, "file_path")


def dataset_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment candidates stamped with the silver dataset root."""
    return with_dataset_root(shipment_candidates(silver_rows(spark, tables_dir)), SILVER_ROOT)


def run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows stamped with the run's load time."""
    return with_run_timestamp(landing(spark, tables_dir).select(*_ROW), RUN_TS)


def select_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The golden sales columns picked, in order, from the prior sales."""
    return select_columns(prior_sales(spark, tables_dir), SHIPMENT_KEY)


def rename_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver shipment columns renamed for the sales table (absent names are
    ignored)."""
    renamed = rename_columns(silver_rows(spark, tables_dir),
                             {**SHIPMENT_RENAMES, "segment": "customer_segment",
                              "no_such_column": "ignored"})
    return renamed.select("order_id", "shipment_date", "shipment_mode", "customer_segment")


def date_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text partition keys cut from each landed order date."""
    d = F.col("order_date")
    return landing(spark, tables_dir).select(
        *_ROW, "order_date", date_piece(d, "year").alias("year"),
        date_piece(d, "month").alias("month"), date_piece(d, "day").alias("day"))


def zero_pad_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's month and day keys, padded to two digits when they
    read as integers."""
    d = F.col("order_date")
    return landing(spark, tables_dir).select(
        *_ROW, date_piece(d, "year").alias("year"),
        pad_key(date_piece(d, "month")).alias("month"),
        pad_key(date_piece(d, "day")).alias("day"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's order and ship date text with its strict parse."""
    return landing(spark, tables_dir).select(
        *_ROW, F.col("order_date").alias("order_date_text"),
        parse_strict_date("order_date").alias("order_date"),
        F.col("ship_date").alias("ship_date_text"),
        parse_strict_date("ship_date").alias("ship_date"))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row's amount text with its plain-decimal value."""
    return landing(spark, tables_dir).select(
        *_ROW, F.col("sales").alias("sales_text"), parse_amount("sales").alias("sales"))


def days_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each silver row's order date to the as-of day."""
    return silver_rows(spark, tables_dir).select(
        "row_id", "file_path", "order_date", days_since("order_date", AS_OF).alias("age"))


def recency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each silver row falls in the 5, 15 and 30-day windows."""
    conds = window_conditions("order_date", AS_OF, (5, 15, 30))
    return silver_rows(spark, tables_dir).select(
        "row_id", "file_path", "order_date",
        *[conds[n].alias(f"last_{n}_days") for n in (5, 15, 30)])


def split_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct customer name with its first and second piece."""
    names = landing(spark, tables_dir).select("customer_name").distinct()
    return names.select("customer_name",
                        name_part("customer_name", 0).alias("customer_first_name"),
                        name_part("customer_name", 1).alias("customer_last_name"))


def dedupe_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows made distinct on the export columns, each keeping its
    smallest source file."""
    return dedupe_rows(landing(spark, tables_dir).withColumnRenamed("source_file", "file_path"),
                       EXPORT_COLUMNS)


def distinct_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct shipment tuples of silver."""
    return distinct_projection(rename_columns(silver_rows(spark, tables_dir), SHIPMENT_RENAMES),
                               SHIPMENT_KEY)


def except_all_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment candidates minus the prior sales tuples, as a multiset."""
    return except_all(shipment_candidates(silver_rows(spark, tables_dir)),
                      prior_sales(spark, tables_dir), SHIPMENT_KEY)


def group_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per customer group, nulls forming groups."""
    return group_count(silver_rows(spark, tables_dir), CUSTOMER_GROUP,
                       "total_quantity_of_orders")


def trailing_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per customer group in the 5, 15 and 30-day windows and in
    total, in one pass."""
    names = {n: f"quantity_of_orders_last_{n}_days" for n in (5, 15, 30)}
    names["total"] = "total_quantity_of_orders"
    return trailing_counts(silver_rows(spark, tables_dir), CUSTOMER_GROUP, "order_date", AS_OF,
                           (5, 15, 30), names=names)
