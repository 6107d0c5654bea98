"""Reports over the layers: duplicates, parse failures, partition health,
late data, reconciliations and customer summaries with other counting rules.

They read the landed rows and build bronze and silver as plans in memory (the
same rows the layer loads write), so a report costs its aggregations only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import date_piece, pad_key, parse_strict_date
from strata.jobs.common import AS_OF, RUN_TS, fresh_layout, landing, prior_sales
from strata.operators import dedupe_rows, missing_rows, new_rows, trailing_counts
from strata.operators import profiles, trends
from strata.plans import bronze_frame, customer_summary, sales_delta, shipment_candidates
from strata.plans import Layout, load_silver, silver_frame
from strata.plans.current_lines import current_lines
from strata.sources import write_table
from strata.plans.gold_sales import shipment_tuples
from strata.schemas import EXPORT_COLUMNS, GOLD_SALES_COLUMNS, PARTITION_KEYS, SHIPMENT_KEY

# The silver dataset as golden rows built by reports record it.
SILVER_ROOT = Layout(root="").silver_lineage


def bronze_rows(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Bronze rows of all landed lines, as a plan."""
    return bronze_frame(landing(spark, tables_dir), run_ts)


def silver_rows(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Silver rows of all landed lines, as a plan."""
    return silver_frame(bronze_rows(spark, tables_dir, run_ts), run_ts)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that occur more than once (equal in all export columns),
    with copies, files and first and last landing, before dedupe removes
    them."""
    return profiles.duplicate_rows(landing(spark, tables_dir), EXPORT_COLUMNS).select(
        "row_id", "order_id", "copies", "files", "first_landed_at", "last_landed_at")


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated landed rows whose order date, ship date or amount text is
    present but does not parse, with the failing fields."""
    deduped = dedupe_rows(landing(spark, tables_dir).withColumnRenamed("source_file", "file_path"),
                          EXPORT_COLUMNS)
    return profiles.parse_failures(deduped)


def parse_failure_quarantine(spark: SparkSession, tables_dir: str,
                             run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The silver load with its side output: silver is written (rows that
    fail to parse stay in it with nulls) and the parse failures are written
    beside it; returns the failures read back."""
    layout = fresh_layout(spark, "parse_failure_quarantine")
    load_silver(bronze_rows(spark, tables_dir, run_ts), layout.silver, run_ts)
    failures = parse_failures(spark, tables_dir)
    path = f"{layout.root}/silver/quarantine_parse_failures"
    write_table(failures, path, "errorifexists")
    return spark.read.schema(failures.schema).parquet(path)


def partition_key_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver partition keys that name no real day, with their rows."""
    return profiles.partition_key_anomalies(silver_rows(spark, tables_dir))


def partitions_touched_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each landed file per silver date partition."""
    return profiles.partitions_touched_by_file(bronze_rows(spark, tables_dir))


def late_arrival_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date partition: lines, files, first and last landing and late
    lines."""
    landed = landing(spark, tables_dir)
    keyed = landed.select(
        "source_file", "landed_at",
        date_piece("order_date", "year").alias("year"),
        pad_key(date_piece("order_date", "month")).alias("month"),
        pad_key(date_piece("order_date", "day")).alias("day"),
    )
    return profiles.late_arrivals(keyed)


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, orders, order date range and parse failures."""
    return profiles.file_profile(landing(spark, tables_dir))


def silver_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every silver column."""
    return profiles.null_profile(silver_rows(spark, tables_dir))


def customer_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids seen with more than one name, segment or country."""
    return profiles.identity_conflicts(silver_rows(spark, tables_dir))


def customer_trailing_counts_custom_windows(spark: SparkSession, tables_dir: str,
                                            windows: tuple[int, ...] = (7, 28, 90, 365),
                                            as_of: dt.date = AS_OF) -> DataFrame:
    """Lines per customer id over caller-chosen trailing windows, one pass."""
    names = {n: f"lines_{n}d" for n in windows}
    names["total"] = "lines_total"
    return trailing_counts(silver_rows(spark, tables_dir), ["customer_id"], "order_date",
                           as_of, windows, names=names)


def customer_summary_distinct_orders(spark: SparkSession, tables_dir: str,
                                     as_of: dt.date = AS_OF,
                                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Customer summary counting distinct orders instead of lines."""
    return customer_summary(silver_rows(spark, tables_dir, run_ts), as_of, run_ts, SILVER_ROOT,
                            distinct_on="order_id")


def customer_summary_exclude_future(spark: SparkSession, tables_dir: str,
                                    as_of: dt.date = AS_OF,
                                    run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Customer summary whose windows ignore orders dated after as_of."""
    return customer_summary(silver_rows(spark, tables_dir, run_ts), as_of, run_ts, SILVER_ROOT,
                            exclude_future=True)


def customer_distinct_orders_approx(spark: SparkSession, tables_dir: str,
                                    as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate distinct orders per customer id per window (HyperLogLog),
    with state per customer that stays small for few orders and bounded for many."""
    names = {5: "orders_5d", 15: "orders_15d", 30: "orders_30d", "total": "orders_total"}
    return trailing_counts(silver_rows(spark, tables_dir), ["customer_id"], "order_date",
                           as_of, (5, 15, 30), names=names, distinct_on="order_id",
                           approximate=True)


def target_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment tuples the sales table holds more than once."""
    return profiles.repeated_tuples(prior_sales(spark, tables_dir))


def target_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales table against silver per date partition."""
    cands = shipment_candidates(silver_rows(spark, tables_dir))
    return profiles.target_reconciliation(cands, prior_sales(spark, tables_dir))


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze against silver per date partition."""
    bronze = bronze_rows(spark, tables_dir)
    return profiles.layer_reconciliation(bronze, silver_frame(bronze, RUN_TS)).select(
        *PARTITION_KEYS, "bronze_rows", "silver_rows", "removed")


def gold_sales_deleted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows that no current silver shipment supports."""
    cands = shipment_candidates(silver_rows(spark, tables_dir))
    return missing_rows(prior_sales(spark, tables_dir), cands, SHIPMENT_KEY)


def gold_sales_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date partition, the shipments the next sales load would append."""
    delta = new_rows(shipment_tuples(silver_rows(spark, tables_dir)),
                     prior_sales(spark, tables_dir), SHIPMENT_KEY)
    return delta.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("would_append"))


def gold_sales_multi_version_orders(spark: SparkSession, tables_dir: str,
                                    run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Orders holding more than one shipment row once the load has appended
    its delta to the prior sales."""
    prior = prior_sales(spark, tables_dir)
    delta = sales_delta(silver_rows(spark, tables_dir, run_ts), prior, SILVER_ROOT, run_ts)
    return profiles.multi_version_orders(prior.unionByName(delta.select(*GOLD_SALES_COLUMNS)))


def shipment_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct shipment with the landed files and rows behind it."""
    landed = landing(spark, tables_dir)
    tuples = landed.select(
        "order_id",
        parse_strict_date("order_date").alias("order_date"),
        parse_strict_date("ship_date").alias("shipment_date"),
        F.col("ship_mode").alias("shipment_mode"),
        "city",
        date_piece("order_date", "year").alias("year"),
        pad_key(date_piece("order_date", "month")).alias("month"),
        pad_key(date_piece("order_date", "day")).alias("day"),
        "source_file",
    )
    return profiles.shipment_sources(tuples)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, returns and orders per month, region and category, with the year before."""
    return trends.monthly_revenue(current_lines(landing(spark, tables_dir), RUN_TS))


def shipment_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders take to ship, per order month, ship mode and region."""
    return trends.shipment_lead_times(current_lines(landing(spark, tables_dir), RUN_TS))
