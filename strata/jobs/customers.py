"""Jobs on customers over time, and on demand to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import RUN_TS, SPLIT_LANDED_AT, fresh_layout, landing
from strata.jobs.layers import silver_plan
from strata.operators.trends import bought_together
from strata.plans.current_lines import current_lines
from strata.plans.customer_history import customer_periods, merge_history, read_history, with_customer_at
from strata.plans.customer_layout import read_laid_out, write_by_customer_and_day
from strata.plans.forecast import weekly_forecast


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's periods: a history of the lines landed up to the split point, into which
    the later ones are merged."""
    layout = fresh_layout(spark, "customer_history")
    path, lines = f"{layout.root}/golden/customer_history", f"{layout.root}/silver/current_lines"
    landed = landing(spark, tables_dir)
    early = F.col("landed_at") < F.lit(SPLIT_LANDED_AT)
    merge_history(landed.where(early), path, lines, SPLIT_LANDED_AT, layout.staging("first_lines"))
    merge_history(landed.where(~early), path, lines, RUN_TS, layout.staging("later_lines"))
    return read_history(spark, path)


def customer_at_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order line with its customer as known on the day it shipped."""
    lines = current_lines(landing(spark, tables_dir), RUN_TS)
    return with_customer_at(lines.select("row_id", "order_id", "customer_id", "ship_date"), customer_periods(lines))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str,
                           first_week: dt.date = dt.date(2024, 11, 4)) -> DataFrame:
    """Weekly order lines per sub-category, eight weeks ahead, beside what came."""
    return weekly_forecast(current_lines(landing(spark, tables_dir), RUN_TS), first_week)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order, over current order lines."""
    return bought_together(current_lines(landing(spark, tables_dir), RUN_TS))


def silver_customer_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver laid out by customer and order day, read back with the file of each row."""
    path = f"{fresh_layout(spark, 'silver_customer_layout').root}/silver/by_customer"
    write_by_customer_and_day(silver_plan(spark, tables_dir), path)
    return read_laid_out(spark, path)
