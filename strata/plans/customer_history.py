"""Customers' names, segments and countries as periods of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.current_lines import CURRENT_SCHEMA, merge_current_lines, read_current_lines
from strata.sources import read_or_empty, write_table
from strata.sources.versions import clear, current_folder, new_folder, publish

STATE = ["customer_name", "segment", "country"]
HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["customer_id", *STATE]]
    + [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
_CUSTOMERS = T.StructType([T.StructField("customer_id", T.StringType())])


def customer_periods(lines: DataFrame) -> DataFrame:
    """Periods in which a customer's state didn't change, from current order lines.

    A day's state is that of its line with the greatest ``row_id``, and it holds until a later
    day brings another one, so periods have no gaps and the last has no end. Lines without a
    customer or an order date don't count. Lines are reduced to one row per customer and
    day first, so a customer's rows are at most as many as days.
    """
    days = (lines.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
            .groupBy("customer_id", F.col("order_date").alias("valid_from"))
            .agg(F.max_by(F.struct(*STATE), "row_id").alias("state")))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = days.withColumn("last", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("last")))
    return changes.select("customer_id", "state.*", "valid_from",
                          F.date_sub(F.lead("valid_from").over(in_time), 1).alias("valid_to"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history of all customers; empty before the first merge."""
    return read_or_empty(spark, current_folder(spark, path), HISTORY_SCHEMA, verify=False)


def merge_history(landing: DataFrame, path: str, lines_path: str, run_ts: dt.datetime, staging_path: str) -> None:
    """Merges landed rows into the current lines at ``lines_path`` and the history at ``path``.

    Only customers whose lines changed get new periods, also those who lost a line to a
    correction; the others' are copied. The result is the history of all rows landed so far.
    Readers see the history before or after the merge. A stopped merge is made good by
    the next one, which finds the customers noted at the start.
    """
    spark = landing.sparkSession
    noted = f"{path}_changed"
    before = read_or_empty(spark, lines_path, CURRENT_SCHEMA, verify=False)
    losing = before.join(landing.select("row_id").distinct(), "row_id", "left_semi")
    write_table(losing.select("customer_id").union(landing.select("customer_id")).distinct(), noted, "append")
    merge_current_lines(landing, lines_path, run_ts, staging_path)

    changed = spark.read.schema(_CUSTOMERS).parquet(noted).distinct()
    periods = customer_periods(read_current_lines(spark, lines_path).join(changed, "customer_id", "left_semi"))
    kept = read_history(spark, path).join(changed, "customer_id", "left_anti")
    folder = new_folder(path)
    write_table(kept.unionByName(periods), folder, "errorifexists")
    publish(spark, path, folder)
    clear(spark, noted, _CUSTOMERS)


def with_customer_at(lines: DataFrame, periods: DataFrame, day: str = "ship_date") -> DataFrame:
    """Each line with its customer's state, and the start of that period, as valid on ``day``.

    All are null where the customer or the day is null, or the customer has no period by then.
    The period is looked up once for every distinct customer and day, and lines are joined to that on
    both, so a customer with a large share of all lines is spread over days.
    """
    state = F.struct(*STATE, "valid_from").alias("state")
    asked = lines.select("customer_id", F.col(day).alias("at")).where("customer_id IS NOT NULL AND at IS NOT NULL").distinct()
    known = periods.select("customer_id", F.col("valid_from").alias("at"), state)
    events = asked.withColumn("asks", F.lit(True)).unionByName(
        known.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("asks")
             .select("customer_id", F.col("at").alias(day), "state"))
    return lines.drop(*STATE, "valid_from").join(found, ["customer_id", day], "left").select(
        *[c for c in lines.columns if c not in (*STATE, "valid_from")], "state.*")
