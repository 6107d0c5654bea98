"""Weekly demand forecast from order lines: a level per series times a common season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_WEEKS = 13


def weekly_forecast(lines: DataFrame, first_week: dt.date, weeks: int = 8, years: int = 3,
                    series: str = "sub_category") -> DataFrame:
    """Expected and actual order lines per series for the weeks from ``first_week``, a Monday, on.

    A series' level is its mean number of weekly lines in the 13 weeks before. The season of a
    week ahead is what all series together had in that week of the ``years`` before, against
    the 13 weeks that led up to it; without earlier years it is 1. Only lines ordered before
    ``first_week`` have a say. Every series seen by then gets all weeks, a null name being one
    series; lines without an order date don't count.
    """
    start = F.lit(first_week)
    ahead = F.floor(F.datediff("order_date", start) / 7).cast("int")
    weekly = (lines.where(F.col("order_date").isNotNull())
              .groupBy(series, ahead.alias("ahead")).agg(F.count(F.lit(1)).alias("n")))
    past = weekly.where("ahead < 0")
    level = past.groupBy(series).agg(
        (F.sum(F.when(F.col("ahead") >= -LEVEL_WEEKS, F.col("n")).otherwise(0)) / LEVEL_WEEKS).alias("level"))

    years_back = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("back")
    then = (past.groupBy("ahead").agg(F.sum("n").alias("n")).select("ahead", "n", years_back)
            .select("back", (F.col("ahead") + 52 * F.col("back")).alias("ahead"), "n"))
    before = (then.where(F.col("ahead").between(-LEVEL_WEEKS, -1)).groupBy("back")
              .agg((F.sum("n") / LEVEL_WEEKS).alias("usual")))
    season = (then.where(F.col("ahead").between(0, weeks - 1)).join(before, "back")
              .groupBy("ahead").agg((F.sum("n") / F.sum("usual")).alias("season")))

    rows = level.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).join(season, "ahead", "left")
    came = weekly.where(F.col("ahead").between(0, weeks - 1)).withColumnsRenamed({series: "of", "ahead": "at"})
    return rows.join(came, F.col(series).eqNullSafe(F.col("of")) & (F.col("ahead") == F.col("at")), "left").select(
        series, F.date_add(start, 7 * F.col("ahead")).alias("week_start"),
        (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
