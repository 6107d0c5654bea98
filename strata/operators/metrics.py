"""Counts: per group, over trailing windows, and per layer."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import days_since


def window_conditions(date_col: str, as_of: dt.date, windows: Sequence[int],
                      exclude_future: bool = False) -> dict[int, Column]:
    """``age <= N`` for each window N, with age = days from the date to
    ``as_of``.

    Windows are cumulative and inclusive, so a 5-day window spans six dates.
    Later dates have a negative age and fall in every window unless
    ``exclude_future``; a null date falls in none.
    """
    age = days_since(date_col, as_of)
    out = {}
    for n in windows:
        cond = age <= F.lit(n)
        if exclude_future:
            cond = cond & (age >= F.lit(0))
        out[n] = cond
    return out


def trailing_counts(df: DataFrame, keys: Sequence[str], date_col: str, as_of: dt.date,
                    windows: Sequence[int] = (5, 15, 30),
                    names: Mapping[int | str, str] | None = None,
                    distinct_on: str | None = None, exclude_future: bool = False,
                    approximate: bool = False, rsd: float = 0.015) -> DataFrame:
    """Counts per group for each trailing window and in total, in one pass.

    One aggregation with all windows as conditional counts, so the plan has a
    single shuffle and a map-side partial step (a hot group is merged before
    it is shuffled). A group with no row in a window gets 0, never null.

    ``names`` maps each window (and ``'total'``) to an output column name;
    by default ``count_Nd`` and ``count_total``. With ``distinct_on`` the
    counts are distinct values of that column (nulls not counted); with
    ``approximate`` too, they are HyperLogLog estimates with relative standard
    deviation ``rsd``: a group's state grows with its values up to a fixed size.
    """
    names = dict(names or {})
    conds = window_conditions(date_col, as_of, windows, exclude_future)

    out_names = [names.get(n, f"count_{n}d") for n in windows]
    total_name = names.get("total", "count_total")

    if distinct_on is not None and not approximate:
        # Exact distinct counts in two grouped steps: first one row per
        # (group, value) flagging the windows any of its rows falls in, then
        # conditional counts of those flags. No expand of the input per
        # window, and both steps merge map-side.
        flags = [F.bool_or(conds[n]).alias(f"__w{n}") for n in windows]
        per_value = df.groupBy(*keys, distinct_on).agg(*flags)
        present = F.col(distinct_on).isNotNull()
        aggs = [F.count_if(present & F.col(f"__w{n}")).alias(name)
                for n, name in zip(windows, out_names)]
        aggs.append(F.count_if(present).alias(total_name))
        return per_value.groupBy(*keys).agg(*aggs)

    def agg(cond: Column | None) -> Column:
        if distinct_on is None:
            return F.count_if(cond) if cond is not None else F.count(F.lit(1))
        value = F.col(distinct_on) if cond is None else F.when(cond, F.col(distinct_on))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, math.ceil(2 * math.log2(1.04 / rsd))))

    aggs = [agg(conds[n]).alias(name) for n, name in zip(windows, out_names)]
    aggs.append(agg(None).alias(total_name))
    return df.groupBy(*keys).agg(*aggs)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def layer_row_counts(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A ``(dataset, row_count)`` table from counts taken while writing."""
    schema = T.StructType([T.StructField("dataset", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
