"""Golden customer summary: order counts per customer over trailing windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.functions import name_part
from strata.operators import trailing_counts, with_dataset_root, with_run_timestamp
from strata.schemas import CUSTOMER_GROUP, CUSTOMER_SUMMARY_COLUMNS
from strata.sources.writers import write_counted

WINDOWS = (5, 15, 30)


def _summary_names(windows: Sequence[int]) -> dict:
    names = {n: f"quantity_of_orders_last_{n}_days" for n in windows}
    names["total"] = "total_quantity_of_orders"
    return names


def customer_summary(silver: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                     dataset_root: str, windows: Sequence[int] = WINDOWS,
                     distinct_on: str | None = None,
                     exclude_future: bool = False) -> DataFrame:
    """Counts each customer's silver rows in the last N days and in total.

    Groups are distinct (customer_id, customer_name, segment, country), nulls
    forming groups. Age is ``as_of`` minus ``order_date`` in days; a row counts
    in the N-day window when age <= N (later dates too, unless
    ``exclude_future``), and a null date only in the total. With
    ``distinct_on='order_id'`` the counts are distinct orders instead of
    lines. The name is split at single spaces into first and second piece
    after grouping, so the full name still separates groups.

    One aggregation: a single shuffle with a map-side partial step.
    """
    counts = trailing_counts(silver, CUSTOMER_GROUP, "order_date", as_of, windows,
                             names=_summary_names(windows), distinct_on=distinct_on,
                             exclude_future=exclude_future)
    shaped = counts.withColumns({
        "customer_first_name": name_part("customer_name", 0),
        "customer_last_name": name_part("customer_name", 1),
    }).withColumnRenamed("segment", "customer_segment")
    shaped = with_run_timestamp(with_dataset_root(shaped, dataset_root), run_ts)
    if tuple(windows) == WINDOWS:
        return shaped.select(*CUSTOMER_SUMMARY_COLUMNS)
    names = _summary_names(windows)
    return shaped.select("customer_id", "customer_first_name", "customer_last_name",
                         "customer_segment", "country", *names.values(),
                         "file_path", "execution_datetime")


def load_customer(silver: DataFrame, path: str, as_of: dt.date, run_ts: dt.datetime,
                  dataset_root: str, **kwargs) -> int:
    """Overwrites the unpartitioned customer table; returns rows written."""
    frame = customer_summary(silver, as_of, run_ts, dataset_root, **kwargs)
    return write_counted(frame, path, "overwrite")
