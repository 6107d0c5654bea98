"""Customer summaries for a schedule of runs, each seeing only the rows that
landed before its cut-off."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import days_since, name_part
from strata.operators import coerce_types, dedupe_rows, snake_case_columns
from strata.plans.bronze import bronze_frame
from strata.plans.gold_customer import WINDOWS
from strata.plans.silver import data_columns, silver_shape
from strata.schemas import CUSTOMER_GROUP, CUSTOMER_SUMMARY_COLUMNS


@dataclass(frozen=True)
class Run:
    run_id: int
    run_ts: dt.datetime
    as_of: dt.date
    landed_until: dt.datetime


def load_schedule(runs: DataFrame) -> list[Run]:
    """The runs of a schedule table, in run_id order, read on the driver: each
    of them is a step that the driver starts."""
    return [Run(int(r["run_id"]), r["run_ts"], r["as_of"], r["landed_until"])
            for r in runs.orderBy("run_id").collect()]


def silver_since(landing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Silver rows of ``landing`` with ``landed_at``, the time from which each is known:
    that of its first copy, whose source file it names."""
    data = data_columns(landing)
    first = (landing.groupBy(*data).agg(F.min(F.struct("landed_at", "source_file")).alias("first"))
             .select(*data, "first.source_file", "first.landed_at"))
    bronze = bronze_frame(first.withColumnRenamed("landed_at", "known_from"), run_ts).drop("source_file")
    return silver_shape(bronze, run_ts).withColumnRenamed("known_from", "landed_at")


def _run_index(landed_at: Column, schedule: Sequence[Run]) -> Column:
    """1-based position of the first run whose cut-off is after ``landed_at``."""
    expr = None
    for i, run in enumerate(schedule, start=1):
        cond = landed_at < F.lit(run.landed_until)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def summaries_as_of_runs(landing: DataFrame, schedule: Sequence[Run], dataset_root: str,
                         windows: Sequence[int] = WINDOWS) -> DataFrame:
    """The customer summary of every run of ``schedule``, with ``run_id`` in
    front, each over the silver rows of the lines landed before that run's
    cut-off and counted with that run's ``as_of`` and ``run_ts``.

    One pass for all runs: each distinct landed row is tagged with the first
    run that sees it (its earliest copy decides), rows are reduced to counts
    per (customer group, order date, first run), and those counts are spread
    to the runs that see them before the windows are counted. Work grows with
    the landed rows plus groups x dates x runs, not with rows x runs.
    """
    data = data_columns(landing)
    deduped = dedupe_rows(landing, data, lineage="landed_at")
    first_run = _run_index(F.col("landed_at"), schedule)
    typed = coerce_types(snake_case_columns(deduped), dates=["order_date"])
    counts = (typed.withColumn("first_run", first_run).where(F.col("first_run").isNotNull())
              .groupBy(*CUSTOMER_GROUP, "order_date", "first_run")
              .agg(F.count(F.lit(1)).alias("n")))
    n_runs = len(schedule)
    run_ids = F.array(*[F.lit(r.run_id) for r in schedule])
    as_ofs = F.array(*[F.lit(r.as_of) for r in schedule])
    stamps = F.array(*[F.lit(r.run_ts).cast("timestamp") for r in schedule])
    spread = counts.withColumn("k", F.explode(F.sequence(F.col("first_run"), F.lit(n_runs))))
    spread = spread.withColumns({
        "run_id": F.element_at(run_ids, F.col("k")).cast("bigint"),
        "as_of": F.element_at(as_ofs, F.col("k")),
        "execution_datetime": F.element_at(stamps, F.col("k")),
    })
    age = F.datediff(F.col("as_of"), F.col("order_date"))
    aggs = [F.coalesce(F.sum(F.when(age <= F.lit(w), F.col("n"))), F.lit(0)).cast("bigint")
            .alias(f"quantity_of_orders_last_{w}_days") for w in windows]
    aggs.append(F.sum("n").cast("bigint").alias("total_quantity_of_orders"))
    grouped = spread.groupBy("run_id", "execution_datetime", *CUSTOMER_GROUP).agg(*aggs)
    return summary_shape(grouped, dataset_root, with_run=True)


def summary_shape(grouped: DataFrame, dataset_root: str, with_run: bool = False) -> DataFrame:
    """Customer summary columns from grouped counts: the name split at single
    spaces, the segment renamed and the dataset root as lineage."""
    shaped = grouped.withColumns({
        "customer_first_name": name_part("customer_name", 0),
        "customer_last_name": name_part("customer_name", 1),
        "customer_segment": F.col("segment"),
        "file_path": F.lit(dataset_root),
    })
    cols = (["run_id"] if with_run else []) + CUSTOMER_SUMMARY_COLUMNS
    return shaped.select(*cols)


def counts_by_date(silver: DataFrame) -> DataFrame:
    """Silver lines per (customer group, order date): the state a trailing
    summary can be recomputed from for any as-of day."""
    return silver.groupBy(*CUSTOMER_GROUP, "order_date").agg(F.count(F.lit(1)).alias("n"))


def summary_from_counts(counts: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                        dataset_root: str, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """The customer summary from per-date line counts."""
    age = days_since("order_date", as_of)
    aggs = [F.coalesce(F.sum(F.when(age <= F.lit(w), F.col("n"))), F.lit(0)).cast("bigint")
            .alias(f"quantity_of_orders_last_{w}_days") for w in windows]
    aggs.append(F.sum("n").cast("bigint").alias("total_quantity_of_orders"))
    grouped = counts.groupBy(*CUSTOMER_GROUP).agg(*aggs).withColumn(
        "execution_datetime", F.lit(run_ts).cast("timestamp"))
    return summary_shape(grouped, dataset_root)
