"""Incremental jobs: loads that touch only what changed, replays of the run
schedule and maintenance of the sales table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import pad_key, row_digest
from strata.jobs.common import (
    RUN_TS,
    SPLIT_LANDED_AT,
    fresh_layout,
    landing,
    seed_sales_target,
    table,
)
from strata.jobs.reports import SILVER_ROOT
from strata.operators import coerce_types, new_rows, with_run_timestamp
from strata.plans import bronze_frame, load_bronze, load_gold_sales, load_silver, silver_frame
from strata.plans.current_lines import merge_current_lines, read_current_lines
from strata.plans.gold_customer import customer_summary
from strata.plans.gold_sales import in_partitions_of
from strata.plans.incremental import (
    null_safe_semi,
    refresh_silver_partitions,
    rows_of_new_files,
    silver_keys,
)
from strata.plans.layout import Layout
from strata.plans.runs import (
    Run,
    counts_by_date,
    load_schedule,
    silver_since,
    summaries_as_of_runs,
    summary_from_counts,
)
from strata.schemas import (
    BRONZE_SCHEMA,
    CUSTOMER_GROUP,
    CUSTOMER_SCHEMA,
    EXPORT_COLUMNS,
    GOLD_SALES_SCHEMA,
    PARTITION_KEYS,
    SILVER_SCHEMA,
)
from strata.sources import read_or_empty, read_partitioned, write_table
from strata.sources.files import data_files
from strata.sources.writers import write_counted
from strata.streaming import CustomerSummaryWriter
from strata.workspace import staged

# Clock of the earlier run that built the layers an incremental job starts from.
EARLIER_RUN_TS = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)


def _landed_before(spark, tables_dir, cutoff):
    return landing(spark, tables_dir).where(F.col("landed_at") < F.lit(cutoff))


def _landed_from(spark, tables_dir, cutoff):
    return landing(spark, tables_dir).where(F.col("landed_at") >= F.lit(cutoff))


def gold_sales_partial_batch(spark: SparkSession, tables_dir: str,
                             run_ts: dt.datetime = RUN_TS,
                             batch_from: dt.datetime = SPLIT_LANDED_AT) -> DataFrame:
    """Sales delta of the files landed from ``batch_from`` on, compared only
    with the target partitions the batch touches (the keys are among the
    compared columns, so this equals comparing with the whole target);
    appended and returned."""
    layout = fresh_layout(spark, "gold_sales_partial_batch")
    seed_sales_target(spark, tables_dir, layout)
    batch = _landed_from(spark, tables_dir, batch_from)
    silver = silver_frame(bronze_frame(batch, run_ts), run_ts)
    _, appended = load_gold_sales(spark, silver, layout.sales, layout.silver_lineage, run_ts,
                                  layout.staging("sales_delta"), prune_partitions=True)
    return appended


def bronze_incremental_files(spark: SparkSession, tables_dir: str,
                             run_ts: dt.datetime = RUN_TS,
                             loaded_before: dt.datetime = SPLIT_LANDED_AT) -> DataFrame:
    """Bronze holds the files landed before ``loaded_before``; a new run over
    all landed rows appends only the rows of files bronze has not loaded.
    Returns the appended rows, read from the files the append added."""
    layout = fresh_layout(spark, "bronze_incremental_files")
    load_bronze(_landed_before(spark, tables_dir, loaded_before), layout.bronze, EARLIER_RUN_TS)
    existing = read_partitioned(spark, layout.bronze, BRONZE_SCHEMA)
    fresh = rows_of_new_files(landing(spark, tables_dir), existing)
    before = data_files(spark, layout.bronze)
    load_bronze(fresh, layout.bronze, run_ts, mode="append")
    added = sorted(data_files(spark, layout.bronze) - before)
    if not added:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).option("basePath", layout.bronze).parquet(*added)


def silver_partition_refresh(spark: SparkSession, tables_dir: str,
                             run_ts: dt.datetime = RUN_TS,
                             loaded_before: dt.datetime = SPLIT_LANDED_AT) -> DataFrame:
    """Silver built from the lines landed before ``loaded_before`` is
    refreshed for the lines landed since: only the date partitions they touch
    are rebuilt, from all landed rows. Returns the touched partitions' rows
    after the refresh."""
    layout = fresh_layout(spark, "silver_partition_refresh")
    old = _landed_before(spark, tables_dir, loaded_before)
    load_silver(bronze_frame(old, EARLIER_RUN_TS), layout.silver, EARLIER_RUN_TS)
    touched = silver_keys(_landed_from(spark, tables_dir, loaded_before)) \
        .select(*PARTITION_KEYS).distinct()
    touched_path = layout.staging("touched_partitions")
    write_table(touched, touched_path, "errorifexists")
    touched = spark.read.parquet(touched_path)
    refresh_silver_partitions(landing(spark, tables_dir), touched, layout.silver, run_ts)
    return null_safe_semi(read_partitioned(spark, layout.silver, SILVER_SCHEMA), touched)


def date_range_backfill(spark: SparkSession, tables_dir: str, year: str = "2023",
                        month: str = "03", run_ts: dt.datetime = RUN_TS,
                        loaded_before: dt.datetime = SPLIT_LANDED_AT) -> DataFrame:
    """Bronze and silver (built earlier from the lines landed before
    ``loaded_before``) are rebuilt for one month of order dates from all
    landed rows, replacing only that month's partitions in both layers.
    Returns the month's silver rows after the backfill."""
    layout = fresh_layout(spark, "date_range_backfill")
    load_bronze(_landed_before(spark, tables_dir, loaded_before), layout.bronze, EARLIER_RUN_TS)
    load_silver(read_partitioned(spark, layout.bronze, BRONZE_SCHEMA), layout.silver,
                EARLIER_RUN_TS)
    landed = landing(spark, tables_dir)
    in_range = (F.col("year") == year) & (F.col("month") == month)
    rows = silver_keys(landed).where(in_range).select(*landed.columns)
    write_table(bronze_frame(rows, run_ts), layout.bronze, "overwrite", PARTITION_KEYS,
                replace_partitions=True)
    # Bronze keys are unpadded; the month's bronze partitions are those whose
    # key pads to the silver month. The filter is on partition columns only,
    # so it prunes the listing.
    bronze = read_partitioned(spark, layout.bronze, BRONZE_SCHEMA).where(
        (F.col("year") == year) & (pad_key(F.col("month")) == month))
    write_table(silver_frame(bronze, run_ts), layout.silver, "overwrite", PARTITION_KEYS,
                replace_partitions=True)
    return read_partitioned(spark, layout.silver, SILVER_SCHEMA).where(in_range)


def customer_summary_as_of_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer summary as every scheduled run would have built it from
    the lines landed before its cut-off, with its as-of day and clock."""
    schedule = load_schedule(table(spark, tables_dir, "load_runs"))
    return summaries_as_of_runs(landing(spark, tables_dir), schedule, SILVER_ROOT)


def customer_summary_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer summary maintained run by run from kept state.

    Each run reads only the lines landed since the previous run's cut-off.
    Two tables are kept between runs: the distinct rows seen so far (each as a
    digest beside its customer and date, partitioned by date), against which new
    rows are compared only in the partitions they touch, and line counts per (customer group, order
    date), from which any as-of day's windows can be counted. Each run writes
    new versions of both and publishes its summary.
    """
    layout = fresh_layout(spark, "customer_summary_incremental")
    schedule = load_schedule(table(spark, tables_dir, "load_runs"))
    landed = landing(spark, tables_dir)
    seen_path = f"{layout.root}/state/seen_rows"
    compare = _SEEN_SCHEMA.names
    counts = None
    summaries = []
    previous = None
    for run in schedule:
        window = F.col("landed_at") < F.lit(run.landed_until)
        if previous is not None:
            window = window & (F.col("landed_at") >= F.lit(previous))
        previous = run.landed_until
        batch = silver_keys(landed.where(window)).withColumn(
            "line", row_digest(EXPORT_COLUMNS)).select(*compare).distinct()
        seen = in_partitions_of(read_or_empty(spark, seen_path, _SEEN_SCHEMA, verify=False), batch)
        fresh = new_rows(batch, seen, compare)
        fresh_path = f"{layout.root}/state/fresh_{run.run_id}"
        write_table(fresh, fresh_path, "errorifexists")
        fresh = spark.read.schema(_SEEN_SCHEMA).parquet(fresh_path)
        write_table(fresh, seen_path, "append", PARTITION_KEYS)
        new_counts = counts_by_date(coerce_types(fresh, dates=["order_date"]))
        merged = new_counts if counts is None else counts.unionByName(new_counts)
        merged = merged.groupBy(*merged.columns[:-1]).agg(F.sum("n").alias("n"))
        counts_path = f"{layout.root}/state/counts_{run.run_id}"
        write_table(merged, counts_path, "errorifexists")
        counts = spark.read.schema(merged.schema).parquet(counts_path)
        summaries.append(summary_from_counts(counts, run.as_of, run.run_ts, SILVER_ROOT)
                         .select(F.lit(run.run_id).cast("bigint").alias("run_id"), "*"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


_SEEN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*CUSTOMER_GROUP, "order_date"]]
    + [T.StructField("line", T.BinaryType())]
    + [T.StructField(k, T.StringType()) for k in PARTITION_KEYS])


_REPLAY_RESULT = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("lines_seen", T.LongType(), False),
    T.StructField("silver_rows", T.LongType(), False),
    T.StructField("appended", T.LongType(), False),
    T.StructField("target_rows", T.LongType(), False),
    T.StructField("customers", T.LongType(), False),
])


def load_run_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the run schedule in order on one sales table that starts as
    the prior sales: each run sees the lines landed before its cut-off, takes
    silver of them, appends its delta stamped with its own clock and counts
    its customer summary. One row of counts per run.

    Silver is built once for all runs, each row beside the time its first copy landed.
    The sales table holds the shipments of earlier runs, so a run compares only rows
    that none of them saw."""
    layout = fresh_layout(spark, "load_run_replay")
    seed_sales_target(spark, tables_dir, layout)
    schedule = load_schedule(table(spark, tables_dir, "load_runs"))
    landed = landing(spark, tables_dir)
    if not schedule:
        return spark.createDataFrame([], _REPLAY_RESULT)
    silver_path = f"{layout.root}/runs/silver"
    last = max(run.landed_until for run in schedule)
    write_table(silver_since(landed.where(F.col("landed_at") < F.lit(last)), schedule[0].run_ts),
                silver_path, "errorifexists")
    stored = spark.read.parquet(silver_path)
    results = []
    seen_until = None
    for run in schedule:
        visible = F.col("landed_at") < F.lit(run.landed_until)
        silver = with_run_timestamp(stored.where(visible), run.run_ts)
        unseen = silver if seen_until is None else silver.where(F.col("landed_at") >= F.lit(seen_until))
        seen_until = max(seen_until or run.landed_until, run.landed_until)
        appended, _ = load_gold_sales(spark, unseen, layout.sales, layout.silver_lineage, run.run_ts,
                                      layout.staging(f"sales_delta_{run.run_id}"))
        target_rows = read_partitioned(spark, layout.sales, GOLD_SALES_SCHEMA).count()
        customers = customer_summary(silver, run.as_of, run.run_ts, layout.silver_lineage).count()
        results.append((run.run_id, landed.where(visible).count(), silver.count(), appended, target_rows,
                        customers))
    return spark.createDataFrame(results, _REPLAY_RESULT)


def gold_sales_rerun_unchanged(spark: SparkSession, tables_dir: str,
                               run_ts: dt.datetime = RUN_TS,
                               rerun_ts: dt.datetime = RUN_TS + dt.timedelta(days=1)) -> DataFrame:
    """Runs the sales load twice on the same silver; the second run appends
    nothing and writes no file. Returns the target rows after both."""
    layout = fresh_layout(spark, "gold_sales_rerun_unchanged")
    seed_sales_target(spark, tables_dir, layout)
    silver = staged(silver_frame(bronze_frame(landing(spark, tables_dir), run_ts), run_ts), "silver")
    load_gold_sales(spark, silver, layout.sales, layout.silver_lineage, run_ts,
                    layout.staging("sales_delta_1"))
    before = data_files(spark, layout.sales)
    again, _ = load_gold_sales(spark, silver, layout.sales, layout.silver_lineage, rerun_ts,
                               layout.staging("sales_delta_2"))
    if again != 0 or data_files(spark, layout.sales) != before:
        raise RuntimeError("an unchanged rerun changed the sales table")
    return read_partitioned(spark, layout.sales, GOLD_SALES_SCHEMA)


def update_customer_table(landed: DataFrame, schedule: list[Run], run_id: int,
                          layout: Layout) -> None:
    """One scheduled run of the customer table, from the rows landed since the run
    before and the state that earlier runs left under the lake. A run made again
    gives the same table and state."""
    at = next(i for i, run in enumerate(schedule) if run.run_id == run_id)
    run = schedule[at]
    rows = landed.where(F.col("landed_at") < F.lit(run.landed_until))
    if at:
        rows = rows.where(F.col("landed_at") >= F.lit(schedule[at - 1].landed_until))
    update = CustomerSummaryWriter(None, f"{layout.root}/state/customer", layout.customer,
                                   run.as_of, run.run_ts, layout.silver_lineage)
    update(rows, run_id)


def customer_summary_stored_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table after every run of the schedule, one call each."""
    layout = fresh_layout(spark, "customer_summary_stored_state")
    schedule = load_schedule(table(spark, tables_dir, "load_runs"))
    for run in schedule:
        update_customer_table(landing(spark, tables_dir), schedule, run.run_id, layout)
    return spark.read.schema(CUSTOMER_SCHEMA).parquet(layout.customer)


def silver_current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order line: the lines landed up to the split point, then
    the later ones merged in."""
    layout = fresh_layout(spark, "silver_current_lines")
    path = f"{layout.root}/silver/current_lines"
    landed = landing(spark, tables_dir)
    early = F.col("landed_at") < F.lit(SPLIT_LANDED_AT)
    first_run = SPLIT_LANDED_AT + dt.timedelta(hours=6)
    merge_current_lines(landed.where(early), path, first_run, layout.staging("first_lines"))
    merge_current_lines(landed.where(~early), path, RUN_TS, layout.staging("later_lines"))
    return read_current_lines(spark, path)
