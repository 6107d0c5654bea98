"""Incremental jobs against brute-force full rebuilds on the small tables."""

import os
from collections import Counter

from pyspark.sql import functions as F

from strata.jobs import incremental, reports
from strata.jobs.common import RUN_TS, SPLIT_LANDED_AT, landing, prior_sales
from strata.operators import new_rows
from strata.plans import bronze_frame, customer_summary, shipment_tuples, silver_frame
from strata.plans.compaction import compact_table, current_folder
from strata.plans.runs import load_schedule
from strata.schemas import GOLD_SALES_SCHEMA, PARTITION_KEYS, SHIPMENT_KEY
from strata.sources import read_partitioned
from strata.sources.files import data_files
from tests.helpers import spark_rows

NO_LINEAGE = ["file_path", "execution_datetime"]


def cols_but(df, skip):
    return [c for c in df.columns if c not in skip]


def test_partial_batch_equals_whole_target_comparison(spark, small_dir):
    got = incremental.gold_sales_partial_batch(spark, small_dir)
    batch = landing(spark, small_dir).where(F.col("landed_at") >= F.lit(SPLIT_LANDED_AT))
    silver = silver_frame(bronze_frame(batch, RUN_TS), RUN_TS)
    want = new_rows(shipment_tuples(silver), prior_sales(spark, small_dir), SHIPMENT_KEY)
    assert spark_rows(got, SHIPMENT_KEY) == spark_rows(want, SHIPMENT_KEY)


def test_partition_refresh_equals_full_rebuild(spark, small_dir):
    got = incremental.silver_partition_refresh(spark, small_dir)
    full = reports.silver_rows(spark, small_dir)
    touched = got.select(*PARTITION_KEYS).distinct()
    want = full.join(touched, [full[k].eqNullSafe(touched[k]) for k in PARTITION_KEYS],
                     "left_semi")
    assert spark_rows(got) == spark_rows(want)
    assert got.count() > 0


def test_backfill_equals_full_rebuild_of_the_month(spark, small_dir):
    got = incremental.date_range_backfill(spark, small_dir)
    want = reports.silver_rows(spark, small_dir).where("year = '2023' and month = '03'")
    assert spark_rows(got) == spark_rows(want) and got.count() > 0


def test_new_files_only(spark, small_dir):
    got = incremental.bronze_incremental_files(spark, small_dir)
    landed = landing(spark, small_dir)
    old_files = landed.where(F.col("landed_at") < F.lit(SPLIT_LANDED_AT)).select("source_file")
    want = bronze_frame(landed.join(old_files.distinct(), "source_file", "left_anti")
                        .select(*landed.columns), RUN_TS)
    assert spark_rows(got) == spark_rows(want)


def brute_force_runs(spark, tables_dir):
    out = []
    for run in load_schedule(spark.read.parquet(os.path.join(tables_dir, "load_runs.parquet"))):
        visible = landing(spark, tables_dir).where(F.col("landed_at") < F.lit(run.landed_until))
        silver = silver_frame(bronze_frame(visible, run.run_ts), run.run_ts)
        out.append(customer_summary(silver, run.as_of, run.run_ts, "x")
                   .withColumn("run_id", F.lit(run.run_id).cast("bigint")))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def test_summaries_for_runs_match_brute_force(spark, small_dir):
    want = brute_force_runs(spark, small_dir)
    cols = cols_but(want, ["file_path"])
    as_of_runs = incremental.customer_summary_as_of_runs(spark, small_dir)
    assert spark_rows(as_of_runs, cols) == spark_rows(want, cols)
    kept_state = incremental.customer_summary_incremental(spark, small_dir)
    assert spark_rows(kept_state, cols) == spark_rows(want, cols)


def test_run_replay_adds_up(spark, small_dir):
    rows = sorted(incremental.load_run_replay(spark, small_dir).collect(), key=lambda r: r.run_id)
    prior = prior_sales(spark, small_dir).count()
    assert rows[-1].target_rows == prior + sum(r.appended for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert b.lines_seen >= a.lines_seen and b.target_rows == a.target_rows + b.appended


def test_rerun_unchanged(spark, small_dir):
    got = incremental.gold_sales_rerun_unchanged(spark, small_dir)
    prior = prior_sales(spark, small_dir)
    delta = new_rows(shipment_tuples(reports.silver_rows(spark, small_dir)), prior, SHIPMENT_KEY)
    assert got.count() == prior.count() + delta.count()
    assert got.where(F.col("execution_datetime") == F.lit(RUN_TS)).count() == delta.count()


def test_compaction_keeps_rows_and_reduces_files(spark, small_dir, tmp_root):
    path = os.path.join(tmp_root, "sales")
    prior = prior_sales(spark, small_dir).where("year = '2023' AND month < '04'")
    (prior.repartition(4)
     .write.partitionBy(*PARTITION_KEYS).parquet(path))

    def files_per_partition(folder):
        return Counter(os.path.relpath(os.path.dirname(f), f"file://{folder}")
                       for f in data_files(spark, folder))

    before = files_per_partition(path)
    reader = read_partitioned(spark, current_folder(spark, path), GOLD_SALES_SCHEMA)
    assert max(before.values()) > 2
    # With a target of one byte, only the rule "fewer than before" sets the number.
    for size in (1, 10**9):
        compact_table(spark, path, GOLD_SALES_SCHEMA, file_bytes=size)
        now = files_per_partition(current_folder(spark, path))
        assert set(now) == set(before)
        assert all(n < before[p] or n == 1 for p, n in now.items())
        rows = read_partitioned(spark, current_folder(spark, path), GOLD_SALES_SCHEMA)
        assert spark_rows(rows) == spark_rows(prior) == spark_rows(reader)
