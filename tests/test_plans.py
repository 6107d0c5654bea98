"""Physical plans: one shuffle for the summary, no Python in the layer
plans, and partition filters reaching the scan."""

import os
import re

from strata.jobs import reports
from strata.jobs.common import AS_OF, RUN_TS, prior_sales
from strata.plans import customer_summary, sales_delta
from strata.plans.gold_sales import partition_filter
from strata.schemas import GOLD_SALES_SCHEMA, PARTITION_KEYS
from strata.sources import read_partitioned, write_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_summary_shuffles_once_after_silver(spark, small_dir):
    silver = reports.silver_rows(spark, small_dir)
    silver_shuffles = plan(silver).count("Exchange hashpartitioning")
    summary = customer_summary(silver, AS_OF, RUN_TS, "root")
    assert plan(summary).count("Exchange hashpartitioning") == silver_shuffles + 1


def test_layer_plans_have_no_python(spark, small_dir):
    silver = reports.silver_rows(spark, small_dir)
    delta = sales_delta(silver, prior_sales(spark, small_dir), "root", RUN_TS)
    for df in (silver, delta, customer_summary(silver, AS_OF, RUN_TS, "root")):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(reports.landing_file_profile(spark, small_dir))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "product_name" not in read_schema and "order_id" in read_schema


def test_partition_filter_prunes_the_listing(spark, small_dir, tmp_root):
    path = os.path.join(tmp_root, "sales")
    write_table(prior_sales(spark, small_dir), path, "errorifexists", PARTITION_KEYS)
    df = read_partitioned(spark, path, GOLD_SALES_SCHEMA).where(
        partition_filter([("2023", "03", "05"), (None, None, None)]))
    p = plan(df)
    assert "PartitionFilters: [" in p and "PartitionFilters: []" not in p
    assert {(r.year, r.month, r.day) for r in df.collect()} <= {("2023", "03", "05"),
                                                                 (None, None, None)}


def test_partial_batch_reads_only_touched_target_partitions(spark, small_dir, tmp_root):
    from pyspark.sql import functions as F

    from strata.jobs.common import landing
    from strata.plans import bronze_frame, silver_frame
    from strata.plans.gold_sales import read_target

    path = os.path.join(tmp_root, "sales")
    write_table(prior_sales(spark, small_dir), path, "errorifexists", PARTITION_KEYS)
    day = (landing(spark, small_dir).where(F.col("order_date").rlike(r"^[0-9]{2}/[0-9]{2}/2023$"))
           .agg(F.min("order_date")).collect()[0][0])
    batch = landing(spark, small_dir).where(F.col("order_date") == day)
    silver = silver_frame(bronze_frame(batch, RUN_TS), RUN_TS)
    target = read_target(spark, silver, path, prune_partitions=True)
    p = plan(sales_delta(silver, target, "root", RUN_TS))
    assert re.search(r"PartitionFilters: \[[^\]]+\]", p)
    d, m, y = day.split("/")
    keys = {(r.year, r.month, r.day) for r in target.select(*PARTITION_KEYS).collect()}
    assert keys <= {(y, m, d)}
