"""Reports and layer plans against SQL stating the same results, on the small and odd tables."""

import os

import pytest

from strata.jobs import expected_sql as sql
from strata.jobs import customers, incremental, reports
from tests.helpers import assert_same, duck

CASES = [
    (reports.duplicate_row_report, sql.DUPLICATE_LANDED_ROWS),
    (reports.parse_failures, sql.PARSE_FAILURES),
    (reports.partition_key_anomalies, sql.PARTITION_KEY_ANOMALIES),
    (reports.partitions_touched_by_file, sql.PARTITIONS_TOUCHED_BY_FILE),
    (reports.late_arrival_by_partition, sql.LATE_ARRIVALS),
    (reports.landing_file_profile, sql.LANDING_FILE_PROFILE),
    (reports.customer_identity_conflicts, sql.CUSTOMER_IDENTITY_CONFLICTS),
    (reports.customer_trailing_counts_custom_windows, sql.CUSTOMER_TRAILING_LINES),
    (reports.target_duplicate_check, sql.TARGET_DUPLICATES),
    (reports.target_silver_reconciliation, sql.TARGET_SILVER_RECONCILIATION),
    (reports.bronze_silver_reconciliation, sql.BRONZE_SILVER_RECONCILIATION),
    (reports.gold_sales_deleted_orders, sql.DELETED_SHIPMENTS),
    (reports.gold_sales_dry_run, sql.SALES_DRY_RUN),
    (reports.shipment_source_files, sql.SHIPMENT_SOURCE_FILES),
    (reports.bronze_rows, sql.BRONZE_ROWS),
    (reports.silver_rows, sql.SILVER_ROWS),
    (reports.monthly_revenue, sql.MONTHLY_REVENUE),
    (customers.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (reports.shipment_lead_times, sql.SHIPMENT_LEAD_TIMES),
    (incremental.silver_current_lines, sql.CURRENT_LINES),
    (incremental.customer_summary_stored_state, sql.CUSTOMER_AFTER_LAST_RUN),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(d, "order_lines_raw.parquet")):
        d = os.path.join(data_root, "sf0.001")
    return d


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables, job, query):
    assert_same(job(spark, tables), duck(tables), query)


@pytest.mark.parametrize("kwargs,job", [
    ({}, None),
    ({"exclude_future": True}, reports.customer_summary_exclude_future),
    ({"distinct_orders": True}, reports.customer_summary_distinct_orders),
])
def test_customer_counts_match_sql(spark, tables, kwargs, job):
    from strata.plans import customer_summary
    from strata.jobs.common import AS_OF, RUN_TS

    if job is None:
        df = customer_summary(reports.silver_rows(spark, tables), AS_OF, RUN_TS, "root")
    else:
        df = job(spark, tables)
    cols = [c for c in df.columns if c not in ("file_path", "execution_datetime")]
    assert_same(df, duck(tables), sql.customer_window_counts(**kwargs), cols)


def test_null_profile_matches_column_counts(spark, tables):
    silver = reports.silver_rows(spark, tables)
    prof = {r["column_name"]: (r["nulls"], r["rows"])
            for r in reports.silver_null_profile(spark, tables).collect()}
    con = duck(tables)
    n = con.sql(f"SELECT count(*) FROM ({sql.SILVER_ROWS})").fetchall()[0][0]
    assert list(prof) == silver.columns
    for c in silver.columns:
        nulls = con.sql(
            f"SELECT count(*) FROM ({sql.SILVER_ROWS}) WHERE {c} IS NULL").fetchall()[0][0]
        assert prof[c] == (nulls, n)


def test_approx_distinct_orders_within_bounds(spark, tables):
    check_approx_distinct_orders(spark, tables)


def test_approx_distinct_orders_within_bounds_larger(spark, data_root):
    check_approx_distinct_orders(spark, os.path.join(data_root, "sf0.01"))


def check_approx_distinct_orders(spark, tables):
    approx = {r["customer_id"]: r for r in
              reports.customer_distinct_orders_approx(spark, tables).collect()}
    exact = duck(tables).sql(f"""
        SELECT customer_id,
          count(DISTINCT order_id) FILTER (WHERE date_diff('day', order_date, {sql.AS_OF}) <= 5),
          count(DISTINCT order_id) FILTER (WHERE date_diff('day', order_date, {sql.AS_OF}) <= 15),
          count(DISTINCT order_id) FILTER (WHERE date_diff('day', order_date, {sql.AS_OF}) <= 30),
          count(DISTINCT order_id)
        FROM ({sql.SILVER_ROWS}) GROUP BY customer_id""").fetchall()
    assert len(exact) == len(approx)
    errors = []
    for cid, *counts in exact:
        row = approx[cid]
        for want, name in zip(counts, ["orders_5d", "orders_15d", "orders_30d", "orders_total"]):
            got = row[name]
            if want == 0:
                assert got == 0
            else:
                errors.append(abs(got - want) / want)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


SQL_JOBS = [
    ("silver_null_profile", reports.silver_null_profile, sql.SILVER_NULL_PROFILE),
    ("distinct_orders", reports.customer_summary_distinct_orders,
     sql.customer_window_counts(distinct_orders=True, dataset_root=reports.SILVER_ROOT)),
    ("exclude_future", reports.customer_summary_exclude_future,
     sql.customer_window_counts(exclude_future=True, dataset_root=reports.SILVER_ROOT)),
]


@pytest.mark.parametrize("name,job,query", SQL_JOBS, ids=[c[0] for c in SQL_JOBS])
def test_job_matches_sql_with_lineage(spark, tables, name, job, query):
    assert_same(job(spark, tables), duck(tables), query)


def test_incremental_jobs_match_sql(spark, small_dir):
    from strata.jobs import customers, incremental

    con = duck(small_dir)
    assert_same(incremental.silver_partition_refresh(spark, small_dir), con,
                sql.SILVER_OF_TOUCHED_PARTITIONS)
    assert_same(incremental.bronze_incremental_files(spark, small_dir), con,
                sql.BRONZE_OF_NEW_FILES)
    assert_same(incremental.date_range_backfill(spark, small_dir), con, sql.SILVER_OF_MONTH)
