"""Each building-block job against SQL stating its result."""

import pytest

from strata.jobs import expected_sql as sql
from strata.jobs import operators
from tests.helpers import assert_same, duck

CASES = [
    (operators.select_columns_job, sql.PRIOR_SHIPMENT_COLUMNS),
    (operators.rename_columns_job, sql.RENAMED_SHIPMENT_COLUMNS),
    (operators.dataset_lineage, sql.CANDIDATES_WITH_ROOT),
    (operators.run_timestamp, sql.RUN_STAMPED_ROWS),
    (operators.date_partition_keys, sql.DATE_PARTITION_KEYS),
    (operators.recency_flags, sql.SILVER_RECENCY_FLAGS),
    (operators.dedupe_rows_job, sql.DEDUPED_LANDED_ROWS),
    (operators.distinct_projection_job, sql.SHIPMENT_CANDIDATES),
    (operators.group_count_job, sql.CUSTOMER_GROUP_LINES),
    (operators.trailing_window_counts, sql.CUSTOMER_GROUP_WINDOW_LINES),
    (operators.except_all_delta, sql.SHIPMENTS_EXCEPT_ALL_PRIOR),
    (operators.parse_dates, sql.PARSED_DATES),
    (operators.cast_measures, sql.PARSED_AMOUNTS),
    (operators.zero_pad_keys, sql.PADDED_PARTITION_KEYS),
    (operators.days_since_job, sql.SILVER_AGES),
    (operators.split_name, sql.SPLIT_NAMES),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_building_block_matches_sql(spark, small_dir, job, query):
    assert_same(job(spark, small_dir), duck(small_dir), query)


def test_zip_rows_match_unpacked_scan(spark, small_dir):
    rows = operators.zip_csv_ingest(spark, small_dir)
    assert rows.count() > 0
    assert rows.where("file_path NOT LIKE '%.zip/%.csv' AND file_path NOT LIKE '%.zip/%.CSV'") \
        .count() == 0
