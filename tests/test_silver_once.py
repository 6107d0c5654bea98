"""Silver that is built once and then used by several loads."""

import datetime as dt

from strata.plans.bronze import bronze_frame
from strata.plans.runs import silver_since
from strata.plans.silver import silver_shape
from strata.schemas import LANDING_SCHEMA

RUN = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def landed(spark, *rows):
    """Landed lines made up for the test, null but for order, date, file and landing time."""
    names = ["order_id", "order_date", "source_file", "landed_at"]
    return spark.createDataFrame(
        [tuple(dict(zip(names, row)).get(c) for c in LANDING_SCHEMA.names) for row in rows], LANDING_SCHEMA)


def test_rows_are_known_from_their_first_copy(spark):
    early, late = (RUN - dt.timedelta(days=n) for n in (9, 2))
    rows = landed(spark, ("A", "05/2/2024", "b.csv", early), ("A", "05/2/2024", "a.csv", late),
                  ("B", None, "a.csv", late))
    found = silver_since(rows, RUN).selectExpr(
        "order_id", "month", "file_path", f"landed_at = timestamp '{early.isoformat()}' as first").collect()
    assert sorted(map(tuple, found)) == [("A", "02", "b.csv", True), ("B", None, "a.csv", False)]


def test_distinct_rows_are_not_shuffled(spark):
    rows = landed(spark, ("A", "05/02/2024", "b.csv", RUN))
    plan = silver_shape(bronze_frame(rows, RUN), RUN)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
