"""Merging landed versions of order lines into the stored table."""

import datetime as dt
import os

from strata.jobs.common import RUN_TS
from strata.plans.current_lines import latest_versions, merge_current_lines, read_current_lines
from strata.schemas import LANDING_SCHEMA
from strata.sources import versions


def landed(spark, rows):
    """Landed lines made up for a test: (row_id, order day in May 2024, hour of landing, city)."""
    cells = [tuple({"row_id": i, "order_id": "A", "order_date": day and f"{day:02}/05/2024", "city": city,
                    "source_file": f"f{hour}", "landed_at": dt.datetime(2024, 6, 1, hour)}.get(c)
                   for c in LANDING_SCHEMA.names) for i, day, hour, city in rows]
    return spark.createDataFrame(cells, LANDING_SCHEMA)


def test_lines_that_move_leave_their_day_and_rows_are_laid_out_once(spark, tmp_root, monkeypatch):
    path, write = os.path.join(tmp_root, "lines"), versions.write_table

    def in_place(df, *args, **kwargs):
        assert kwargs.get("in_place") or len(args) < 3
        assert "REBALANCE" not in df._jdf.queryExecution().executedPlan().toString()
        write(df, *args, **kwargs)

    monkeypatch.setattr(versions, "write_table", in_place)
    merges = [
        ([(1, 1, 1, "a"), (2, 1, 1, "b"), (3, 2, 1, "c"), (4, 3, 5, "d"), (5, 4, 1, "e"), (5, 4, 1, "e")],
         {(1, "01", "a"), (2, "01", "b"), (3, "02", "c"), (4, "03", "d"), (5, "04", "e")}),
        # 1 moves by way of day 4, 3 leaves its day empty, and an old version of 4 comes late.
        ([(1, 4, 2, "x"), (1, 5, 3, "y"), (3, None, 2, None), (4, 4, 4, "old"), (6, 4, 2, "f")],
         {(1, "05", "y"), (2, "01", "b"), (3, None, None), (4, "03", "d"), (5, "04", "e"), (6, "04", "f")}),
        ([(3, 2, 6, "back")],
         {(1, "05", "y"), (2, "01", "b"), (3, "02", "back"), (4, "03", "d"), (5, "04", "e"), (6, "04", "f")}),
    ]
    for n, (rows, want) in enumerate(merges):
        for again in (0, 1):
            merge_current_lines(landed(spark, rows), path, RUN_TS + dt.timedelta(days=2 * n + again),
                                os.path.join(tmp_root, f"staging{n}{again}"))
            got = read_current_lines(spark, path).collect()
            assert len(got) == len(want) and {(r.row_id, r.day, r.city) for r in got} == want
            changed = {r.row_id for r in got if r.execution_datetime.date() > RUN_TS.date() + dt.timedelta(days=2 * n)}
            assert not changed


def test_latest_versions_move_only_the_columns_asked_for(spark):
    names = latest_versions(landed(spark, [(1, 1, 1, "a"), (1, 1, 2, None), (2, 1, 1, "b")]), ["city"])
    assert sorted((r.row_id, r.city) for r in names.collect()) == [(1, None), (2, "b")]
    exchange = [x for x in names._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x]
    assert "product_name" not in exchange[0]
