"""Estimated distinct counts in groups of different sizes."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import trailing_counts


def test_small_groups_are_counted_almost_exactly(spark):
    sizes = {g: 20 * (g + 1) for g in range(50)} | {50: 30_000}
    rows = spark.createDataFrame(list(sizes.items()), "g int, n int").select(
        "g", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    rows = rows.select("g", F.concat_ws("-", "g", "i").alias("order_id"), F.lit(dt.date(2024, 1, 1)).alias("day"))
    found = trailing_counts(rows.union(rows), ["g"], "day", dt.date(2025, 1, 1), (5,),
                            distinct_on="order_id", approximate=True).collect()
    assert len(found) == 51 and all(r.count_5d == 0 for r in found)
    assert all(r.count_total == sizes[r.g] for r in found if sizes[r.g] <= 200)
    assert all(abs(r.count_total - sizes[r.g]) <= 0.05 * sizes[r.g] for r in found)
