"""Customer periods against a day-by-day rebuild, and the forecast against a plain one."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from strata.jobs import customers
from strata.jobs.common import RUN_TS, landing
from strata.operators.misspellings import merge_misspelt
from strata.plans.current_lines import current_lines
from strata.plans.forecast import weekly_forecast
from tests.helpers import spark_rows

DAY = dt.timedelta(days=1)


def periods_by_day(lines):
    """Each customer's periods, by walking through the days."""
    last = {}
    for line in sorted((r for r in lines if r.customer_id and r.order_date), key=lambda r: r.row_id):
        last[line.customer_id, line.order_date] = (line.customer_name, line.segment, line.country)
    found = defaultdict(list)
    for (customer, day), state in sorted(last.items()):
        if not found[customer] or found[customer][-1][0] != state:
            found[customer].append((state, day))
    return found


def test_history_and_state_at_shipping(spark, small_dir):
    lines = current_lines(landing(spark, small_dir), RUN_TS).collect()
    periods = periods_by_day(lines)
    want = Counter()
    for customer, own in periods.items():
        for (state, start), after in zip(own, [*own[1:], None]):
            want[customer, *state, start, after and after[1] - DAY] += 1
    assert spark_rows(customers.customer_history(spark, small_dir)) == want

    want = Counter()
    for r in lines:
        held = [(*state, start) for state, start in periods.get(r.customer_id, []) if r.ship_date and start <= r.ship_date]
        want[r.row_id, r.order_id, r.customer_id, r.ship_date, *(held[-1] if held else [None] * 4)] += 1
    assert spark_rows(customers.customer_at_shipping(spark, small_dir)) == want


def test_forecast_beats_repeating_the_mean(spark, data_root):
    first = dt.date(2024, 11, 4)
    lines = current_lines(landing(spark, os.path.join(data_root, "sf0.01")), RUN_TS)
    lines = lines.select("sub_category", "order_date").persist()
    rows = weekly_forecast(lines, first).collect()
    mean = {r[0]: r[1] / 13 for r in lines.where(F.col("order_date").between(first - 91 * DAY, first - DAY))
            .groupBy("sub_category").count().collect()}
    came = Counter((r.sub_category, r.order_date - r.order_date.weekday() * DAY)
                   for r in lines.where(F.col("order_date") >= F.lit(first)).collect())
    assert len(rows) == 8 * lines.where(F.col("order_date") < F.lit(first)).select("sub_category").distinct().count()
    assert all(r.actual == came[r.sub_category, r.week_start] and r.forecast >= 0 for r in rows)
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error < sum(abs(mean.get(r.sub_category, 0) - r.actual) for r in rows)
    past = weekly_forecast(lines.where(F.col("order_date") < F.lit(first)), first)
    assert spark_rows(past, ["sub_category", "week_start", "forecast"]) == Counter(
        (r.sub_category, r.week_start, round(r.forecast, 6)) for r in rows)
    lines.unpersist()


def one_edit(a, b):
    """Whether two names are equal or differ by one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(a) == len(b) and a[same + 1:] == b[same + 1:]) or (
        len(a) + 1 == len(b) and a[same:] == b[same + 1:])


def test_misspelt_names_against_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(150)] + [
        None, "", "anna berg", "ana berg", "ana burg", "anna berg", "bo"]
    records = [(f"r{i:03}", name, 1) for i, name in enumerate(names)]
    merged = {r: r for r, _, _ in records}
    for _ in records:
        for a, x, _ in records:
            for b, y, _ in records:
                if merged[b] < merged[a] and min(len(x or ""), len(y or "")) >= 8 and one_edit(x, y):
                    merged[a] = merged[b]
    df = spark.createDataFrame(records, "record_id string, customer_name string, name int")
    assert spark_rows(merge_misspelt(df)) == Counter((r, name, merged[r]) for r, name, _ in records)
    assert merge_misspelt(df.limit(0)).collect() == []
