"""Properties of the operators on generated rows, checked against plain
Python."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.operators import dedupe_rows, except_all, new_rows, snake_case_columns, trailing_counts

values = st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"]))
rows = st.lists(st.tuples(values, st.one_of(st.none(), st.integers(0, 2))), max_size=12)
SCHEMA = "k string, v int"


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_except_all_is_counter_difference(spark, new, old):
    got = Counter(tuple(r) for r in except_all(spark.createDataFrame(new, SCHEMA),
                                               spark.createDataFrame(old, SCHEMA),
                                               ["k", "v"]).collect())
    assert got == Counter(new) - Counter(old)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_new_rows_is_set_difference_with_nulls_matching(spark, new, old):
    got = sorted(map(repr, (tuple(r) for r in new_rows(spark.createDataFrame(new, SCHEMA),
                                                       spark.createDataFrame(old, SCHEMA),
                                                       ["k", "v"]).collect())))
    assert got == sorted(map(repr, set(new) - set(old)))


@settings(max_examples=10, deadline=None)
@given(rows)
def test_dedupe_is_idempotent_and_keeps_smallest_lineage(spark, data):
    df = spark.createDataFrame([(k, v, f"f{i % 3}") for i, (k, v) in enumerate(data)],
                               "k string, v int, file_path string")
    once = dedupe_rows(df, ["k", "v"])
    twice = dedupe_rows(once, ["k", "v"])
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    want = {}
    for i, (k, v) in enumerate(data):
        f = f"f{i % 3}"
        want[(k, v)] = min(want.get((k, v), f), f)
    assert {(r.k, r.v): r.file_path for r in once.collect()} == want


def test_snake_case_is_idempotent_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Order ID` int, `Sub-Category` int, Sales int")
    once = snake_case_columns(df)
    assert once.columns == ["order_id", "sub_category", "sales"]
    assert snake_case_columns(once).columns == once.columns
    clash = spark.createDataFrame([(1, 2)], "`Order ID` int, `order-id` int")
    try:
        snake_case_columns(clash)
    except ValueError:
        pass
    else:
        raise AssertionError("a name collision was not rejected")


dates = st.one_of(st.none(), st.dates(dt.date(2019, 12, 1), dt.date(2020, 5, 1)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), dates), max_size=20))
def test_window_counts_never_fall_and_totals_add_up(spark, data):
    df = spark.createDataFrame(data, "g string, d date")
    out = trailing_counts(df, ["g"], "d", dt.date(2020, 3, 31), (5, 15, 30)).collect()
    assert sum(r.count_total for r in out) == len(data)
    for r in out:
        assert r.count_5d <= r.count_15d <= r.count_30d <= r.count_total
