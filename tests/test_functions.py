"""Column functions on small made-up rows, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    date_piece,
    days_since,
    name_part,
    pad_key,
    parse_amount,
    parse_strict_date,
    row_digest,
    snake_case_name,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_strict_dates(spark, ansi):
    values = ["31/03/2020", "29/02/2020", "29/02/2023", "31/02/2020", "31/04/2023",
              "5/3/2023", " 05/03/2023", "2023-03-05", "", None]
    got = one_col(spark, values, parse_strict_date)
    assert got == [dt.date(2020, 3, 31), dt.date(2020, 2, 29)] + [None] * 8


def test_amounts(spark, ansi):
    values = ["10.5", " 163.19 ", "-83.06", "+4", ".5", "4", "n/a", "", "1,521.24",
              "USD 16.36", "1e5", "NaN", "Infinity", None]
    got = one_col(spark, values, parse_amount)
    assert got == [10.5, 163.19, -83.06, 4.0, 0.5, 4.0] + [None] * 8


def test_date_pieces_are_text_and_unvalidated(spark, ansi):
    values = ["5/3/2023", "31/02/2023", "2023-03-05", " 05/03/2023", "05//2023", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(*[date_piece("t", k).alias(k) for k in ("year", "month", "day")]).collect()
    assert [tuple(r) for r in rows] == [
        ("2023", "3", "5"), ("2023", "02", "31"), (None, None, "2023-03-05"),
        ("2023", "03", " 05"), ("2023", None, "05"), (None, None, None)]


def test_pad_key(spark, ansi):
    values = ["3", "03", " 5", "12", "2023-03-05", "x", "", None]
    assert one_col(spark, values, pad_key) == ["03", "03", "05", "12", None, None, None, None]


def test_name_parts(spark, ansi):
    values = ["Ana Ruiz", "Jo van Dam", "Kim", "Jo  Dam", " Ana", "Ana ", None]
    first = one_col(spark, values, lambda c: name_part(c, 0))
    last = one_col(spark, values, lambda c: name_part(c, 1))
    assert first == ["Ana", "Jo", "Kim", "Jo", "", "Ana", None]
    assert last == ["Ruiz", "van", None, "", "Ana", "", None]


def test_days_since(spark, ansi):
    df = spark.createDataFrame([(dt.date(2020, 3, 26),), (dt.date(2020, 4, 5),), (None,)], "d date")
    got = [r[0] for r in df.select(days_since("d", dt.date(2020, 3, 31))).collect()]
    assert got == [5, -5, None]


def test_snake_case_names():
    assert snake_case_name("Sub-Category") == "sub_category"
    assert snake_case_name("Order ID") == "order_id"
    assert snake_case_name("OrderID") == "orderid"
    assert snake_case_name(snake_case_name("Line-No")) == "line_no"


def test_row_digest_tells_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("-", None), (None, None), ("1:a", "b")]
    df = spark.createDataFrame(rows + rows, "x string, y string")
    assert df.select(row_digest(["x", "y"])).distinct().count() == len(rows)
