"""Readers and writers: formats, save modes, the guarded target reader,
partitioned round trips and the flat fallback."""

import os

import pytest
from pyspark.sql import types as T

from strata.schemas import GOLD_SALES_SCHEMA
from strata.sources import (
    TargetUnreadableError,
    append_if_nonempty,
    read_by_format,
    read_csv_raw,
    read_or_empty,
    read_partitioned,
    write_table,
)
from strata.sources.files import data_files

KEYS = ["year", "month", "day"]
SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("v", T.StringType())]
                      + [T.StructField(k, T.StringType()) for k in KEYS])
ROWS = [(1, "a", "2023", "03", "05"), (2, None, "2023", "03", "05"), (3, "c", None, None, None),
        (4, "d", "2023", "12", " 05"), (4, "d", "2023", "12", " 05")]


def df(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_partitioned_round_trip_keeps_text_keys_and_nulls(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    write_table(df(spark), path, "errorifexists", KEYS)
    got = [tuple(r) for r in read_partitioned(spark, path, SCHEMA).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, ROWS))
    dirs = {os.path.relpath(r, path) for r, _, fs in os.walk(path)
            if any(f.endswith(".parquet") for f in fs)}
    assert dirs == {"year=2023/month=03/day=05", "year=2023/month=12/day= 05",
                    "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/"
                    "day=__HIVE_DEFAULT_PARTITION__"}
    for d in dirs:
        assert len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) <= 2


def test_save_modes(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    write_table(df(spark), path, "errorifexists", KEYS)
    with pytest.raises(ValueError):
        write_table(df(spark), path, "upsert", KEYS)
    with pytest.raises(TypeError):
        write_table(df(spark), path, 3, KEYS)
    with pytest.raises(Exception):
        write_table(df(spark), path, "errorifexists", KEYS)
    before = data_files(spark, path)
    write_table(df(spark), path, "ignore", KEYS)
    assert data_files(spark, path) == before
    write_table(df(spark), path, "append", KEYS)
    assert read_partitioned(spark, path, SCHEMA).count() == 2 * len(ROWS)
    write_table(df(spark, ROWS[:1]), path, "overwrite", KEYS)
    assert read_partitioned(spark, path, SCHEMA).count() == 1


def test_replace_partitions_keeps_others(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    write_table(df(spark), path, "errorifexists", KEYS)
    write_table(df(spark, [(9, "z", None, None, None)]), path, "overwrite", KEYS,
                replace_partitions=True)
    ids = sorted(r.id for r in read_partitioned(spark, path, SCHEMA).collect())
    assert ids == [1, 2, 4, 4, 9]


def test_flat_fallback_and_error(spark, tmp_root):
    flat = df(spark).drop("day")
    path = os.path.join(tmp_root, "flat")
    with pytest.warns(UserWarning):
        write_table(flat, path, "errorifexists", KEYS)
    assert spark.read.parquet(path).count() == len(ROWS)
    other = os.path.join(tmp_root, "strict")
    with pytest.raises(ValueError):
        write_table(flat, other, "errorifexists", KEYS, on_missing="error")
    assert not os.path.exists(other)


def test_read_or_empty(spark, tmp_root):
    missing = read_or_empty(spark, os.path.join(tmp_root, "none"), GOLD_SALES_SCHEMA)
    assert missing.count() == 0 and missing.schema == GOLD_SALES_SCHEMA
    empty_dir = os.path.join(tmp_root, "empty")
    os.makedirs(empty_dir)
    assert read_or_empty(spark, empty_dir, GOLD_SALES_SCHEMA).count() == 0
    path = os.path.join(tmp_root, "t")
    write_table(df(spark), path, "errorifexists", KEYS)
    assert read_or_empty(spark, path, SCHEMA).count() == len(ROWS)
    with pytest.raises(TargetUnreadableError):
        read_or_empty(spark, path, GOLD_SALES_SCHEMA)
    # Made-up junk standing in for a damaged data file.
    junk = os.path.join(tmp_root, "junk")
    os.makedirs(junk)
    with open(os.path.join(junk, "part-0.parquet"), "wb") as fh:
        fh.write(b"junk")
    with pytest.raises(TargetUnreadableError):
        read_or_empty(spark, junk, SCHEMA)


def test_append_if_nonempty(spark, tmp_root):
    path = os.path.join(tmp_root, "t")
    n, rows = append_if_nonempty(df(spark), path, os.path.join(tmp_root, "s1"), KEYS)
    assert n == len(ROWS) and rows.count() == len(ROWS)
    files = data_files(spark, path)
    n, _ = append_if_nonempty(df(spark, []), path, os.path.join(tmp_root, "s2"), KEYS)
    assert n == 0 and data_files(spark, path) == files


def test_read_by_format(spark, tmp_root):
    with pytest.raises(ValueError):
        read_by_format(spark, "json", tmp_root)
    with pytest.raises(TypeError):
        read_by_format(spark, "csv", 5)
    csv = os.path.join(tmp_root, "x.csv")
    # A made-up CSV with a doubled quote inside a quoted field.
    with open(csv, "w") as fh:
        fh.write('a,b\n1,"Pier 4"" North, Delft"\n2,\n')
    rows = read_by_format(spark, "csv", csv, {"header": True, "infer_schema": True}).collect()
    assert [tuple(r) for r in rows] == [(1, 'Pier 4" North, Delft'), (2, None)]
    raw = read_csv_raw(spark, csv).collect()
    assert [tuple(r) for r in raw] == [("a", "b"), ("1", 'Pier 4" North, Delft'), ("2", None)]
    path = os.path.join(tmp_root, "p")
    write_table(df(spark), path, "errorifexists")
    assert read_by_format(spark, "parquet", path).count() == len(ROWS)
