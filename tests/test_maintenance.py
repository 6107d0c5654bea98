"""Rewritten sales tables: loads that follow them, repair and erasure."""

import datetime as dt
import os
import threading

import pyarrow.parquet as pq
import pytest

from strata.jobs.common import AS_OF, RUN_TS, landing
from strata.plans import bronze_frame, silver_frame
from strata.schemas import PARTITION_KEYS, SHIPMENT_KEY
from strata.sources import versions, write_table


@pytest.fixture
def few(spark, small_dir):
    """Landed rows of two months, few enough for many loads."""
    return landing(spark, small_dir).where("order_date LIKE '%/0_/2023' AND order_date < '12'").persist()


def silver_of(rows):
    return silver_frame(bronze_frame(rows, RUN_TS), RUN_TS)


def test_replacement_survives_a_stop(spark, tmp_root, monkeypatch):
    path = os.path.join(tmp_root, "table")
    kind = "n int, year string, month string, day string"
    old = spark.createDataFrame([(i, "2024", "01", f"0{i}") for i in range(1, 4)], kind)
    write_table(old, path, "errorifexists", PARTITION_KEYS)
    real = versions.write_table

    def stop(df, to, *args, **kwargs):
        if to == path:
            versions.clear(df.sparkSession, f"{path}/year=2024/month=01/day=01", df.select("n").schema)
            raise RuntimeError("stopped")
        real(df, to, *args, **kwargs)

    new = spark.createDataFrame([(10, "2024", "01", "01")], kind)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "write_table", stop)
        versions.replace_partitions(new, path)
    versions.finish_replacement(spark, path, new.schema)
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [2, 3, 10]
