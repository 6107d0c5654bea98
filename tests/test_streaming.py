"""The streaming loads on a landing folder the test writes from the small
tables, against the batch loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.jobs import reports
from strata.jobs.common import AS_OF, RUN_TS, landing
from strata.plans import customer_summary, load_bronze
from strata.schemas import BRONZE_SCHEMA, LANDING_SCHEMA, SILVER_SCHEMA
from strata.sources import TargetUnreadableError, read_partitioned
from strata.streaming import (
    CustomerSummaryWriter,
    SilverDedupeWriter,
    landing_stream,
    start_bronze_stream,
    writers,
)
from strata.streaming.writers import SeenRows
from tests.helpers import spark_rows


def landing_folder(spark, tables_dir, root):
    path = os.path.join(root, "landing")
    rows = landing(spark, tables_dir).withColumn("m", F.date_format("landed_at", "yyyy"))
    rows.repartition("m").write.partitionBy("m").parquet(path)
    for d in os.listdir(path):
        if d.startswith("m="):
            t = dt.datetime(int(d[2:]), 1, 1, tzinfo=dt.timezone.utc).timestamp()
            for f in os.listdir(os.path.join(path, d)):
                os.utime(os.path.join(path, d, f), (t, t))
    return path


def run(stream, writer, checkpoint):
    (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def test_bronze_stream_equals_batch_bronze(spark, small_dir, tmp_root):
    src = landing_folder(spark, small_dir, tmp_root)
    out = os.path.join(tmp_root, "bronze")
    start_bronze_stream(landing_stream(spark, src, max_files_per_trigger=2), out,
                        os.path.join(tmp_root, "ck")).awaitTermination()
    got = spark.read.schema(BRONZE_SCHEMA).parquet(out)
    cols = [c for c in got.columns if c != "execution_datetime"]
    assert spark_rows(got, cols) == spark_rows(reports.bronze_rows(spark, small_dir), cols)


def test_silver_and_summary_streams_equal_batch(spark, small_dir, tmp_root):
    src = landing_folder(spark, small_dir, tmp_root)
    silver_path = os.path.join(tmp_root, "silver")
    customer_path = os.path.join(tmp_root, "customer")
    writer = CustomerSummaryWriter(silver_path, os.path.join(tmp_root, "state"), customer_path,
                                   AS_OF, RUN_TS, "root")
    run(landing_stream(spark, src, max_files_per_trigger=2), writer,
        os.path.join(tmp_root, "ck"))
    batch_silver = reports.silver_rows(spark, small_dir)
    got = read_partitioned(spark, silver_path, SILVER_SCHEMA)
    cols = [c for c in got.columns if c not in ("execution_datetime", "file_path")]
    assert spark_rows(got, cols) == spark_rows(batch_silver, cols)
    want = customer_summary(batch_silver, AS_OF, RUN_TS, "root")
    assert spark_rows(spark.read.parquet(customer_path)) == spark_rows(want)


def test_silver_stream_replay_adds_nothing(spark, small_dir, tmp_root):
    src = landing_folder(spark, small_dir, tmp_root)
    silver_path = os.path.join(tmp_root, "silver")
    writer = SilverDedupeWriter(silver_path, os.path.join(tmp_root, "staging"))
    batch = spark.read.schema(landing(spark, small_dir).schema).parquet(src).drop("m")
    writer(batch, 0)
    n = read_partitioned(spark, silver_path, SILVER_SCHEMA).count()
    writer(batch, 1)
    assert read_partitioned(spark, silver_path, SILVER_SCHEMA).count() == n


def test_summary_writer_replay_after_silver_append(spark, small_dir, tmp_root):
    """A batch replayed after its silver append (as after a crash before the
    summary was published) still counts its rows once."""
    src = landing_folder(spark, small_dir, tmp_root)
    silver_path = os.path.join(tmp_root, "silver")
    customer_path = os.path.join(tmp_root, "customer")
    writer = CustomerSummaryWriter(silver_path, os.path.join(tmp_root, "state"), customer_path,
                                   AS_OF, RUN_TS, "root")
    batch = spark.read.schema(landing(spark, small_dir).schema).parquet(src)
    writer(batch, 0)
    first = spark_rows(spark.read.parquet(customer_path))
    writer(batch, 0)
    assert spark_rows(spark.read.parquet(customer_path)) == first
    want = customer_summary(reports.silver_rows(spark, small_dir), AS_OF, RUN_TS, "root")
    assert first == spark_rows(want)


def landed(spark, rows):
    """Landed lines made up for a test: (order_id, sales, source_file)."""
    cells = [tuple({"row_id": 1, "order_id": o, "order_date": "01/02/2024", "sales": s,
                    "source_file": f, "landed_at": dt.datetime(2024, 2, 2)}.get(c)
                   for c in LANDING_SCHEMA.names) for o, s, f in rows]
    return spark.createDataFrame(cells, LANDING_SCHEMA)


def test_lines_with_different_unreadable_amounts_stay_apart(spark, tmp_root):
    path = os.path.join(tmp_root, "silver")
    writer = SilverDedupeWriter(path, os.path.join(tmp_root, "state"))
    batches = [landed(spark, [("A", "n/a", "f1"), ("A", "?", "f1")]),
               landed(spark, [("A", "1,234.50", "f2"), ("A", "n/a", "f2")])]
    for i, batch in enumerate(batches):
        writer(batch, i)
        writer(batch, i)
    got = read_partitioned(spark, path, SILVER_SCHEMA)
    assert sorted(r.file_path for r in got.collect()) == ["f1", "f1", "f2"]


def test_whole_rows_are_shuffled_once(spark, tmp_root, monkeypatch):
    plans, write = [], writers.write_table

    def noted(df, *args, in_place=False, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        assert in_place
        write(df, *args, in_place=in_place, **kwargs)

    monkeypatch.setattr(writers, "write_table", noted)
    writer = SilverDedupeWriter(os.path.join(tmp_root, "silver"), os.path.join(tmp_root, "state"))
    for i, files in enumerate((["f1", "f3"], ["f2", "f4"])):
        writer(landed(spark, [("A", "1", f) for f in files] + [(f, "1", f) for f in files]), i)
    assert [plan.count("Exchange rangepartitioning") for plan in plans] == [1, 0, 1, 0]
    assert not any("product_name#" in line for plan in plans for line in plan.splitlines()
                   if "Exchange hashpartitioning" in line)
    silver = read_partitioned(spark, writer.silver_path, SILVER_SCHEMA)
    assert sorted((r.order_id, r.file_path) for r in silver.collect()) == [
        ("A", "f1"), ("f1", "f1"), ("f2", "f2"), ("f3", "f3"), ("f4", "f4")]


def test_unreadable_state_is_no_empty_state(spark, tmp_root):
    folder = os.path.join(tmp_root, "state", "seen_rows", "batch_id=0")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "wb") as fh:
        fh.write(b"made-up damage")
    writer = SilverDedupeWriter(os.path.join(tmp_root, "silver"), os.path.join(tmp_root, "state"))
    with pytest.raises(TargetUnreadableError):
        writer(landed(spark, [("A", "1", "f1")]), 1)


def test_streamed_and_other_rows_never_hide_each_other(spark, tmp_root):
    rows = landed(spark, [("A", "1", "f1")])
    src, streamed, loaded = (os.path.join(tmp_root, n) for n in ("in", "streamed", "loaded"))
    rows.write.parquet(src)
    start_bronze_stream(landing_stream(spark, src), streamed,
                        os.path.join(tmp_root, "ck1")).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        load_bronze(rows, streamed, RUN_TS, "append")
    load_bronze(rows, loaded, RUN_TS)
    with pytest.raises(ValueError, match="rows of other loads"):
        start_bronze_stream(landing_stream(spark, src), loaded, os.path.join(tmp_root, "ck2"))


def test_summary_state_keeps_digests_and_knows_whole_rows(spark, tmp_root):
    state, customer = os.path.join(tmp_root, "state"), os.path.join(tmp_root, "customer")
    SeenRows(os.path.join(state, "seen_rows")).add(landed(spark, [("A", "1", "f1")]), 0)
    writer = CustomerSummaryWriter(None, state, customer, RUN_TS.date(), RUN_TS, "root")
    for _ in range(2):
        writer(landed(spark, [("A", "1", "f2"), ("A", "2", "f2"), ("A", None, "f2")]), 1)
    writer(landed(spark, [("A", "2", "f3"), ("A", "", "f3")]), 2)
    assert [r.total_quantity_of_orders for r in spark.read.parquet(customer).collect()] == [3]
    lines = spark.read.parquet(os.path.join(state, "seen_lines"))
    assert lines.count() == 3 and "product_name" not in lines.columns
    with_silver = CustomerSummaryWriter(os.path.join(tmp_root, "silver"), state, customer,
                                        RUN_TS.date(), RUN_TS, "root")
    with pytest.raises(ValueError, match="without silver"):
        with_silver(landed(spark, [("A", "3", "f4")]), 3)
