"""Jobs without a SQL statement, against brute-force results."""

from collections import Counter

from pyspark.sql import functions as F

from strata.jobs import archives, reports, storage
from strata.jobs import expected_sql as sql
from strata.jobs.common import prior_sales
from strata.operators import new_rows
from strata.plans import shipment_tuples
from strata.schemas import SHIPMENT_KEY
from strata.sources.archives import zip_csv_rows
from tests.helpers import duck


def test_multi_version_orders(spark, small_dir):
    got = {r.order_id: r.versions for r in
           reports.gold_sales_multi_version_orders(spark, small_dir).collect()}
    con = duck(small_dir)
    tuples = con.sql(f"""
        SELECT DISTINCT * FROM (
          SELECT {sql.SHIPMENT_KEY} FROM golden_sales_prior
          UNION ALL SELECT * FROM ({sql.SALES_DELTA_TUPLES}))""").fetchall()
    versions = Counter(t[0] for t in tuples)
    assert got == {k: v for k, v in versions.items() if v > 1}


def test_save_modes_report(spark, small_dir):
    rows = {r.mode: (r.outcome, r.rows_after) for r in
            storage.sink_save_modes(spark, small_dir).collect()}
    prior = prior_sales(spark, small_dir).count()
    delta = new_rows(shipment_tuples(reports.silver_rows(spark, small_dir)),
                     prior_sales(spark, small_dir), SHIPMENT_KEY).count()
    assert rows == {"append": ("written", prior + delta), "overwrite": ("written", delta),
                    "ignore": ("skipped", prior), "errorifexists": ("error", prior)}


def test_append_if_nonempty_job(spark, small_dir):
    rows = sorted(storage.append_if_nonempty_job(spark, small_dir).collect(), key=lambda r: r.call)
    prior = prior_sales(spark, small_dir).count()
    assert rows[0].appended > 0 and rows[0].new_files
    assert rows[0].target_rows == prior + rows[0].appended
    assert (rows[1].appended, rows[1].target_rows, rows[1].new_files) == \
        (0, rows[0].target_rows, False)


def test_archive_bronze_rows_are_the_zip_rows(spark, small_dir):
    got = archives.archive_bronze_load(spark, small_dir)
    arch = spark.read.parquet(f"{small_dir}/landing_archives.parquet")
    want = zip_csv_rows(arch).drop("line_no")
    cols = [c for c in want.columns]
    assert sorted(map(repr, got.select(*cols).collect())) == \
        sorted(map(repr, want.select(*cols).collect()))
    assert got.where(F.col("year").isNull() & F.col("order_date").rlike("/.*/")).count() == 0


def _python_archive_scan(tables_dir):
    """Unreadable archives and drifted headers, found with plain Python."""
    import csv
    import io
    import zipfile

    import pyarrow.parquet as pq

    from strata.schemas import EXPORT_HEADER

    bad, drift = set(), set()
    for r in pq.read_table(f"{tables_dir}/landing_archives.parquet").to_pylist():
        try:
            z = zipfile.ZipFile(io.BytesIO(r["content"]))
            texts = {m.filename: z.read(m).decode("utf-8") for m in z.infolist()
                     if not m.is_dir() and m.filename.lower().endswith(".csv")}
        except Exception:
            bad.add((r["path"], r["length"]))
            continue
        for name, text in texts.items():
            header = next(csv.reader(io.StringIO(text.removeprefix("\ufeff"))), [])
            if header != EXPORT_HEADER:
                drift.add((r["path"], name))
    return bad, drift


def test_archive_quarantine_and_drift_match_python(spark, data_root):
    import os

    for name in ("sf0.001", "odd"):
        d = os.path.join(data_root, name)
        if not os.path.exists(os.path.join(d, "landing_archives.parquet")):
            continue
        bad, drift = _python_archive_scan(d)
        got_bad = {(r.path, r.length) for r in archives.archive_quarantine(spark, d).collect()}
        got_drift = {(r.path, r.member) for r in archives.archive_header_drift(spark, d).collect()}
        assert got_bad == bad and got_drift == drift
