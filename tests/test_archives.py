"""Zipped CSV exports, built in the test: unpacking, header matching,
quarantine and header drift."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from strata.jobs.common import AS_OF, RUN_TS
from strata.plans import Layout
from strata.plans.archive_folder import run_archive_folder
from strata.schemas import EXPORT_HEADER
from strata.sources.archives import header_drift, unreadable_archives, zip_csv_rows

STD = ",".join(EXPORT_HEADER)
SWAPPED = STD.replace("Order Date,Ship Date", "Ship Date,Order Date") + ",Quantity"


def line(row_id, order_date, ship_date, sales, name="Ana Ruiz"):
    return (f'{row_id},O-{row_id},{order_date},{ship_date},Air,C1,{name},Retail,ES,Madrid,'
            f'Madrid,28001,South,P-1,Cat,Sub,"Chair, ""big""",{sales}')


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def archives(spark):
    # Made-up archives: a good one with odd members, a truncated one, one
    # with a member that is not UTF-8, and one holding no CSV at all.
    good = make_zip({
        "sales_1.csv": ("﻿" + STD + "\r\n" + line(1, "01/02/2023", "03/02/2023", "10.5")
                        + "\r\n" + line(2, "02/02/2023", "04/02/2023", '""') + "\r\n\r\n")
        .encode("utf-8"),
        "export/sales_2.csv": (SWAPPED + "\n" + "3,O-3,09/02/2023,08/02/2023,Air,C1,Ana Ruiz,"
                               "Retail,ES,Madrid,Madrid,28001,South,P-1,Cat,Sub,Desk,,7\n")
        .encode("utf-8"),
        "README.txt": b"not data",
    })
    truncated = make_zip({"a.csv": (STD + "\n" + line(4, "01/01/2023", "", "1") * 50).encode()})
    truncated = truncated[: len(truncated) // 2]
    latin = make_zip({"b.csv": (STD + "\n" + line(5, "01/01/2023", "", "1", "Jos\xe9"))
                      .encode("latin-1")})
    empty = make_zip({"README.txt": b"nothing here"})
    rows = [("a/good.zip", good), ("a/cut.zip", truncated), ("a/latin.zip", latin),
            ("a/empty.zip", empty)]
    return spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in rows],
                                 "path string, length bigint, content binary")


def test_rows_are_matched_by_header_name(spark):
    rows = {r.row_id: r for r in zip_csv_rows(archives(spark)).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].order_date == "01/02/2023" and rows[1].sales == "10.5"
    assert rows[1].customer_name == "Ana Ruiz" and rows[1].product_name == 'Chair, "big"'
    assert rows[1].file_path == "a/good.zip/sales_1.csv" and rows[1].line_no == 1
    assert rows[2].sales == ""
    assert rows[3].order_date == "08/02/2023" and rows[3].ship_date == "09/02/2023"
    assert rows[3].sales is None
    assert rows[3].file_path == "a/good.zip/export/sales_2.csv"


def test_unreadable_archives(spark):
    bad = sorted(tuple(r) for r in unreadable_archives(archives(spark)).collect())
    assert [p for p, _ in bad] == ["a/cut.zip", "a/latin.zip"]


def test_header_drift(spark):
    drift = [r.asDict() for r in header_drift(archives(spark)).collect()]
    assert drift == [{"path": "a/good.zip", "member": "export/sales_2.csv", "missing": [],
                      "extra": ["Quantity"], "reordered": True}]


def test_rows_round_trip_against_plain_csv(spark, tmp_root):
    text = STD + "\n" + "\n".join(line(i, "01/02/2023", "03/02/2023", f"{i}.25")
                                  for i in range(1, 40)) + "\n"
    arch = spark.createDataFrame([("x.zip", 1, bytearray(make_zip({"m.csv": text.encode()})))],
                                 "path string, length bigint, content binary")
    path = os.path.join(tmp_root, "m.csv")
    with open(path, "w") as fh:
        fh.write(text)
    plain = spark.read.option("header", True).option("escape", '"').csv(path)
    got = zip_csv_rows(arch).drop("file_path", "line_no").withColumn(
        "row_id", F.col("row_id").cast("string"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_open_quote_and_unnamed_column_harm_no_other_archive(spark):
    # Made-up archives: one member leaves a quote open before a long rest, one has a column without a name.
    rows = "\n".join(line(i, "01/02/2023", "03/02/2023", "1") for i in range(3000))
    given = [make_zip({"a.csv": f'{STD}\n7,"open\n{rows}'}), make_zip({"b.csv": f"{STD},\n{rows}"})]
    df = spark.createDataFrame([(f"{i}.zip", len(z), bytearray(z)) for i, z in enumerate(given)],
                               "path string, length bigint, content binary")
    assert zip_csv_rows(df).where("file_path = '1.zip/b.csv'").count() == 3000
    assert unreadable_archives(df).count() == 0
    assert [r.extra for r in header_drift(df).collect()] == [[""]]


def test_folder_of_archives_is_loaded_once(spark, tmp_root):
    folder, layout = os.path.join(tmp_root, "in"), Layout(os.path.join(tmp_root, "lake"))

    def land(name, content):
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)

    def load():
        run_archive_folder(spark, folder, layout, RUN_TS, AS_OF)
        tables = (layout.bronze, layout.silver, layout.sales, layout.customer,
                  f"{layout.root}/bronze/quarantine_archives")
        return [spark.read.parquet(t).count() for t in tables]

    for row in archives(spark).collect():
        land(row.path, row.content)
    assert load() == [3, 3, 3, 1, 2]
    assert load() == [3, 3, 3, 1, 2]
    # A later archive repeats one line and brings one new order.
    new = [line(1, "01/02/2023", "03/02/2023", "10.5"), line(9, "05/02/2023", "", "1")]
    land("b/late.zip", make_zip({"m.csv": "\n".join([STD, *new])}))
    assert load() == [5, 4, 4, 1, 2]
    # As after a stop before the loaded archives were noted.
    os.rename(f"{layout.root}/bronze/loaded_archives", f"{layout.root}/bronze/_set_aside")
    assert load() == [5, 4, 4, 1, 2]
