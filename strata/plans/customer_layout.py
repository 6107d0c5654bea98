"""Silver stored so that one customer or one order day lies in few files.

Rows are cut into slices of equal size by customer, and each slice into tiles of equal
size by order date. A customer then lies in the tiles of one slice, and a day in about
one tile of each. A customer with more rows than a slice spreads over several.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import SILVER_SCHEMA
from strata.workspace import staged

#: Slices, and tiles in each, at least and at most.
LEAST_SIDE, MOST_SIDE = 8, 64
_STORED = T.StructType([*SILVER_SCHEMA.fields, T.StructField("_tile", T.IntegerType())])


def _edges(keys: list[tuple], parts: int) -> list[tuple]:
    """The keys that begin each part but the first when sorted keys are cut evenly."""
    return [keys[i * len(keys) // parts] for i in range(1, parts)] if keys else []


def _part(key: Column, edges: list[tuple], kind: str) -> Column:
    """How many edges a row's key has reached."""
    known = F.array(*[F.struct(*[F.lit(v) for v in edge]) for edge in edges]).cast(f"array<{kind}>")
    return F.size(F.filter(known, lambda edge: edge <= key.cast(kind)))


def write_by_customer_and_day(silver: DataFrame, path: str, rows_per_file: int = 5_000_000,
                              max_sample: int = 200_000) -> None:
    """Writes ``silver`` to the new folder ``path``, a file per tile, and lists the files' ranges.

    The edges of the tiles come from a sample of about ``max_sample`` rows at most. A hash of
    the row parts equal customers and days, so the files stay equal in size.
    """
    keyed = staged(silver.withColumn("_hash", F.xxhash64(*silver.columns)), "layout")
    rows = keyed.count()
    side = min(MOST_SIDE, max(LEAST_SIDE, math.ceil(math.sqrt(rows / rows_per_file))))
    drawn = F.pmod(F.xxhash64("_hash"), F.lit(1 << 30)) < int(min(1.0, max_sample / max(rows, 1)) * (1 << 30))
    customer = F.coalesce("customer_id", F.lit(""))
    day = F.coalesce(F.unix_date("order_date"), F.lit(-1_000_000))
    sample = [tuple(r) for r in keyed.where(drawn).select(customer, "_hash", day).collect()]
    sample.sort(key=lambda r: (r[0].encode(), r[1]))
    slices = _edges([r[:2] for r in sample], side)
    slice_of = _part(F.struct(customer, "_hash"), slices, "struct<id:string,hash:bigint>")
    tile = F.lit(0)
    for i in range(side if sample else 0):
        own = sample[i * len(sample) // side:(i + 1) * len(sample) // side]
        days = _edges(sorted((day, row) for _, row, day in own), side)
        tile = F.when(F.col("_slice") == i, _part(
            F.struct(day, "_hash"), days, "struct<day:int,hash:bigint>")).otherwise(tile)
    tiled = keyed.withColumn("_slice", slice_of).withColumn("_tile", F.col("_slice") * side + tile)
    tiled.drop("_hash", "_slice").repartition(side * side, "_tile").write.partitionBy("_tile").parquet(
        f"{path}/rows")
    stored = silver.sparkSession.read.schema(_STORED).parquet(f"{path}/rows")
    stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in ("customer_id", "order_date") for name, f in (("min", F.min), ("max", F.max))]
    ).coalesce(1).write.parquet(f"{path}/files")


def read_laid_out(spark: SparkSession, path: str, customer_id: str | None = None,
                  order_date: dt.date | None = None) -> DataFrame:
    """The stored rows with ``data_file``; with a customer or a day, those rows from files that may hold them."""
    files, wanted = spark.read.parquet(f"{path}/files"), F.lit(True)
    for column, value in (("customer_id", customer_id), ("order_date", order_date)):
        if value is not None:
            files = files.where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}")))
            wanted &= F.col(column) == F.lit(value)
    rows = spark.read.schema(_STORED).parquet(f"{path}/rows")
    if customer_id is not None or order_date is not None:
        found = [r.file for r in files.select("file").collect()]
        if found:
            rows = spark.read.schema(_STORED).option("basePath", f"{path}/rows").parquet(*found)
        else:
            wanted = F.lit(False)
    name = F.concat_ws("/", "_tile", "_metadata.file_name")
    return rows.where(wanted).withColumn("data_file", name).drop("_tile")
