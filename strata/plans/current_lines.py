"""Current order lines: one row per line of the source system, the latest landed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import coerce_types, with_run_timestamp
from strata.plans.gold_sales import in_partitions_of
from strata.plans.incremental import silver_keys
from strata.schemas import EXPORT_COLUMNS, PARTITION_KEYS, SILVER_SCHEMA
from strata.sources import read_or_empty, read_partitioned, write_table
from strata.sources.versions import finish_replacement, replace_partitions

_LANDED_AT = T.StructField("landed_at", T.TimestampType())
CURRENT_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields[:len(EXPORT_COLUMNS) + 1] + [_LANDED_AT]
    + SILVER_SCHEMA.fields[len(EXPORT_COLUMNS) + 1:])


def latest_versions(landing: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The latest landed row of each ``row_id``, as landed: ``columns`` beside its number, time and file.

    The last landed row wins, then the greatest source file; the whole row is
    taken, nulls included. One aggregation with a map-side partial step, which moves
    only the columns asked for."""
    row = F.struct("landed_at", "source_file", *[c for c in columns if c != "row_id"])
    return landing.groupBy("row_id").agg(F.max(row).alias("row")).select("row_id", "row.*")


def current_lines(landing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The latest version of each ``row_id``, typed as silver rows are."""
    return _typed(silver_keys(latest_versions(landing)), run_ts)


def _typed(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Landed rows with their partition keys, shaped as current lines."""
    typed = coerce_types(rows, dates=("order_date", "ship_date"), amounts=("sales",))
    stamped = with_run_timestamp(typed.withColumnRenamed("source_file", "file_path"), run_ts)
    return stamped.select(*CURRENT_SCHEMA.names)


def read_current_lines(spark, path: str) -> DataFrame:
    """The lines of the table at ``path``, without the marks of emptied partitions."""
    return read_partitioned(spark, path, CURRENT_SCHEMA).where(F.col("landed_at").isNotNull())


def merge_current_lines(landing: DataFrame, path: str, run_ts: dt.datetime,
                        staging_path: str) -> None:
    """Merges landed rows into the table at ``path``, partitioned by order date.

    Only lines newer than the stored version change, so a merge made again changes
    nothing. Partitions that gain or lose a line are written anew, all others stay
    as they are. Overwriting can't remove a partition, so one that loses its last
    line keeps a single row of nulls, which ``read_current_lines`` leaves out.

    What changes is found from line numbers, versions and days alone. Whole rows are then laid
    out by order day once, where the latest version of each line stays. A line that has moved
    to another day leaves a mark in the old one, which removes its old versions there.
    """
    spark = landing.sparkSession
    finish_replacement(spark, path, CURRENT_SCHEMA)
    stored = read_or_empty(spark, path, CURRENT_SCHEMA, verify=False).where(F.col("landed_at").isNotNull())
    landed = silver_keys(landing)
    version, day = F.struct("landed_at", "file_path"), F.struct(*PARTITION_KEYS)
    seen = landed.withColumnRenamed("source_file", "file_path").select(
        "row_id", version.alias("version"), day.alias("day"), F.lit(False).alias("held")).union(
        stored.select("row_id", version, day, F.lit(True)))
    line = Window.partitionBy("row_id")
    seen = seen.withColumns({
        "latest": F.max(F.struct("version", "held", "day")).over(line),
        "before": F.max(F.when(F.col("held"), F.col("version"))).over(line)})
    changed = F.col("before").isNull() | (F.col("latest.version") > F.col("before"))
    stays = F.col("day").eqNullSafe(F.col("latest.day"))
    notes = seen.select("day", (changed & (F.col("held") | stays)).alias("touched"),
                        F.when(~stays, F.struct("row_id", "latest.version")).alias("moved")).distinct()
    write_table(notes, f"{staging_path}/changed", "errorifexists")
    notes = spark.read.schema(notes.schema).parquet(f"{staging_path}/changed")
    days = notes.groupBy("day").agg(F.bool_or("touched").alias("touched"),
                                    F.bool_or(F.col("moved").isNull()).alias("filled")).where("touched")

    marks = notes.where("moved IS NOT NULL").select("moved.row_id", "moved.version.*", "day.*", F.lit(True).alias("gone"))
    rows = _typed(landed, run_ts).withColumn("held", F.lit(False)).unionByName(
        stored.withColumn("held", F.lit(True))).withColumn("gone", F.lit(False))
    rows = in_partitions_of(rows.unionByName(marks, allowMissingColumns=True), days.select("day.*"))
    by_day = [*PARTITION_KEYS, "row_id"]
    others = [c for c in CURRENT_SCHEMA.names if c not in (*by_day, "landed_at", "file_path")]
    latest = F.max(F.struct("landed_at", "file_path", "gone", "held", *others)).alias("row")
    kept = (rows.repartitionByRange(*by_day).groupBy(*by_day).agg(latest).where("NOT row.gone")
            .select(*by_day, "row.*").select(*CURRENT_SCHEMA.names))
    emptied = days.where("NOT filled").select("day.*")
    replace_partitions(kept.unionByName(emptied, allowMissingColumns=True), path, in_place=True)
