"""``foreachBatch`` writers that keep silver, sales and the customer summary
current from the landing stream.

What a writer must remember between batches lies in tables, one folder per
batch: the landed rows that were new (``SeenRows``) and the line counts the
summary is made from. A batch's folder depends only on the batch and on the
folders of earlier batches, so a batch that runs again after a stop replaces
its own folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import date_pieces, row_digest
from strata.operators import coerce_types, new_rows, with_run_timestamp
from strata.plans.bronze import bronze_frame
from strata.plans.gold_sales import in_partitions_of, shipment_tuples
from strata.plans.runs import counts_by_date, summary_from_counts
from strata.plans.silver import silver_frame, silver_shape
from strata.schemas import (
    CUSTOMER_GROUP,
    EXPORT_COLUMNS,
    GOLD_SALES_COLUMNS,
    GOLD_SALES_SCHEMA,
    LANDING_SCHEMA,
    PARTITION_KEYS,
    SHIPMENT_KEY,
    SILVER_SCHEMA,
)
from strata.sources import read_or_empty, write_table
from strata.sources.files import data_files
from strata.sources.versions import current_folder

BATCH = "batch_id"
_MONTH_KEYS = ["year", "month"]

_SEEN_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields + [T.StructField(BATCH, T.LongType())]
    + [T.StructField(k, T.StringType()) for k in _MONTH_KEYS])

_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*CUSTOMER_GROUP, "order_date"]]
    + [T.StructField("line", T.BinaryType()), T.StructField(BATCH, T.LongType())]
    + [T.StructField(k, T.StringType()) for k in _MONTH_KEYS])

_COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_GROUP]
    + [T.StructField("order_date", T.DateType()), T.StructField("n", T.LongType()),
       T.StructField(BATCH, T.LongType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """State that earlier batches left; only a missing path is an empty state."""
    return read_or_empty(spark, path, schema, verify=False,
                         partition_keys=(BATCH, *_MONTH_KEYS))


class SeenRows:
    """The distinct landed rows of every batch so far, as landed.

    Rows are compared on the text of all export columns, nulls matching, so two
    rows whose amounts both fail to parse stay two rows. Copies share their date
    text: a batch is compared only with the order months it has rows of, and earlier rows
    are moved as digests.
    """

    def __init__(self, path: str):
        self.path = path

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores and returns the rows of ``batch`` that no earlier batch held.
        Of several copies the first landed stays, then the smallest source file."""
        spark = batch.sparkSession
        pieces = date_pieces("order_date")
        digest = row_digest(EXPORT_COLUMNS)
        days = [pieces[k].alias(k) for k in PARTITION_KEYS]
        rows = batch.select(*LANDING_SCHEMA.names, *days)
        earlier = _stored(spark, self.path, _SEEN_SCHEMA).where(F.col(BATCH) < batch_id)
        earlier = in_partitions_of(earlier, rows, _MONTH_KEYS).select("row_id", *days, digest.alias("seen"))
        # Ranges of days: grouping and both writes by date then need no other shuffle. The row
        # number lets a range end within a large day.
        by_day = [*PARTITION_KEYS, "row_id"]
        first = F.struct("landed_at", "source_file", *EXPORT_COLUMNS)
        fresh = (
            rows.unionByName(earlier, allowMissingColumns=True)
            .repartitionByRange(*by_day)
            .groupBy(*by_day, F.coalesce("seen", digest).alias("line"))
            .agg(F.count("seen").alias("earlier"), F.min(first).alias("first"))
            .where("earlier = 0")
            .select("first.*", *_MONTH_KEYS)
        )
        folder = f"{self.path}/{BATCH}={batch_id}"
        write_table(fresh, folder, "overwrite", _MONTH_KEYS, in_place=True)
        stored = T.StructType([f for f in _SEEN_SCHEMA.fields if f.name != BATCH])
        return spark.read.schema(stored).parquet(folder).select(*LANDING_SCHEMA.names)


class SeenLines:
    """The distinct landed rows of every batch so far, each as a digest beside its
    customer and order date: all that the customer summary is counted from.

    ``rows_path`` may hold whole rows that ``SeenRows`` stored for earlier batches;
    they count as seen.
    """

    def __init__(self, path: str, rows_path: str):
        self.path = path
        self.rows_path = rows_path

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores and returns the lines of ``batch`` that no earlier batch held."""
        spark = batch.sparkSession
        pieces = date_pieces("order_date")
        lines = _as_lines(batch.withColumns({k: pieces[k] for k in _MONTH_KEYS}))
        earlier = _stored(spark, self.path, _LINES_SCHEMA)
        whole = _stored(spark, self.rows_path, _SEEN_SCHEMA).where(F.col(BATCH) < batch_id)
        earlier = earlier.where(F.col(BATCH) < batch_id).select(*lines.columns).unionByName(_as_lines(whole))
        fresh = new_rows(lines, in_partitions_of(earlier, lines, _MONTH_KEYS), lines.columns)
        folder = f"{self.path}/{BATCH}={batch_id}"
        write_table(fresh, folder, "overwrite", _MONTH_KEYS)
        stored = T.StructType([f for f in _LINES_SCHEMA.fields if f.name != BATCH])
        return spark.read.schema(stored).parquet(folder)


def _as_lines(rows: DataFrame) -> DataFrame:
    return rows.select(*CUSTOMER_GROUP, "order_date", row_digest(EXPORT_COLUMNS).alias("line"), *_MONTH_KEYS)


class SilverDedupeWriter:
    """Appends to silver the rows of each batch that no earlier batch held."""

    def __init__(self, silver_path: str, state_root: str):
        self.silver_path = silver_path
        self.seen = SeenRows(f"{state_root}/seen_rows")

    def append(self, fresh: DataFrame) -> None:
        """Appends new landed rows, which are distinct, as silver rows, without those that a stopped
        try of the same batch has appended already."""
        spark = fresh.sparkSession
        now = _now()
        rows = silver_shape(bronze_frame(fresh, now), now).drop("execution_datetime")
        silver = read_or_empty(spark, self.silver_path, SILVER_SCHEMA, verify=False)
        # Only a file of this batch can have left such rows.
        files = fresh.select(F.col("source_file").alias("file_path")).distinct()
        left = in_partitions_of(silver, rows).join(files, "file_path", "left_semi")
        retried = not left.isEmpty()
        if retried:
            rows = rows.exceptAll(left.select(*rows.columns))
        missing = with_run_timestamp(rows, now)
        write_table(missing.select(*SILVER_SCHEMA.names), self.silver_path, "append",
                    PARTITION_KEYS, in_place=not retried)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.append(self.seen.add(batch, batch_id))


class SalesAppendWriter:
    """Appends to the sales table the distinct shipments of each batch that
    it lacks at that moment."""

    def __init__(self, sales_path: str, dataset_root: str, staging_root: str):
        self.sales_path = sales_path
        self.dataset_root = dataset_root
        self.staging_root = staging_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = _now()
        tuples = shipment_tuples(silver_frame(bronze_frame(batch, now), now)).distinct()
        staged = f"{self.staging_root}/sales_batch_{batch_id}"
        write_table(tuples, staged, "overwrite")
        tuples = spark.read.parquet(staged)
        path = current_folder(spark, self.sales_path)
        target = in_partitions_of(read_or_empty(spark, path, GOLD_SALES_SCHEMA, verify=False), tuples)
        delta = new_rows(tuples, target.select(*SHIPMENT_KEY), SHIPMENT_KEY)
        delta = with_run_timestamp(delta.withColumn("file_path", F.lit(self.dataset_root)), now)
        write_table(delta.select(*GOLD_SALES_COLUMNS), path, "append", PARTITION_KEYS)


class CustomerSummaryWriter:
    """Keeps the published customer summary, and silver if a path is given for
    it, current after every batch.

    ``<state_root>/counts/batch_id=N`` holds the new lines of batch N per customer
    group and order date. The summary adds them up, so a batch writes only what
    it brought.
    """

    def __init__(self, silver_path: str | None, state_root: str, customer_path: str,
                 as_of: dt.date, run_ts: dt.datetime, dataset_root: str):
        self.silver = SilverDedupeWriter(silver_path, state_root) if silver_path else None
        self.lines_path = f"{state_root}/seen_lines"
        self.seen = (SeenRows(f"{state_root}/seen_rows") if silver_path
                     else SeenLines(self.lines_path, f"{state_root}/seen_rows"))
        self.counts_path = f"{state_root}/counts"
        self.customer_path = customer_path
        self.as_of = as_of
        self.run_ts = run_ts
        self.dataset_root = dataset_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.silver and data_files(spark, self.lines_path):
            raise ValueError(f"{self.lines_path} holds batches that were kept without silver")
        fresh = self.seen.add(batch, batch_id)
        if self.silver:
            self.silver.append(fresh)
        lines = coerce_types(fresh.select(*CUSTOMER_GROUP, "order_date"), dates=["order_date"])
        write_table(counts_by_date(lines), f"{self.counts_path}/{BATCH}={batch_id}", "overwrite")
        counts = _stored(spark, self.counts_path, _COUNTS_SCHEMA).where(F.col(BATCH) <= batch_id)
        summary = summary_from_counts(counts, self.as_of, self.run_ts, self.dataset_root)
        write_table(summary, self.customer_path, "overwrite")
