"""Data-quality and reconciliation reports over the layers.

Every report is one or two grouped aggregations; each grouping pre-aggregates
map-side, so a hot key (one customer, day or set of copies holding a large
share of the rows) is merged before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import pad_key, parse_amount, parse_strict_date, utc_day
from strata.schemas import PARTITION_KEYS, SHIPMENT_KEY

_IN_NEW = "__in_new"
_OLD_ROWS = "__old_rows"


def padded_keys(df: DataFrame) -> DataFrame:
    """Partition keys as silver writes them: ``month`` and ``day`` two-digit
    text when they read as integers, else null; ``year`` unchanged."""
    return df.withColumns({"month": pad_key("month"), "day": pad_key("day")})


def date_fails(text: Column | str) -> Column:
    """True when a date text is present but is not a strict day/month/year
    date. An empty text fails; a null one does not."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & parse_strict_date(c).isNull()


def amount_fails(text: Column | str) -> Column:
    """True when an amount text is present but is not a plain decimal."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & parse_amount(c).isNull()


def duplicate_rows(landing: DataFrame, compare: Sequence[str]) -> DataFrame:
    """One row per set of landed copies (equal in ``compare``, nulls matching)
    with at least two rows: copies, distinct files, first and last landing."""
    per_file = landing.groupBy(*compare, "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return (
        per_file.groupBy(*compare)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )


def partition_key_anomalies(silver: DataFrame) -> DataFrame:
    """Partition keys that name no real day, with their rows and dated rows."""
    y, m, d = (F.col(k) for k in PARTITION_KEYS)
    real = (
        y.isNotNull() & m.isNotNull() & d.isNotNull()
        & y.rlike(r"^[0-9]{4}$") & m.rlike(r"^(0[1-9]|1[0-2])$") & d.rlike(r"^[0-9]{2}$")
        & F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd").isNotNull()
    )
    return (
        silver.where(~F.coalesce(real, F.lit(False)))
        .groupBy(*PARTITION_KEYS)
        .agg(F.count(F.lit(1)).alias("lines"), F.count("order_date").alias("dated_lines"))
    )


def partitions_touched_by_file(bronze: DataFrame) -> DataFrame:
    """Lines of each landed file per (silver-padded) date partition."""
    return (
        padded_keys(bronze)
        .groupBy("source_file", *PARTITION_KEYS)
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_arrivals(landing_keys: DataFrame) -> DataFrame:
    """Per date partition: lines, files, first and last landing, and lines
    that landed more than one calendar day after the first landing day.

    Rows are first reduced to one per (partition, file, landing day); the
    first landing day of each partition is an aggregate joined back on the
    keys (one row per partition, so adaptive execution can broadcast it or
    split a hot partition's rows across tasks), never a window holding a
    whole partition in one task.
    """
    per_file_day = landing_keys.groupBy(
        *PARTITION_KEYS, "source_file", utc_day("landed_at").alias("landed_day")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    firsts = per_file_day.groupBy(*PARTITION_KEYS).agg(
        utc_day(F.min("first_landed_at")).alias("first_day"))
    firsts = firsts.select(*[F.col(k).alias(f"__{k}") for k in PARTITION_KEYS], "first_day")
    marked = per_file_day.join(
        firsts, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in PARTITION_KEYS]
    ).drop(*[f"__{k}" for k in PARTITION_KEYS])
    return marked.groupBy(*PARTITION_KEYS).agg(
        F.sum("n").alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.coalesce(
            F.sum(F.when(F.datediff("landed_day", "first_day") > 1, F.col("n"))),
            F.lit(0),
        ).cast("bigint").alias("late_lines"),
    )


def file_profile(landing: DataFrame) -> DataFrame:
    """Per landed file: landing time, lines, distinct orders, parsed order
    date range and counts of unparseable dates and amounts and of missing
    customers."""
    parsed = parse_strict_date("order_date")
    return landing.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.min(parsed).alias("min_order_date"),
        F.max(parsed).alias("max_order_date"),
        F.count_if(date_fails("order_date")).alias("bad_dates"),
        F.count_if(amount_fails("sales")).alias("bad_amounts"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column and the row count, as one row per column, from a
    single pass over the table."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs, F.count(F.lit(1)).alias("rows"))
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)", "rows")


def identity_conflicts(silver: DataFrame) -> DataFrame:
    """Customer ids seen with more than one (name, segment, country)."""
    combos = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name", "segment", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        combos.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("lines"))
        .where(F.col("variants") > 1)
    )


def repeated_tuples(target: DataFrame, key: Sequence[str] = SHIPMENT_KEY,
                    stamp: str = "execution_datetime") -> DataFrame:
    """Tuples a table holds more than once, with their count and first and
    last load time."""
    return (
        target.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(stamp).alias("first_loaded"),
             F.max(stamp).alias("last_loaded"))
        .where(F.col("copies") > 1)
    )


def target_reconciliation(candidates: DataFrame, target: DataFrame,
                          key: Sequence[str] = SHIPMENT_KEY) -> DataFrame:
    """Per date partition: candidates, target rows, candidates missing from
    the target and target rows that no candidate supports (nulls matching)."""
    key = list(key)
    left = candidates.select(*key, F.lit(True).alias(_IN_NEW), F.lit(0).alias(_OLD_ROWS))
    right = target.select(*key, F.lit(False).alias(_IN_NEW), F.lit(1).alias(_OLD_ROWS))
    per_tuple = left.unionByName(right).groupBy(*key).agg(
        F.bool_or(_IN_NEW).alias("c"), F.sum(_OLD_ROWS).alias("t"))
    return per_tuple.groupBy(*PARTITION_KEYS).agg(
        F.count_if("c").alias("candidates"),
        F.sum("t").cast("bigint").alias("target_rows"),
        F.count_if(F.col("c") & (F.col("t") == 0)).alias("missing"),
        F.coalesce(F.sum(F.when(~F.col("c"), F.col("t"))), F.lit(0)).cast("bigint")
        .alias("extra"),
    )


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per silver date partition: bronze rows (keys padded as silver pads
    them), silver rows and copies removed."""
    b = padded_keys(bronze).select(*PARTITION_KEYS, F.lit(1).alias("b"), F.lit(0).alias("s"))
    s = silver.select(*PARTITION_KEYS, F.lit(0).alias("b"), F.lit(1).alias("s"))
    return (
        b.unionByName(s)
        .groupBy(*PARTITION_KEYS)
        .agg(F.sum("b").cast("bigint").alias("bronze_rows"),
             F.sum("s").cast("bigint").alias("silver_rows"))
        .where(F.col("silver_rows") > 0)
        .withColumn("removed", F.col("bronze_rows") - F.col("silver_rows"))
    )


def multi_version_orders(target: DataFrame) -> DataFrame:
    """Orders holding more than one distinct shipment tuple (nulls as
    values), with first and last load time."""
    versions = target.groupBy(*SHIPMENT_KEY).agg(
        F.min("execution_datetime").alias("first_loaded"),
        F.max("execution_datetime").alias("last_loaded"))
    return (
        versions.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.min("first_loaded").alias("first_loaded"),
             F.max("last_loaded").alias("last_loaded"))
        .where(F.col("versions") > 1)
    )


def parse_failures(deduped: DataFrame) -> DataFrame:
    """Rows whose order date, ship date or amount text is present but does
    not parse, with the failing fields in that order."""
    fails = {
        "order_date": date_fails("order_date"),
        "ship_date": date_fails("ship_date"),
        "sales": amount_fails("sales"),
    }
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in fails.items()]))
    any_fail = fails["order_date"] | fails["ship_date"] | fails["sales"]
    return deduped.where(any_fail).select(
        "row_id", "order_id", "file_path",
        F.col("order_date").alias("order_date_text"),
        F.col("ship_date").alias("ship_date_text"),
        F.col("sales").alias("sales_text"),
        reasons.alias("reasons"),
    )


def shipment_sources(landed_tuples: DataFrame, key: Sequence[str] = SHIPMENT_KEY) -> DataFrame:
    """Per shipment tuple: the sorted distinct landed files it came from and
    the number of landed rows, repeats counted."""
    per_file = landed_tuples.groupBy(*key, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*key).agg(
        F.sort_array(F.collect_list("source_file")).alias("files"),
        F.sum("n").alias("lines"),
    )
