"""Records whose names differ only by a typing error, brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.workspace import staged


def merge_misspelt(records: DataFrame, least_length: int = 8) -> DataFrame:
    """``record_id``, ``customer_name`` and ``merged_id`` of every record.

    Records belong together if their names are equal or differ by one character
    inserted, deleted or replaced, and so on from record to record; ``merged_id`` is the
    smallest ``record_id`` of the group. Names under ``least_length`` characters and null
    names stay alone.

    No two names are compared. Names that differ in one character are equal without it, at
    the same position, and a name with one character more equals the other without it. So
    each distinct name gives one key per character, and names meet at equal keys.
    """
    names = staged(records.where(F.length("customer_name") >= least_length).groupBy(
        F.col("customer_name").alias("name")).agg(F.min("record_id").alias("first_id")), "names")
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("position"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")))
    cut = names.select("name", F.explode(without).alias("key"))
    replaced = cut.groupBy("key").agg(F.min("name").alias("least"), F.collect_set("name").alias("names")).where(
        F.size("names") > 1).select(F.explode("names").alias("a"), F.col("least").alias("b"))
    shorter = names.select(F.col("name").alias("b"))
    inserted = cut.select(F.col("name").alias("a"), F.col("key.rest").alias("b")).distinct().join(shorter, "b")
    groups = connected_components(replaced.select("a", "b").union(inserted.select("a", "b")))
    rooted = names.join(groups, F.col("name") == F.col("node"), "left").select(
        "name", "first_id", F.coalesce("root", "name").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("merged_id"))
    merged = rooted.join(smallest, "root").select(F.col("name").alias("customer_name"), "merged_id")
    return records.select("record_id", "customer_name").join(merged, "customer_name", "left").select(
        "record_id", "customer_name", F.coalesce("merged_id", "record_id").alias("merged_id"))
