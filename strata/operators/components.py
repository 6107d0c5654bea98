"""Connected components of a link table, by alternating star contractions.

Every round moves links toward the smallest node of their neighbourhood and
halves the depth of long chains, so a handful of rounds suffices. Links stay in
Spark; a hub with very many links only takes part in joins, whose hot keys
adaptive execution splits, and in aggregates that merge before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (both.where("b > a").join(nearest, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(nearest, "a").where("b > root").select(F.col("b").alias("a"), "root")
    return moved.union(nearest).distinct().withColumnRenamed("root", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node it reaches.

    ``links`` has two columns of one orderable type, in any direction. Returns
    ``node`` and ``root`` for every node that is not its own root; no links give
    an empty table. Links with a null end, links of a node to itself and
    repeated links change nothing.
    """
    a, b = links.columns
    links = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = None
    while True:
        found = links.agg(F.count(F.lit(1)),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
        links = staged(_small_star(_large_star(links)), "links")
