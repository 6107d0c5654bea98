"""Monthly figures over current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import staged


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", F.trunc("order_date", "month"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and returns per month, region and category, beside the
    revenue of the same month a year before. Nulls form groups; lines without a
    readable amount count as ``unpriced`` and add nothing to the sums."""
    amount = F.coalesce("sales", F.lit(0.0))
    months = (_with_month(lines).groupBy("month", "region", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(amount).alias("revenue"),
        F.sum(F.least(amount, F.lit(0.0))).alias("returned"),
        F.count_if(F.col("sales").isNull()).alias("unpriced")))
    month_no = F.year("month") * 12 + F.month("month")
    year_before = (Window.partitionBy("region", "category").orderBy(month_no)
                   .rangeBetween(-12, -12))
    before = F.when(F.col("month").isNotNull(), F.first("revenue").over(year_before))
    return months.withColumn("revenue_year_before", before)


def shipment_lead_times(lines: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, ship mode and region: the median,
    the 95th percentile and the longest, all exact, and the lines without both dates.

    Lines are first counted per lead time, so the running counts that the
    percentiles need are taken over few rows, however many lines a group has."""
    group = ["month", "ship_mode", "region"]
    days = F.datediff("ship_date", "order_date")
    counted = (_with_month(lines).withColumn("days", days).groupBy(*group, "days")
               .agg(F.count(F.lit(1)).alias("n")))
    dated = F.when(F.col("days").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*group)
    counted = counted.withColumns({
        "upto": F.sum(dated).over(whole.orderBy(F.col("days").asc_nulls_first())),
        "all": F.sum(dated).over(whole)})

    def percentile(share: int):
        reached = F.col("upto") * 100 >= F.col("all") * share
        return F.min(F.when(reached, F.col("days")))

    return counted.groupBy(*group).agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("undated"),
        percentile(50).alias("median_days"), percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that an order holds together, and how much more often than chance.

    ``lift`` compares the orders that hold both with what independent products would
    give. Orders are reduced to their distinct products first, and pairs are made within
    an order, so the work grows with the lines of the orders and not with the products.
    """
    held = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = staged(held.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")), "baskets")
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    every = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    return (pairs.join(orders.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(every)).select(
                "product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("baskets")
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
