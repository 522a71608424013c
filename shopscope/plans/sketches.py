"""Approximate summaries for cheap screening at scale: quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.config import scratch_path
from shopscope.sources.tables import read_table


def order_value_quantiles(orders: DataFrame, customers: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per stored country.

    ``percentile_approx`` keeps a mergeable quantile sketch per country
    (rank error about 1/accuracy of the group), so a country holding a third
    of all orders still aggregates in parallel; the order count is exact.
    """
    j = (orders.filter(F.col("total_amount").isNotNull()).select("customer_id", "total_amount")
         .join(customers.select("customer_id", "country"), "customer_id", "left"))
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    g = j.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("country", "orders", *[F.col("_q")[i].cast("decimal(12,2)").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def daily_value_sketches(orders: DataFrame, customers: DataFrame, size: int = 800) -> DataFrame:
    """One quantile sketch of order values per stored country and day: country, order_day, orders, sketch.

    Sketches can be merged, so the quantiles of any period come from its days' sketches and the
    orders are never read again.  A sketch of this ``size`` takes a few kilobytes however many orders a
    day has, and ranks are right within 1%.  Values are kept in cents.
    """
    valued = (orders.filter("order_date IS NOT NULL AND total_amount IS NOT NULL")
              .select("customer_id", F.to_date("order_date").alias("order_day"), (F.col("total_amount") * 100).cast("bigint").alias("cents")))
    return (valued.join(customers.select("customer_id", "country"), "customer_id", "left").groupBy("country", "order_day")
            .agg(F.count("*").alias("orders"), F.kll_sketch_agg_bigint("cents", size).alias("sketch")))


def period_value_quantiles(sketches: DataFrame, period: Column) -> DataFrame:
    """Orders and the median, 90th and 99th percentile order value per country and ``period`` of the days."""
    merged = (sketches.groupBy("country", period.alias("period"))
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    return merged.select("country", "period", "orders", *(
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) / 100).cast("decimal(12,2)").alias(name)
        for name, rank in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))))


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines (repeats included), with line counts.

    One pass over the lines: a grouped count per product, pre-aggregated in
    every task so the best seller is not a hot reducer.  The total is the
    sum of those counts, taken by a window over the per-product rows (one
    row per distinct product id, so its size is bounded by the catalogue,
    not by the number of lines).  Counts are exact, which is within any
    approximation tolerance.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .filter(F.col("approx_lines") >= F.col("_total") * F.lit(share))
            .drop("_total"))


def approx_order_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return order_value_quantiles(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"))


def quarterly_order_values_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Order value quantiles per country and quarter from daily sketches, which are kept in ``store``."""
    store = store or scratch_path(spark, "value-sketches")
    daily_value_sketches(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers")).write.parquet(store)
    return period_value_quantiles(spark.read.parquet(store), F.trunc("order_day", "quarter"))


def heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_products(read_table(spark, root, "purchase_lines"))


# Exact heavy hitters; the approximate job must list these products with exact counts.
HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS approx_lines FROM purchase_lines
GROUP BY product_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM purchase_lines)
"""
