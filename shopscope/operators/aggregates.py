"""Per-customer and per-period aggregates shared by several analyses.

Every aggregate here is algebraic (sums, counts, min, max), so Spark runs a
partial aggregate before the shuffle: a customer or product holding a large
share of the rows costs one pre-combined row per map partition, not a hot
reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import days_between, days_until


def customer_spend(orders: DataFrame, spend: str = "total_spent",
                   count: str = "total_orders", last: str | None = "last_purchase_date") -> DataFrame:
    """Per customer: sum of non-null amounts, number of orders and latest order time."""
    aggs = [F.sum("total_amount").alias(spend), F.count(F.lit(1)).alias(count)]
    if last:
        aggs.append(F.max("order_date").alias(last))
    return orders.groupBy("customer_id").agg(*aggs)


def order_cadence(orders: DataFrame, as_of: _dt.date) -> DataFrame:
    """Frequency, recency and mean gap between consecutive dated orders per customer.

    The mean of consecutive calendar-day gaps telescopes to
    ``days(first, last) / (dated orders - 1)``, so no per-customer sort or
    window is needed: one partial aggregate computes it.  Null customer ids
    form one group; undated orders count in ``total_orders`` only.
    """
    g = (orders.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.max("order_date").alias("last_order_date"),
              F.min("order_date").alias("first_order_date"),
              F.count("order_date").alias("dated_orders")))
    gap = F.when(F.col("dated_orders") >= 2,
                 days_between(F.col("last_order_date"), F.col("first_order_date")).cast("double")
                 / (F.col("dated_orders") - 1))
    return g.select(
        "customer_id", "total_orders", "last_order_date",
        days_until(as_of, F.col("last_order_date")).cast("int").alias("days_since_last_purchase"),
        gap.alias("avg_order_gap"))


def login_activity(logins: DataFrame) -> DataFrame:
    """Per non-null customer: distinct addresses exactly as stored and login rows."""
    return (logins.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("ip_address").alias("unique_ips"),
                 F.count(F.lit(1)).alias("total_attempts")))


def order_activity(orders: DataFrame) -> DataFrame:
    """Per non-null customer: number of orders and sum of non-null amounts."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("total_spent")))


def period_partials(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Additive sums per key: price sum and count, revenue, units.

    Keeping the price sum and count (not the mean) lets monthly partials roll
    up exactly into quarters and be merged with later batches.
    """
    return lines.groupBy(*keys).agg(
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_qt"))


def finish_period(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Mean price from exact sum and count; revenue and units as summed."""
    return partials.select(
        *keys,
        F.try_divide(F.col("price_sum").cast("double"), F.col("price_count")).alias("avg_unit_price"),
        F.col("total_sales").cast("decimal(33,2)").alias("total_sales"),
        F.col("total_qt").cast("bigint").alias("total_qt"))


def rollup_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate additive partials to coarser keys (for example months to quarters)."""
    return partials.groupBy(*keys).agg(
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.sum("total_sales").cast("decimal(33,2)").alias("total_sales"),
        F.sum("total_qt").alias("total_qt"))
