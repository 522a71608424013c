"""Customer spend and monthly price trends kept current from batches of new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import merge
from shopscope.operators.aggregates import finish_period
from shopscope.operators.lines import sales_lines
from shopscope.plans.pricing import MONTH_KEYS, monthly_partials

SPEND_PARTIALS = ("customer_id BIGINT, total_orders BIGINT, total_spent DECIMAL(22,2), "
                  "first_order_date TIMESTAMP_NTZ, last_order_date TIMESTAMP_NTZ")
SPEND_COMBINE = {"total_orders": "sum", "total_spent": "sum", "first_order_date": "min",
                 "last_order_date": "max"}
TREND_PARTIALS = ("product_id BIGINT, order_year INT, order_month INT, price_sum DECIMAL(22,2), "
                  "price_count BIGINT, total_sales DECIMAL(33,2), total_qt BIGINT")
TREND_COMBINE = {"price_sum": "sum", "price_count": "sum", "total_sales": "sum", "total_qt": "sum"}


def spend_partials(orders: DataFrame) -> DataFrame:
    """Per customer in one batch: orders, spend, first and last order time."""
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_spent"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


COMPACT_EVERY = 50


def merge_spend_batch(spark: SparkSession, target: str, batch_id: int, orders: DataFrame,
                      compact_every: int | None = COMPACT_EVERY) -> bool:
    """Merge one batch of new orders into the customer spend table (skipped if applied).

    After ``compact_every`` pending batches they are folded into a new base,
    which keeps reads of the current table to one base and a few batches.
    """
    applied = merge.apply_batch(spark, target, batch_id, spend_partials(orders))
    if compact_every and merge.pending_batches(spark, target) >= compact_every:
        merge.compact(spark, target, SPEND_PARTIALS, ["customer_id"], SPEND_COMBINE)
    return applied


def customer_spend_table(spark: SparkSession, target: str) -> DataFrame:
    """Current customer spend: one row per customer id (null ids as one row)."""
    m = merge.merged(spark, target, SPEND_PARTIALS, ["customer_id"], SPEND_COMBINE)
    return m.select("customer_id", F.col("total_orders").cast("bigint").alias("total_orders"),
                    F.col("total_spent").cast("decimal(22,2)").alias("total_spent"),
                    "first_order_date", "last_order_date")


def merge_trends_batch(spark: SparkSession, target: str, batch_id: int, orders: DataFrame,
                       lines: DataFrame, products: DataFrame,
                       compact_every: int | None = COMPACT_EVERY) -> bool:
    """Merge one batch of orders and their lines into the monthly trends (skipped if applied).

    Only the product months the batch touches are written; the mean price
    stays exact because the price sum and count are kept, not the mean.
    After ``compact_every`` pending batches they are folded into a new base.
    """
    partials = monthly_partials(sales_lines(orders, lines, products))
    applied = merge.apply_batch(spark, target, batch_id, partials)
    if compact_every and merge.pending_batches(spark, target) >= compact_every:
        merge.compact(spark, target, TREND_PARTIALS, MONTH_KEYS, TREND_COMBINE)
    return applied


def monthly_trends_table(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly price trends from the merged partial sums."""
    m = merge.merged(spark, target, TREND_PARTIALS, MONTH_KEYS, TREND_COMBINE)
    return finish_period(m, MONTH_KEYS)
