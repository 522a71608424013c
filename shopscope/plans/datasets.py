"""Cleaned, flattened and joined datasets that the analyses build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.config import resolve_as_of
from shopscope.operators.filters import recent_rows
from shopscope.operators.flatten import flatten_interactions, flatten_tickets
from shopscope.operators.lines import conform_archive, sales_lines, sales_with_history
from shopscope.sources.tables import read_table, table_path


def recent_orders(orders: DataFrame, as_of=None, lookback_days: int = 30,
                  exclude_future: bool = False) -> DataFrame:
    """Orders from midnight of ``as_of - lookback_days`` on, all four columns unchanged."""
    return recent_rows(orders, "order_date", resolve_as_of(as_of), lookback_days, exclude_future)


def recent_orders_job(spark: SparkSession, root: str, as_of=None, lookback_days: int = 30,
                      exclude_future: bool = False) -> DataFrame:
    return recent_orders(read_table(spark, root, "purchases"), resolve_as_of(as_of, spark),
                         lookback_days, exclude_future)


def flatten_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_interactions(read_table(spark, root, "campaign_engagement"))


def flatten_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_tickets(read_table(spark, root, "support_tickets"))


def sales_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_lines(read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines"),
                       read_table(spark, root, "products"))


def sales_with_history_job(spark: SparkSession, root: str) -> DataFrame:
    current = sales_lines(read_table(spark, root, "purchases"),
                          read_table(spark, root, "purchase_lines"),
                          read_table(spark, root, "products"))
    return sales_with_history(current, read_archive(spark, root))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived sales lines as stored; columns are matched by name afterwards."""
    return spark.read.parquet(table_path(root, "sales_archive"))


def archive_read_conformed_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_archive(read_archive(spark, root))


# DuckDB statements of the same results, used to test the jobs.
RECENT_ORDERS_SQL = """
SELECT * FROM purchases
WHERE order_date >= CAST(DATE '{as_of}' - INTERVAL 30 DAY AS TIMESTAMP)
"""

SALES_WITH_HISTORY_SQL = """
WITH u AS (
  SELECT o.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price,
         CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) AS sales_amount
  FROM purchase_lines l JOIN purchases o ON l.order_id = o.order_id
  WHERE l.product_id IN (SELECT product_id FROM products)
  UNION ALL
  SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, sales_amount
  FROM sales_archive)
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter
FROM u
"""

ARCHIVE_READ_CONFORMED_SQL = """
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, sales_amount
FROM sales_archive
"""
