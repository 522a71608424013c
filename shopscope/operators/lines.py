"""Sales lines: order lines priced and joined to their orders, plus the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALES_LINE_COLUMNS = ("order_id", "customer_id", "order_date", "product_id", "quantity",
                      "unit_price", "sales_amount")


def known_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order exists and whose product is listed, with the order's columns.

    The product check is a semi-join, so a product listed twice never doubles a
    line.  The product side is a bounded catalogue; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    listed = lines.join(products.select("product_id"), "product_id", "left_semi")
    return listed.join(orders.select("order_id", "customer_id", "order_date"), "order_id", "inner")


def sales_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Known lines priced as quantity x unit price (exact decimal, null if either is null)."""
    return (known_lines(lines, orders, products)
            .select("order_id", "customer_id", "order_date", "product_id", "quantity",
                    "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("sales_amount")))


def conform_archive(archive: DataFrame) -> DataFrame:
    """Archive rows matched by name to the seven sales-line columns.

    Stored year and month are dropped (they are derived again where needed),
    extra columns are ignored and a missing column becomes null.
    """
    present = set(archive.columns)
    types = {"order_id": "bigint", "customer_id": "bigint", "order_date": "timestamp_ntz",
             "product_id": "bigint", "quantity": "int", "unit_price": "decimal(12,2)",
             "sales_amount": "decimal(23,2)"}
    return archive.select([
        (F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c)
        for c, t in types.items()])


def with_calendar(df: DataFrame, time_col: str = "order_date") -> DataFrame:
    """Append order_year, order_month and order_quarter derived from ``time_col``."""
    t = F.col(time_col)
    return df.withColumns({"order_year": F.year(t), "order_month": F.month(t),
                           "order_quarter": F.quarter(t)})


def sales_with_history(current: DataFrame, archive: DataFrame) -> DataFrame:
    """Current sales lines followed by conformed archive rows, duplicates kept."""
    both = current.select(*SALES_LINE_COLUMNS).unionByName(conform_archive(archive))
    return with_calendar(both)
