"""Price trends: mean line price, revenue and units per product and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.aggregates import finish_period, period_partials, rollup_partials
from shopscope.operators.lines import sales_lines, sales_with_history, with_calendar
from shopscope.operators.ranking import top_k_per_group
from shopscope.sources.tables import read_table

MONTH_KEYS = ["product_id", "order_year", "order_month"]
QUARTER_KEYS = ["product_id", "order_year", "order_quarter"]


def monthly_partials(lines: DataFrame) -> DataFrame:
    """Additive monthly sums per product from priced sales lines."""
    return period_partials(with_calendar(lines).drop("order_quarter"), MONTH_KEYS)


def monthly_price_trends(orders: DataFrame, lines: DataFrame, products: DataFrame,
                         sort: bool = True) -> DataFrame:
    """Per product and calendar month: mean line price (unweighted), revenue, units.

    The mean is the exact decimal sum cast to double over the count of
    non-null prices.  Undated orders put their lines in a null month.
    """
    out = finish_period(monthly_partials(sales_lines(orders, lines, products)), MONTH_KEYS)
    return out.orderBy(*MONTH_KEYS) if sort else out


def quarterly_from_monthly(partials: DataFrame, sort: bool = True) -> DataFrame:
    """Quarterly trends rolled up from monthly partial sums (exact, not a mean of means)."""
    q = partials.withColumn("order_quarter", ((F.col("order_month") - 1) / 3 + 1).cast("int"))
    out = finish_period(rollup_partials(q, QUARTER_KEYS), QUARTER_KEYS)
    return out.orderBy(*QUARTER_KEYS) if sort else out


def quarterly_price_trends(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           sort: bool = True) -> DataFrame:
    """Per product and calendar quarter: mean line price, revenue, units."""
    priced = with_calendar(sales_lines(orders, lines, products))
    out = finish_period(period_partials(priced, QUARTER_KEYS), QUARTER_KEYS)
    return out.orderBy(*QUARTER_KEYS) if sort else out


def price_trends_with_history(orders: DataFrame, lines: DataFrame, products: DataFrame,
                              archive: DataFrame) -> DataFrame:
    """Monthly trends over current sales lines and the archive, matched by column name."""
    both = sales_with_history(sales_lines(orders, lines, products), archive)
    return finish_period(period_partials(both, MONTH_KEYS), MONTH_KEYS)


def _dated_monthly_sales(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    dated = sales_lines(orders.filter(F.col("order_date").isNotNull()), lines, products)
    return (with_calendar(dated).groupBy(*MONTH_KEYS)
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.sum("quantity").alias("total_qt"),
                 F.sum("unit_price").alias("price_sum"),
                 F.count("unit_price").alias("price_count")))


def _month_index(year: str = "order_year", month: str = "order_month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def price_change_alerts(orders: DataFrame, lines: DataFrame, products: DataFrame,
                        threshold: float = 0.10) -> DataFrame:
    """Product months whose mean price moved by more than ``threshold`` against the previous month.

    A window per product runs over its monthly totals, which hold at most one row per month, so
    the order lines are read and joined once.
    """
    by_month = Window.partitionBy("product_id").orderBy("month_index")
    m = (_dated_monthly_sales(orders, lines, products)
         .select("product_id", "order_year", "order_month",
                 F.try_divide(F.col("price_sum").cast("double"), F.col("price_count"))
                 .alias("avg_unit_price"))
         .withColumn("month_index", _month_index()))
    follows = F.lag("month_index").over(by_month) == F.col("month_index") - 1
    joined = (m.withColumn("prev_avg_unit_price", F.when(follows, F.lag("avg_unit_price").over(by_month)))
              .filter(F.col("avg_unit_price").isNotNull() & F.col("prev_avg_unit_price").isNotNull()))
    change = F.try_divide(F.col("avg_unit_price") - F.col("prev_avg_unit_price"),
                          F.col("prev_avg_unit_price"))
    return (joined.withColumn("change", change)
            .filter(F.abs(F.col("change")) > F.lit(float(threshold)))
            .select("product_id", "order_year", "order_month", "avg_unit_price",
                    "prev_avg_unit_price", "change"))


def yoy_product_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month: revenue against the same month a year earlier."""
    m = _dated_monthly_sales(orders, lines, products).select(
        *MONTH_KEYS, F.coalesce(F.col("total_sales"), F.lit(0).cast("decimal(33,2)"))
        .cast("decimal(33,2)").alias("total_sales"))
    by_year = Window.partitionBy("product_id", "order_month").orderBy("order_year")
    follows = F.lag("order_year").over(by_year) == F.col("order_year") - 1
    m = m.withColumn("prev_year_sales", F.when(follows, F.lag("total_sales").over(by_year)))
    growth = F.when(F.col("prev_year_sales") != 0,
                    F.col("total_sales").cast("double") / F.col("prev_year_sales").cast("double")
                    - F.lit(1.0))
    return m.select(*MONTH_KEYS, "total_sales", "prev_year_sales", growth.alias("growth"))


def top_products_per_month(orders: DataFrame, lines: DataFrame, products: DataFrame,
                           k: int = 10) -> DataFrame:
    """Per calendar month, the products with the highest revenue, ranks up to ``k`` with ties."""
    m = _dated_monthly_sales(orders, lines, products).select(
        "order_year", "order_month", "product_id",
        F.col("total_sales").cast("decimal(33,2)").alias("total_sales"),
        F.col("total_qt").cast("bigint").alias("total_qt"))
    return top_k_per_group(m, ["order_year", "order_month"], "total_sales", k, "sales_rank")


def category_sales_rollup(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines by category and year, with category totals and a grand total.

    One ROLLUP aggregate computes all three levels in a single shuffle;
    ``grouping_id`` tells a null produced by rolling up from a null value in
    the data.
    """
    # Product ids are unique in the catalogue, so the inner join that brings
    # the category is also the known-product check.
    priced = (lines.join(products.select("product_id", "category"), "product_id", "inner")
              .join(orders.select("order_id", "order_date"), "order_id", "inner")
              .withColumn("sales_amount", F.col("quantity") * F.col("unit_price")))
    g = (priced.withColumn("order_year", F.year("order_date"))
         .rollup("category", "order_year")
         .agg(F.sum("sales_amount").cast("decimal(33,2)").alias("total_sales"),
              F.sum("quantity").cast("bigint").alias("total_qt"),
              F.count(F.lit(1)).alias("lines"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "category_year").when(F.col("gid") == 1, "category")
             .otherwise("all"))
    return g.select(level.alias("level"), "category", "order_year", "total_sales", "total_qt",
                    "lines")


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines"),
            read_table(spark, root, "products"))


def monthly_price_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price trends from the tables under ``root``."""
    return monthly_price_trends(*_inputs(spark, root))


def quarterly_price_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly price trends from the tables under ``root``."""
    return quarterly_price_trends(*_inputs(spark, root))


def price_trends_with_history_job(spark: SparkSession, root: str) -> DataFrame:
    return price_trends_with_history(*_inputs(spark, root), read_table(spark, root, "sales_archive"))


def price_change_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_alerts(*_inputs(spark, root))


def yoy_product_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return yoy_product_revenue(*_inputs(spark, root))


def top_products_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_month(*_inputs(spark, root))


def category_sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return category_sales_rollup(*_inputs(spark, root))


# DuckDB statements of the same results, used to test the jobs.
SALES_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, l.product_id, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(23,2)) AS sales_amount
FROM purchase_lines l JOIN purchases o ON l.order_id = o.order_id
WHERE l.product_id IN (SELECT product_id FROM products)
"""


def _trend_sql(period: str, expr: str) -> str:
    return f"""
SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST({expr} AS INTEGER) AS {period},
       CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_unit_price,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_qt
FROM ({SALES_LINES_SQL}) s
GROUP BY ALL
ORDER BY product_id NULLS FIRST, order_year NULLS FIRST, {period} NULLS FIRST
"""


MONTHLY_PRICE_TRENDS_SQL = _trend_sql("order_month", "month(order_date)")
QUARTERLY_PRICE_TRENDS_SQL = _trend_sql("order_quarter", "quarter(order_date)")

PRICE_TRENDS_WITH_HISTORY_SQL = f"""
WITH u AS (
  SELECT product_id, order_date, quantity, unit_price, sales_amount FROM ({SALES_LINES_SQL}) s
  UNION ALL
  SELECT product_id, order_date, quantity, unit_price, sales_amount FROM sales_archive)
SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_unit_price,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_qt
FROM u GROUP BY ALL
"""

_DATED_MONTHLY_SQL = f"""
SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_qt,
       CAST(SUM(unit_price) AS DOUBLE) / COUNT(unit_price) AS avg_unit_price
FROM ({SALES_LINES_SQL}) s WHERE order_date IS NOT NULL GROUP BY ALL
"""

PRICE_CHANGE_ALERTS_SQL = f"""
WITH m AS ({_DATED_MONTHLY_SQL})
SELECT a.product_id, a.order_year, a.order_month, a.avg_unit_price,
       b.avg_unit_price AS prev_avg_unit_price,
       (a.avg_unit_price - b.avg_unit_price) / b.avg_unit_price AS change
FROM m a JOIN m b ON a.product_id = b.product_id
 AND a.order_year * 12 + a.order_month - 1 = b.order_year * 12 + b.order_month
WHERE a.avg_unit_price IS NOT NULL AND b.avg_unit_price IS NOT NULL AND b.avg_unit_price <> 0
  AND abs((a.avg_unit_price - b.avg_unit_price) / b.avg_unit_price) > 0.10
"""

YOY_PRODUCT_REVENUE_SQL = f"""
WITH m AS (SELECT product_id, order_year, order_month,
                  CAST(COALESCE(total_sales, 0) AS DECIMAL(33,2)) AS total_sales
           FROM ({_DATED_MONTHLY_SQL}) x)
SELECT a.product_id, a.order_year, a.order_month, a.total_sales, b.total_sales AS prev_year_sales,
       CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales AS DOUBLE) / CAST(b.total_sales AS DOUBLE) - 1 END
         AS growth
FROM m a LEFT JOIN m b ON a.product_id = b.product_id AND a.order_month = b.order_month
 AND a.order_year = b.order_year + 1
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH r AS (SELECT order_year, order_month, product_id, total_sales, total_qt,
                  CAST(RANK() OVER (PARTITION BY order_year, order_month
                                    ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
           FROM ({_DATED_MONTHLY_SQL}) x)
SELECT * FROM r WHERE sales_rank <= 10
"""

CATEGORY_SALES_ROLLUP_SQL = f"""
WITH s AS (SELECT p.category, CAST(year(s.order_date) AS INTEGER) AS order_year, s.quantity,
                  s.sales_amount
           FROM ({SALES_LINES_SQL}) s JOIN products p ON s.product_id = p.product_id)
SELECT CASE GROUPING(category, order_year) WHEN 0 THEN 'category_year' WHEN 1 THEN 'category'
            ELSE 'all' END AS level,
       category, order_year, CAST(SUM(sales_amount) AS DECIMAL(33,2)) AS total_sales,
       CAST(SUM(quantity) AS BIGINT) AS total_qt, CAST(COUNT(*) AS BIGINT) AS lines
FROM s GROUP BY ROLLUP (category, order_year)
"""
