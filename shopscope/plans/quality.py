"""Data-quality reports: rule checks, unreadable values, orphans and repeats.

Each report keeps whole rows and counts; nothing is sampled or capped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.config import checkpoint_root, scratch_path
from shopscope.functions.dates import parse_document_time
from shopscope.schemas import PURCHASES
from shopscope.sources.tables import read_table, table_path

# Order rules in the order their names appear in ``reasons``.
ORDER_RULES = ("null_customer", "unknown_customer", "null_date", "null_amount", "negative_amount")


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with ``reasons``: the names of the rules it fails (empty when clean).

    Orders dated after the as-of date are not failures.  The known-customer
    test is an outer join on the customer key; Spark's adaptive skew handling
    splits the partition of a customer holding a large share of orders.
    """
    known = customers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    j = orders.join(known, "customer_id", "left")
    checks = [
        (F.col("customer_id").isNull(), "null_customer"),
        (F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown_customer"),
        (F.col("order_date").isNull(), "null_date"),
        (F.col("total_amount").isNull(), "null_amount"),
        (F.col("total_amount") < 0, "negative_amount"),
    ]
    flags = F.array(*[F.when(c, F.lit(name)) for c, name in checks])
    return j.select("order_id", "customer_id", "order_date", "total_amount",
                    F.filter(flags, lambda x: x.isNotNull()).alias("reasons"))


def quarantined_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders failing at least one rule, with their reasons."""
    return validate_orders(orders, customers).filter(F.size("reasons") > 0)


def clean_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders passing every rule, with the four order columns."""
    return (validate_orders(orders, customers).filter(F.size("reasons") == 0)
            .drop("reasons"))


def rule_counts(validated: DataFrame) -> DataFrame:
    """How many orders fail each rule (an order failing two rules counts under both)."""
    return (validated.select(F.explode("reasons").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("orders")))


def write_validation(orders: DataFrame, customers: DataFrame, clean_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write clean and quarantined orders to their own Parquet tables; return rule counts.

    The validated orders are checkpointed once so both writes and the counts
    read one computed result instead of re-running the join.
    """
    checkpoint_root(orders.sparkSession)
    validated = validate_orders(orders, customers).checkpoint(eager=True)
    validated.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    validated.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    return rule_counts(validated)


def document_time_audit(campaigns: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per document time field: values, null values and non-null values that cannot be read."""
    def audited(field: str, texts: DataFrame) -> DataFrame:
        # Without grouping there is always one row, also for a field without values.
        return texts.agg(F.lit(field).alias("field"), F.count(F.lit(1)).alias("total_values"),
                         F.count_if(F.col("text").isNull()).alias("null_values"),
                         F.count_if(F.col("text").isNotNull()
                                    & parse_document_time(F.col("text")).isNull()).alias("unreadable"))
    return (audited("interactions.Timestamp", campaigns.select(F.explode("Interactions.Timestamp").alias("text")))
            .unionByName(audited("tickets.Timestamp", tickets.select(F.col("Timestamp").alias("text")))))


def orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product is unknown, flagged with which one."""
    o = orders.select("order_id", F.lit(True).alias("_order"))
    p = products.select("product_id", F.lit(True).alias("_product")).dropDuplicates(["product_id"])
    j = lines.join(p, "product_id", "left").join(o, "order_id", "left")
    return (j.select("order_id", "product_id", "quantity", "unit_price",
                     F.col("_order").isNull().alias("unknown_order"),
                     F.col("_product").isNull().alias("unknown_product"))
            .filter(F.col("unknown_order") | F.col("unknown_product")))


def unsold_products(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Catalogue products on no line of a known order.

    Sold product ids are reduced to distinct ids before the anti-join, so a
    best-selling product costs one row, not a tenth of all lines.
    """
    sold = (lines.select("order_id", "product_id")
            .join(orders.select("order_id"), "order_id", "left_semi")
            .select("product_id").distinct())
    return products.select("product_id", "product_name", "category").join(sold, "product_id",
                                                                           "left_anti")


def archive_consistency(archive: DataFrame) -> DataFrame:
    """Archive rows whose amount or calendar parts disagree with their own values."""
    amount_bad = ~(F.col("sales_amount").eqNullSafe(F.col("quantity") * F.col("unit_price")))
    period_bad = (~F.col("order_year").eqNullSafe(F.year("order_date"))
                  | ~F.col("order_month").eqNullSafe(F.month("order_date")))
    failed = F.filter(F.array(F.when(amount_bad, F.lit("amount")), F.when(period_bad, F.lit("period"))),
                      lambda x: x.isNotNull())
    return (archive.select("order_id", "product_id", "order_date", "sales_amount",
                           failed.alias("failed"))
            .filter(F.size("failed") > 0))


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal) and repeats of one table, in one aggregate pass."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(F.lit(name).alias("table_name"),
                       F.sum("_copies").cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")).select(
        "table_name", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0).cast("bigint")) - F.col("distinct_rows"))
        .alias("repeated_rows"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact-repeat counts for each keyless table."""
    return reduce(DataFrame.unionByName, [repeat_counts(df, n) for n, df in tables.items()])


def orders_validation_quarantine_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write clean orders, quarantined orders and the counts per rule; return the quarantined orders.

    The three tables go to ``clean``, ``quarantined`` and ``rule_counts`` below ``output_root``
    (default: a new scratch folder).
    """
    out = output_root or scratch_path(spark, "order-validation")
    counts = write_validation(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"),
                              f"{out}/clean", f"{out}/quarantined")
    counts.write.mode("overwrite").parquet(f"{out}/rule_counts")
    return spark.read.schema(f"{PURCHASES}, reasons ARRAY<STRING>").parquet(f"{out}/quarantined")


def document_time_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return document_time_audit(read_table(spark, root, "campaign_engagement"),
                               read_table(spark, root, "support_tickets"))


def orphan_lines_report_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_lines(read_table(spark, root, "purchase_lines"), read_table(spark, root, "purchases"),
                        read_table(spark, root, "products"))


def unsold_products_job(spark: SparkSession, root: str) -> DataFrame:
    return unsold_products(read_table(spark, root, "products"), read_table(spark, root, "purchase_lines"),
                           read_table(spark, root, "purchases"))


def archive_consistency_check_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_consistency(spark.read.parquet(table_path(root, "sales_archive")))


def duplicate_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_report({n: read_table(spark, root, n)
                                  for n in ("purchase_lines", "login_history", "sales_archive")})


# DuckDB statements of the same results, used to test the jobs.
ORDERS_VALIDATION_QUARANTINE_SQL = """
WITH v AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
         list_filter([CASE WHEN o.customer_id IS NULL THEN 'null_customer' END,
                      CASE WHEN o.customer_id IS NOT NULL AND s.customer_id IS NULL
                           THEN 'unknown_customer' END,
                      CASE WHEN o.order_date IS NULL THEN 'null_date' END,
                      CASE WHEN o.total_amount IS NULL THEN 'null_amount' END,
                      CASE WHEN o.total_amount < 0 THEN 'negative_amount' END], lambda x: x IS NOT NULL)
           AS reasons
  FROM purchases o LEFT JOIN shoppers s ON o.customer_id = s.customer_id)
SELECT * FROM v WHERE len(reasons) > 0
"""

_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}))?(?:Z|[+-]\d{2}:?\d{2})?$"

DOCUMENT_TIME_AUDIT_SQL = f"""
WITH v AS (
  SELECT 'interactions.Timestamp' AS field, UNNEST(Interactions).Timestamp AS text
  FROM campaign_engagement
  UNION ALL SELECT 'tickets.Timestamp', Timestamp FROM support_tickets)
SELECT field, CAST(COUNT(*) AS BIGINT) AS total_values,
       CAST(COUNT(*) FILTER (WHERE text IS NULL) AS BIGINT) AS null_values,
       CAST(COUNT(*) FILTER (WHERE text IS NOT NULL AND (NOT regexp_matches(text, '{_PATTERN}')
         OR try_strptime(regexp_extract(text, '{_PATTERN}', 1) || ' ' ||
              COALESCE(NULLIF(regexp_extract(text, '{_PATTERN}', 2), ''), '00:00:00'),
              '%Y-%m-%d %H:%M:%S') IS NULL)) AS BIGINT) AS unreadable
FROM v GROUP BY field
"""

ORPHAN_LINES_REPORT_SQL = """
SELECT l.order_id, l.product_id, l.quantity, l.unit_price,
       l.order_id NOT IN (SELECT order_id FROM purchases) AS unknown_order,
       l.product_id NOT IN (SELECT product_id FROM products) AS unknown_product
FROM purchase_lines l
WHERE l.order_id NOT IN (SELECT order_id FROM purchases)
   OR l.product_id NOT IN (SELECT product_id FROM products)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category FROM products
WHERE product_id NOT IN (SELECT l.product_id FROM purchase_lines l
                         JOIN purchases o ON l.order_id = o.order_id)
"""

ARCHIVE_CONSISTENCY_CHECK_SQL = """
WITH v AS (
  SELECT order_id, product_id, order_date, sales_amount,
         list_filter([CASE WHEN sales_amount IS DISTINCT FROM quantity * unit_price THEN 'amount' END,
                      CASE WHEN order_year IS DISTINCT FROM year(order_date)
                             OR order_month IS DISTINCT FROM month(order_date) THEN 'period' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM sales_archive)
SELECT * FROM v WHERE len(failed) > 0
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH c AS (
  SELECT 'purchase_lines' AS table_name, (SELECT COUNT(*) FROM purchase_lines) AS rows,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_lines)) AS distinct_rows
  UNION ALL
  SELECT 'login_history', (SELECT COUNT(*) FROM login_history),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM login_history))
  UNION ALL
  SELECT 'sales_archive', (SELECT COUNT(*) FROM sales_archive),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_archive)))
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM c
"""


# Declarative rules: (table, rule name, kind, column or SQL condition).
# "complete": the column is not null; "unique": no non-null value of the
# column (or comma-separated columns) appears twice; "valid": the SQL
# condition holds (rows where it is null are not counted as failing).
IPV4 = r"^(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
IPV6 = r"^[0-9a-fA-F:]*:[0-9a-fA-F:]*$"
DEFAULT_RULES = (
    ("shoppers", "customer_id_complete", "complete", "customer_id"),
    ("shoppers", "customer_id_unique", "unique", "customer_id"),
    ("shoppers", "email_complete", "complete", "email"),
    ("shoppers", "country_trimmed", "valid", "country = trim(country)"),
    ("purchases", "order_id_complete", "complete", "order_id"),
    ("purchases", "order_id_unique", "unique", "order_id"),
    ("purchases", "customer_id_complete", "complete", "customer_id"),
    ("purchases", "order_date_complete", "complete", "order_date"),
    ("purchases", "amount_not_negative", "valid", "total_amount >= 0"),
    ("purchase_lines", "quantity_positive", "valid", "quantity > 0"),
    ("purchase_lines", "price_not_negative", "valid", "unit_price >= 0"),
    ("products", "product_id_unique", "unique", "product_id"),
    ("products", "category_complete", "complete", "category"),
    ("login_history", "customer_id_complete", "complete", "customer_id"),
    ("login_history", "address_well_formed", "valid",
     f"trim(ip_address) RLIKE '{IPV4}' OR trim(ip_address) RLIKE '{IPV6}'"),
    ("campaign_engagement", "document_key_unique", "unique", "CustomerID,CampaignID"),
    ("support_tickets", "ticket_id_unique", "unique", "TicketID"),
    ("support_tickets", "issue_complete", "complete", "Issue"),
    ("sales_archive", "amount_consistent", "valid", "sales_amount = quantity * unit_price"),
)

RULE_REPORT = "table_name STRING, rule STRING, rows_checked BIGINT, failing_rows BIGINT, passed BOOLEAN"


def evaluate_rules(tables: dict[str, DataFrame], rules=DEFAULT_RULES) -> DataFrame:
    """Failing-row counts per table and rule.

    Completeness and validity rules of one table are counted together in a
    single aggregate pass; each uniqueness rule is one grouped count of its
    key (pre-aggregated per task), counting every row whose key repeats.
    """
    parts = []
    for name, df in tables.items():
        mine = [r for r in rules if r[0] == name]
        row_rules = [r for r in mine if r[2] in ("complete", "valid")]
        if row_rules:
            aggs = [F.count(F.lit(1)).alias("_rows")]
            for _, rule, kind, spec in row_rules:
                bad = F.col(spec).isNull() if kind == "complete" else ~F.expr(spec)
                aggs.append(F.count_if(bad).alias(rule))
            wide = df.agg(*aggs)
            parts.append(wide.select(F.explode(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                         F.col("_rows").alias("rows_checked"), F.col(rule).alias("failing_rows"))
                for _, rule, _, _ in row_rules])).alias("r")).select("r.*"))
        for _, rule, _, spec in [r for r in mine if r[2] == "unique"]:
            keys = [k.strip() for k in spec.split(",")]
            counts = (df.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
                      .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
            parts.append(counts.agg(
                F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
                F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                .alias("failing_rows")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def data_quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({r[0] for r in DEFAULT_RULES})
    return evaluate_rules({n: read_table(spark, root, n) for n in names})


def _duck_rule(table: str, rule: str, failing: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(COUNT(*) AS BIGINT) AS rows_checked, "
            f"CAST(COUNT(*) FILTER (WHERE {failing}) AS BIGINT) AS failing_rows FROM {table}")


def _duck_unique(table: str, rule: str, keys: str) -> str:
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys.split(","))
    return (f"SELECT '{table}', '{rule}', CAST(COALESCE(SUM(n), 0) AS BIGINT), "
            f"CAST(COALESCE(SUM(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) "
            f"FROM (SELECT COUNT(*) AS n FROM {table} WHERE {nonnull} GROUP BY {keys})")


# DuckDB statement of the default rules report, used to test the job.
DATA_QUALITY_RULES_SQL = "SELECT *, failing_rows = 0 AS passed FROM (\n" + "\nUNION ALL\n".join([
    _duck_rule("shoppers", "customer_id_complete", "customer_id IS NULL"),
    _duck_unique("shoppers", "customer_id_unique", "customer_id"),
    _duck_rule("shoppers", "email_complete", "email IS NULL"),
    _duck_rule("shoppers", "country_trimmed", "country <> trim(country)"),
    _duck_rule("purchases", "order_id_complete", "order_id IS NULL"),
    _duck_unique("purchases", "order_id_unique", "order_id"),
    _duck_rule("purchases", "customer_id_complete", "customer_id IS NULL"),
    _duck_rule("purchases", "order_date_complete", "order_date IS NULL"),
    _duck_rule("purchases", "amount_not_negative", "total_amount < 0"),
    _duck_rule("purchase_lines", "quantity_positive", "quantity <= 0"),
    _duck_rule("purchase_lines", "price_not_negative", "unit_price < 0"),
    _duck_unique("products", "product_id_unique", "product_id"),
    _duck_rule("products", "category_complete", "category IS NULL"),
    _duck_rule("login_history", "customer_id_complete", "customer_id IS NULL"),
    _duck_rule("login_history", "address_well_formed",
               f"NOT (regexp_matches(trim(ip_address), '{IPV4}') "
               f"OR regexp_matches(trim(ip_address), '{IPV6}'))"),
    _duck_unique("campaign_engagement", "document_key_unique", "CustomerID,CampaignID"),
    _duck_unique("support_tickets", "ticket_id_unique", "TicketID"),
    _duck_rule("support_tickets", "issue_complete", "Issue IS NULL"),
    _duck_rule("sales_archive", "amount_consistent", "sales_amount <> quantity * unit_price"),
]) + "\n) r"
