"""Customer-level analytics: overview, RFM scores, cohorts, revenue by country."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.config import checkpoint_root, resolve_as_of
from shopscope.functions.dates import days_between, days_until, is_recent
from shopscope.operators.filters import recent_rows
from shopscope.operators.flatten import flatten_interactions, flatten_tickets
from shopscope.operators.ranking import order_statistics_many, quantile_score
from shopscope.plans.engagement import OMNICHANNEL_PROFILE_SQL
from shopscope.plans.fraud import suspicious_logins
from shopscope.sources.tables import read_table


def customer_overview(customers: DataFrame, orders: DataFrame, logins: DataFrame,
                      campaigns: DataFrame, tickets: DataFrame, as_of=None,
                      gap_multiplier: float = 2.0, fraud_days: int = 30, engagement_days: int = 90,
                      max_ips: int = 3, max_attempts: int = 10, max_spend: float = 5000,
                      max_orders: int = 5) -> DataFrame:
    """One row per customer record: attributes, lifetime orders, churn and fraud flags, engagement.

    The orders table is read once: a single conditional aggregate gives the
    lifetime figures, the churn inputs and the 30-day order signal.  Logins
    give the 30-day login signal; interactions and tickets give the 90-day
    engagement counts in one union-aggregate.  Every side is keyed by
    customer id, so the left joins line up on the same hash partitioning.
    """
    as_of = resolve_as_of(as_of)
    recent_orders = is_recent("order_date", as_of, fraud_days)
    life = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lifetime_orders"),
                 F.sum("total_amount").alias("lifetime_spent"),
                 F.max("order_date").alias("last_order_date"),
                 F.min("order_date").alias("_first"),
                 F.count("order_date").alias("_dated"),
                 F.count_if(recent_orders).alias("_recent_orders"),
                 F.sum(F.when(recent_orders, F.col("total_amount"))).alias("_recent_spend")))
    gap = F.when(F.col("_dated") >= 2, days_between(F.col("last_order_date"), F.col("_first"))
                 .cast("double") / (F.col("_dated") - 1))
    life = life.withColumns({
        "_churn": days_until(as_of, F.col("last_order_date")) > gap * F.lit(float(gap_multiplier)),
        "_order_signal": (F.col("_recent_spend") > F.lit(max_spend))
        | (F.col("_recent_orders") > max_orders)})
    login_signal = (suspicious_logins(logins, as_of, fraud_days, max_ips, max_attempts)
                    .select("customer_id", F.lit(True).alias("_login_signal")))
    engaged = engagement_counts(campaigns, tickets, as_of, engagement_days)
    zero = F.lit(0).cast("bigint")
    return (customers.select("customer_id", "country", "first_name", "email")
            .join(life, "customer_id", "left")
            .join(login_signal, "customer_id", "left")
            .join(engaged, "customer_id", "left")
            .select("customer_id", "country", "first_name", "email",
                    F.coalesce("lifetime_orders", zero).alias("lifetime_orders"),
                    F.coalesce("lifetime_spent", F.lit(0).cast("decimal(22,2)")).alias("lifetime_spent"),
                    "last_order_date",
                    F.coalesce("_churn", F.lit(False)).alias("churn_flag"),
                    F.coalesce(F.col("_order_signal") & F.col("_login_signal"), F.lit(False))
                    .alias("fraud_flag"),
                    F.coalesce("emails_opened", zero).alias("emails_opened"),
                    F.coalesce("ad_clicks", zero).alias("ad_clicks"),
                    F.coalesce("open_ticket", zero).alias("open_ticket")))


def engagement_counts(campaigns: DataFrame, tickets: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Recent email opens, ad clicks and open tickets per customer, from one union-aggregate."""
    inter = recent_rows(flatten_interactions(campaigns), "event_time", as_of, days)
    ch, act = F.col("channel"), F.col("action")
    a = inter.select("customer_id",
                     F.when((ch == "Email") & (act == "Opened"), 1).otherwise(0).alias("emails_opened"),
                     F.when(ch.isin("Web", "App") & (act == "Clicked"), 1).otherwise(0).alias("ad_clicks"),
                     F.lit(0).alias("open_ticket"))
    t = recent_rows(flatten_tickets(tickets), "event_time", as_of, days).select(
        "customer_id", F.lit(0).alias("emails_opened"), F.lit(0).alias("ad_clicks"),
        F.when(F.col("status") == "Open", 1).otherwise(0).alias("open_ticket"))
    return (a.unionByName(t).groupBy("customer_id")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("emails_opened", "ad_clicks", "open_ticket")]))


def rfm_scores(orders: DataFrame, as_of=None, quantiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary value with 1-``quantiles`` scores from their rank.

    A score is ``1 + floor(q * (rank - 1) / n)`` with ties sharing the lowest
    rank.  It only changes at ``q - 1`` cut values per metric, so the exact
    cut values are found in parallel (see ``order_statistics``) and each score
    is a comparison with literals: no global window over all customers.
    """
    as_of = resolve_as_of(as_of)
    checkpoint_root(orders.sparkSession)
    base = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("total_amount").alias("monetary"))
            .select("customer_id", days_until(as_of, F.col("_last")).cast("int").alias("recency_days"),
                    "frequency",
                    F.coalesce("monetary", F.lit(0).cast("decimal(22,2)")).alias("monetary"))
            .withColumn("_recent", -F.col("recency_days"))
            .checkpoint(eager=True))
    n = base.count()
    ks = [math.ceil(s * n / quantiles) for s in range(1, quantiles)]
    cuts = order_statistics_many(base, {"_recent": ks, "frequency": ks, "monetary": ks})
    scores = {metric: quantile_score(key, cuts[key])
              for metric, key in (("r_score", "_recent"), ("f_score", "frequency"), ("m_score", "monetary"))}
    out = base.select("customer_id", "recency_days", "frequency", "monetary",
                      *[v.alias(k) for k, v in scores.items()])
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                          F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order monthly cohort ordering again in each later month.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with many orders costs at most one row per month; the cohort
    month is a window over those few rows per customer.
    """
    months = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    with_cohort = months.withColumn("cohort_month", F.min("month").over(
        Window.partitionBy("customer_id")))
    offset = (F.months_between("month", "cohort_month")).cast("int")
    active = (with_cohort.groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = active.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def country_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and active customers per stored country and calendar month.

    Orders are pre-aggregated per (customer, month) before the join with
    customers, so the join sees at most one row per customer and month.
    """
    per_customer = (orders.filter(F.col("order_date").isNotNull())
                    .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_rev")))
    j = per_customer.join(customers.select("customer_id", "country"), "customer_id", "left")
    return (j.groupBy("country", "month")
            .agg(F.sum("_orders").cast("bigint").alias("orders"),
                 F.sum("_rev").cast("decimal(22,2)").alias("revenue"),
                 F.count("customer_id").alias("customers")))


def duplicate_shopper_emails(customers: DataFrame) -> DataFrame:
    """Emails, trimmed and lower-cased, held by two or more customer records."""
    norm = F.lower(F.trim(F.col("email")))
    return (customers.filter(F.col("email").isNotNull())
            .groupBy(norm.alias("email"))
            .agg(F.count("customer_id").alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                 F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") >= 2).drop("_rows"))


def customer_overview_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return customer_overview(*[read_table(spark, root, n) for n in (
        "shoppers", "purchases", "login_history", "campaign_engagement", "support_tickets")],
        as_of=resolve_as_of(as_of, spark))


def rfm_scores_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rfm_scores(read_table(spark, root, "purchases"), resolve_as_of(as_of, spark))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "purchases"))


def country_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return country_monthly_revenue(read_table(spark, root, "purchases"),
                                   read_table(spark, root, "shoppers"))


def duplicate_shopper_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_shopper_emails(read_table(spark, root, "shoppers"))


# DuckDB statements of the same results, used to test the jobs.
RFM_SCORES_SQL = """
WITH b AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days,
         CAST(COUNT(*) AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS monetary
  FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
r AS (
  SELECT *, COUNT(*) OVER () AS n,
         RANK() OVER (ORDER BY recency_days DESC) AS rr,
         RANK() OVER (ORDER BY frequency) AS fr,
         RANK() OVER (ORDER BY monetary) AS mr
  FROM b),
s AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
  FROM r)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
a AS (SELECT cohort_month,
             CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
             CAST(COUNT(*) AS BIGINT) AS active_customers
      FROM c GROUP BY ALL)
SELECT a.cohort_month, a.month_offset, s.active_customers AS cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.active_customers AS retention
FROM a JOIN a s ON a.cohort_month = s.cohort_month AND s.month_offset = 0
"""

COUNTRY_MONTHLY_REVENUE_SQL = """
SELECT s.country, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(o.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS customers
FROM purchases o LEFT JOIN shoppers s ON o.customer_id = s.customer_id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_SHOPPER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, CAST(COUNT(customer_id) AS BIGINT) AS customers,
       list_sort(list(customer_id)) AS customer_ids
FROM shoppers WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""


# The 90-day profile inside the overview is the omnichannel profile's own statement.
CUSTOMER_OVERVIEW_SQL = """
WITH life AS (
  SELECT customer_id, COUNT(*) AS lifetime_orders, SUM(total_amount) AS lifetime_spent,
         MAX(order_date) AS last_order_date,
         date_diff('day', CAST(MAX(order_date) AS DATE), DATE '{as_of}') >
           2.0 * CASE WHEN COUNT(order_date) >= 2 THEN
             CAST(date_diff('day', CAST(MIN(order_date) AS DATE), CAST(MAX(order_date) AS DATE)) AS DOUBLE)
             / (COUNT(order_date) - 1) END AS churn
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id),
lg AS (
  SELECT customer_id FROM login_history
  WHERE customer_id IS NOT NULL AND login_date >= CAST(DATE '{as_of}' - INTERVAL 30 DAY AS TIMESTAMP)
  GROUP BY customer_id HAVING COUNT(DISTINCT ip_address) > 3 OR COUNT(*) > 10),
od AS (
  SELECT customer_id FROM purchases
  WHERE customer_id IS NOT NULL AND order_date >= CAST(DATE '{as_of}' - INTERVAL 30 DAY AS TIMESTAMP)
  GROUP BY customer_id HAVING SUM(total_amount) > 5000 OR COUNT(*) > 5),
prof AS ({profile})
SELECT s.customer_id, s.country, s.first_name, s.email,
       CAST(COALESCE(l.lifetime_orders, 0) AS BIGINT) AS lifetime_orders,
       CAST(COALESCE(l.lifetime_spent, 0) AS DECIMAL(22,2)) AS lifetime_spent,
       l.last_order_date,
       COALESCE(l.churn, FALSE) AS churn_flag,
       (s.customer_id IN (SELECT customer_id FROM lg) AND s.customer_id IN (SELECT customer_id FROM od))
         AS fraud_flag,
       CAST(COALESCE(p.emails_opened, 0) AS BIGINT) AS emails_opened,
       CAST(COALESCE(p.ad_clicks, 0) AS BIGINT) AS ad_clicks,
       CAST(COALESCE(p.open_ticket, 0) AS BIGINT) AS open_ticket
FROM shoppers s LEFT JOIN life l ON s.customer_id = l.customer_id
LEFT JOIN prof p ON s.customer_id = p.customer_id
""".replace("{profile}", OMNICHANNEL_PROFILE_SQL.replace("ORDER BY total_spent DESC, customer_id NULLS LAST", ""))
