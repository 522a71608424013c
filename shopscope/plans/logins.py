"""Login analytics: shared addresses, first use, bursts, sessions and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.config import resolve_as_of
from shopscope.functions.dates import is_recent
from shopscope.operators.graph import connected_components
from shopscope.operators.sequence import busiest_span, session_starts
from shopscope.sources.tables import read_table


def normalised_ip(col: str = "ip_address") -> F.Column:
    """An address with surrounding blanks removed and letters lower-cased."""
    return F.lower(F.trim(F.col(col)))


def shared_ip_addresses(logins: DataFrame, min_customers: int = 3) -> DataFrame:
    """Normalised addresses used by at least ``min_customers`` distinct customers."""
    return (logins.filter(F.col("customer_id").isNotNull() & F.col("ip_address").isNotNull())
            .groupBy(normalised_ip().alias("ip_address"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.min("login_date").alias("first_seen"),
                 F.max("login_date").alias("last_seen"))
            .filter(F.col("customers") >= min_customers))


def customer_ip_first_seen(logins: DataFrame, as_of=None, window_days: int = 30) -> DataFrame:
    """Per customer and normalised address: first and last use, logins, and whether new."""
    as_of = resolve_as_of(as_of)
    g = (logins.filter(F.col("customer_id").isNotNull() & F.col("ip_address").isNotNull()
                       & F.col("login_date").isNotNull())
         .groupBy("customer_id", normalised_ip().alias("ip_address"))
         .agg(F.min("login_date").alias("first_seen"), F.max("login_date").alias("last_seen"),
              F.count(F.lit(1)).alias("logins")))
    return g.withColumn("new_in_window", is_recent("first_seen", as_of, window_days))


def login_velocity(logins: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Per customer, the most logins within any one-hour span and the earliest span start."""
    ev = logins.filter(F.col("customer_id").isNotNull() & F.col("login_date").isNotNull())
    best = busiest_span(ev, "customer_id", "login_date", span_seconds)
    return best.select("customer_id", F.col("max_events").alias("max_logins_per_hour"),
                       F.col("start").alias("burst_start"))


def login_sessions(logins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Login sessions per customer, split where silence exceeds ``gap_minutes``."""
    ev = logins.filter(F.col("customer_id").isNotNull() & F.col("login_date").isNotNull())
    s = session_starts(ev, "customer_id", "login_date", gap_minutes * 60)
    return (s.groupBy("customer_id", "session_start")
            .agg(F.max("login_date").alias("session_end"), F.count(F.lit(1)).alias("logins"),
                 F.count_distinct(normalised_ip()).alias("distinct_ips"))
            .select("customer_id", "session_start", "session_end", "logins", "distinct_ips"))


def shared_ip_clusters(logins: DataFrame) -> DataFrame:
    """Customers linked through shared addresses, directly or through others.

    Groups are the connected components of the customer-address graph; each
    customer in a group of two or more gets the group's smallest customer id
    and its size.
    """
    edges = (logins.filter(F.col("customer_id").isNotNull() & F.col("ip_address").isNotNull())
             .select("customer_id", normalised_ip().alias("ip")))
    labels = connected_components(edges, "customer_id", "ip")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))


def approx_distinct_ips(logins: DataFrame) -> DataFrame:
    """Per customer, the number of distinct addresses as stored.

    Counted exactly: most customers use a few addresses, fewer bytes than any sketch of them.
    """
    return (logins.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count_distinct("ip_address").alias("approx_unique_ips")))


def shared_ip_addresses_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_ip_addresses(read_table(spark, root, "login_history"))


def customer_ip_first_seen_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return customer_ip_first_seen(read_table(spark, root, "login_history"), resolve_as_of(as_of, spark))


def login_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    return login_velocity(read_table(spark, root, "login_history"))


def login_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return login_sessions(read_table(spark, root, "login_history"))


def shared_ip_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_ip_clusters(read_table(spark, root, "login_history"))


def approx_distinct_ips_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_ips(read_table(spark, root, "login_history"))


# DuckDB statements of the same results, used to test the jobs.
SHARED_IP_ADDRESSES_SQL = """
SELECT lower(trim(ip_address)) AS ip_address, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(*) AS BIGINT) AS attempts, MIN(login_date) AS first_seen, MAX(login_date) AS last_seen
FROM login_history WHERE customer_id IS NOT NULL AND ip_address IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 3
"""

CUSTOMER_IP_FIRST_SEEN_SQL = """
SELECT customer_id, lower(trim(ip_address)) AS ip_address, MIN(login_date) AS first_seen,
       MAX(login_date) AS last_seen, CAST(COUNT(*) AS BIGINT) AS logins,
       MIN(login_date) >= CAST(DATE '{as_of}' - INTERVAL 30 DAY AS TIMESTAMP) AS new_in_window
FROM login_history
WHERE customer_id IS NOT NULL AND ip_address IS NOT NULL AND login_date IS NOT NULL
GROUP BY 1, 2
"""

# Plain per-customer windows: the split-by-bucket jobs must agree with them.
LOGIN_VELOCITY_SQL = """
WITH c AS (
  SELECT customer_id, login_date,
         COUNT(*) OVER (PARTITION BY customer_id ORDER BY login_date
                        RANGE BETWEEN CURRENT ROW AND INTERVAL '3599999999 microseconds' FOLLOWING) AS n
  FROM login_history WHERE customer_id IS NOT NULL AND login_date IS NOT NULL)
SELECT customer_id, CAST(MAX(n) AS BIGINT) AS max_logins_per_hour,
       arg_min(login_date, [-n, epoch_us(login_date)]) AS burst_start
FROM c GROUP BY customer_id
"""

LOGIN_SESSIONS_SQL = """
WITH e AS (
  SELECT customer_id, login_date, ip_address,
         LAG(login_date) OVER (PARTITION BY customer_id ORDER BY login_date) AS prev
  FROM login_history WHERE customer_id IS NOT NULL AND login_date IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR login_date - prev > INTERVAL 30 MINUTE THEN login_date END AS st
      FROM e),
s AS (SELECT *, MAX(st) OVER (PARTITION BY customer_id ORDER BY login_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
      FROM f)
SELECT customer_id, session_start, MAX(login_date) AS session_end, CAST(COUNT(*) AS BIGINT) AS logins,
       CAST(COUNT(DISTINCT lower(trim(ip_address))) AS BIGINT) AS distinct_ips
FROM s GROUP BY customer_id, session_start
"""
