"""What customers do across channels: identities, timelines, account takeovers, baskets, campaign lift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.config import checkpoint_root, scratch_path
from shopscope.functions.dates import parse_document_time
from shopscope.operators.flatten import flatten_interactions
from shopscope.operators.sequence import JUST_BEFORE, count_until, span_bucket, totals_before
from shopscope.sources.tables import read_tables

HOUR = 3600


def _money(amount: Column) -> Column:
    """A sum of amounts, 0.00 where there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,2)")


def person_map(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id): customer records with the same email are one person.

    Emails are compared trimmed and in lower case; a record without one is a person of its own.
    The person has the smallest of its customer ids.
    """
    email = F.lower(F.trim("email"))
    # A trimmed email never begins with a blank, so the keys of records without one are their own.
    key = F.when(email != "", email).otherwise(F.concat(F.lit(" "), F.col("customer_id").cast("string")))
    keyed = customers.select("customer_id", key.alias("key"))
    people = keyed.groupBy("key").agg(F.min("customer_id").alias("person_id"))
    return keyed.join(people, "key").select("customer_id", "person_id")


def merged_customers(customers: DataFrame, people: DataFrame, orders: DataFrame, logins: DataFrame,
                     tickets: DataFrame) -> DataFrame:
    """One row per person of ``people`` with the attributes and activity of all its records.

    Activity is summed up per customer before any join, so a busy account is one row there.
    """
    spent = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"),
                                              F.max("order_date").alias("last"))
    signed_in = logins.groupBy("customer_id").agg(F.count(F.lit(1)).alias("logins"))
    asked = tickets.groupBy(F.col("CustomerID").alias("customer_id")).agg(F.count(F.lit(1)).alias("tickets"))
    known = reduce(lambda a, b: a.join(b, "customer_id", "left"), (spent, signed_in, asked), customers.join(people, "customer_id"))

    def first_known(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("customer_id"))).alias(column)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    return known.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"), first_known("first_name"), first_known("email"), first_known("country"),
        total("orders"), _money(F.col("spent")).alias("total_spent"), F.max("last").alias("last_order_date"),
        total("logins"), total("tickets"))


def customer_timeline(orders: DataFrame, logins: DataFrame, campaigns: DataFrame, tickets: DataFrame) -> DataFrame:
    """Orders, logins, campaign interactions and tickets of each customer, numbered by time.

    Events are numbered within each customer's day and the days' totals are carried forward, so no
    task holds the whole history of a busy account.
    """
    none, no_text, no_money = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("decimal(12,2)")

    def events(df: DataFrame, customer: str, time: Column | str, kind: str, event_id, label, amount) -> DataFrame:
        when = F.col(time) if isinstance(time, str) else time
        return df.select(F.col(customer).alias("customer_id"), when.alias("event_time"), F.lit(kind).alias("event_type"),
                         event_id.alias("event_id"), label.alias("label"), amount.alias("amount"))
    every = reduce(DataFrame.unionByName, [
        events(orders, "customer_id", "order_date", "order", F.col("order_id"), no_text, F.col("total_amount")),
        events(logins, "customer_id", "login_date", "login", none, F.col("ip_address"), no_money),
        events(flatten_interactions(campaigns), "customer_id", "event_time", "interaction",
               F.col("interaction_id"), F.col("action"), no_money),
        events(tickets, "CustomerID", parse_document_time("Timestamp"), "ticket", F.col("TicketID"), F.col("Issue.Status"), no_money),
    ]).filter("customer_id IS NOT NULL AND event_time IS NOT NULL").withColumn("day", F.to_date("event_time"))
    earlier = (every.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
               .select("customer_id", "day", F.coalesce(F.sum("n").over(
                   Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    in_day = Window.partitionBy("customer_id", "day").orderBy("event_time", "event_type", "event_id", "label")
    return (every.withColumn("place", F.row_number().over(in_day)).join(earlier, ["customer_id", "day"])
            .select("customer_id", (F.col("earlier") + F.col("place")).alias("event_number"), "event_time", "event_type",
                    "event_id", "label", "amount"))


def takeover_alerts(attempts: DataFrame, orders: DataFrame, min_failures: int = 5) -> DataFrame:
    """Successful sign-ins after ``min_failures`` failed ones within the hour before, and what was then ordered.

    Attempts delivered twice count once.  An hour of a customer is one group: failures are also
    copied into the next hour, where a sign-in may look back at them.  Each failure raises the count
    for one hour, and that of addresses until the same address fails again, so both counts are
    running sums of raises and drops, and an attack with very many attempts takes linear time.
    """
    known = (attempts.filter("customer_id IS NOT NULL AND attempt_time IS NOT NULL AND outcome IN ('success', 'failure')")
             .dropDuplicates(["attempt_id"]).withColumn("hour", span_bucket("attempt_time", HOUR)))
    failed = (known.filter("outcome = 'failure'").withColumn("address", F.lower(F.trim("ip_address")))
              .withColumn("hour", F.explode(F.array("hour", F.col("hour") + 1))))
    again = F.lead("attempt_time").over(Window.partitionBy("customer_id", "hour", "address").orderBy("attempt_time"))
    over = F.expr("attempt_time + INTERVAL 1 HOUR")
    counted = F.when(F.col("address").isNotNull(), 1).otherwise(0)

    def change(time: Column, failures: int, addresses: Column) -> Column:
        return F.struct(time.alias("time"), F.lit(failures).alias("failure"), addresses.alias("address"))
    changes = (failed.withColumn("forgotten", F.least(over, again))
               .select("customer_id", "hour", F.explode(F.array(
                   change(F.col("attempt_time"), 1, counted), change(over, -1, F.lit(0)), change(F.col("forgotten"), 0, -counted))).alias("c"))
               .select("customer_id", "hour", "c.*"))
    signed_in = known.filter("outcome = 'success'").select("attempt_id", "customer_id", "hour", "ip_address", F.col("attempt_time").alias("time"))
    group = "customer_id, hour"
    alerts = (signed_in.unionByName(changes, allowMissingColumns=True)
              .withColumn("failures", count_until(group, "time", JUST_BEFORE, "failure"))
              .withColumn("failed_addresses", count_until(group, "time", JUST_BEFORE, "address"))
              .filter(F.col("attempt_id").isNotNull() & (F.col("failures") >= min_failures))
              .select("attempt_id", "customer_id", F.col("time").alias("attempt_time"), "ip_address", "failures", "failed_addresses"))
    day = F.to_date("attempt_time")
    bought = (alerts.select("attempt_id", "customer_id", "attempt_time", F.explode(F.array(day, F.date_add(day, 1))).alias("day"))
              .join(orders.select("customer_id", "order_date", "total_amount", F.to_date("order_date").alias("day")), ["customer_id", "day"])
              .filter("order_date >= attempt_time AND order_date < attempt_time + INTERVAL 24 HOURS")
              .groupBy("attempt_id").agg(F.count(F.lit(1)).alias("orders_after"), _money(F.col("total_amount")).alias("spent_after")))
    return (alerts.join(bought, "attempt_id", "left")
            .withColumn("orders_after", F.coalesce("orders_after", F.lit(0).cast("bigint")))
            .withColumn("spent_after", F.coalesce("spent_after", F.lit(0).cast("decimal(22,2)"))))


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, more than chance would give.

    Products in fewer orders can be in no such pair and are left out before pairs are formed.
    """
    baskets = (lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
               .join(orders.select("order_id"), "order_id", "left_semi").distinct())
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.checkpoint()  # read five times below
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold")).filter(F.col("sold") >= min_orders)
    frequent = baskets.join(sold.select("product_id"), "product_id", "left_semi")
    pairs = (frequent.withColumnRenamed("product_id", "product_a").join(frequent.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    n = baskets.select(F.count_distinct("order_id")).scalar()
    wide = "decimal(19,0)"  # products of two counts may exceed a long
    both = F.col("orders_together").cast(wide) * F.col("n").cast(wide)
    chance = F.col("orders_a").cast(wide) * F.col("orders_b").cast(wide)
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
            .withColumn("n", n).filter(both > chance)
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (both.cast("double") / chance.cast("double")).alias("lift")))


def campaign_lift(campaigns: DataFrame, engagement: DataFrame, orders: DataFrame) -> DataFrame:
    """Per campaign, orders of the customers it reached in its period and in the equally long one before."""
    periods = (campaigns.filter("start_time < end_time")
               .select("campaign_id", "start_time", "end_time", F.expr("start_time - (end_time - start_time)").alias("prior_time")))
    reached = (flatten_interactions(engagement).join(periods, "campaign_id")
               .filter("customer_id IS NOT NULL AND event_time >= start_time AND event_time < end_time")
               .select("campaign_id", "customer_id", "prior_time", "start_time", "end_time").distinct())
    # Totals up to the three moments that bound both periods; a period is the difference of two.
    ends = F.array(*(F.struct(F.col(t).alias("order_date"), F.lit(now).alias("now"), F.lit(prior).alias("prior"))
                     for t, now, prior in (("prior_time", 0, -1), ("start_time", -1, 1), ("end_time", 1, 0))))
    marks = reached.select("campaign_id", "customer_id", F.explode(ends).alias("m")).select("campaign_id", "customer_id", "m.*")
    bought = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", "order_date", F.lit(1).alias("n"), F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)").alias("amount"))
    spent = totals_before(marks, bought, "customer_id", "order_date", "n", "amount").groupBy("campaign_id").agg(
        F.sum(F.col("now") * F.col("n")).alias("orders"), F.sum(F.col("now") * F.col("amount")).cast("decimal(22,2)").alias("revenue"),
        F.sum(F.col("prior") * F.col("n")).alias("prior_orders"), F.sum(F.col("prior") * F.col("amount")).cast("decimal(22,2)").alias("prior_revenue"))
    joined = (periods.select("campaign_id").join(reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("customers")), "campaign_id", "left")
              .join(spent, "campaign_id", "left").fillna(0))
    revenue, prior = F.col("revenue").cast("double"), F.col("prior_revenue").cast("double")
    return joined.select("campaign_id", "customers", "orders", "revenue", "prior_orders", "prior_revenue",
                         F.when(prior != 0, revenue / F.when(prior != 0, prior) - 1).alias("lift"))


def customer_identity_merge_job(spark: SparkSession, root: str, map_path: str | None = None) -> DataFrame:
    """Merged customers; the map from customer to person is written to ``map_path`` (default: a new scratch folder)."""
    customers, *activity = read_tables(spark, root, "shoppers", "purchases", "login_history", "support_tickets")
    map_path = map_path or scratch_path(spark, "person-map")
    person_map(customers).write.parquet(map_path)
    people = spark.read.schema("customer_id BIGINT, person_id BIGINT").parquet(map_path)
    return merged_customers(customers, people, *activity)


def customer_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_timeline(*read_tables(spark, root, "purchases", "login_history", "campaign_engagement", "support_tickets"))


def account_takeover_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return takeover_alerts(*read_tables(spark, root, "signin_attempts", "purchases"))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(*read_tables(spark, root, "purchases", "purchase_lines", "products"))


def campaign_period_lift_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_lift(*read_tables(spark, root, "campaigns", "campaign_engagement", "purchases"))


# DuckDB statements of the same results, used to test the jobs.
_TIME = r"""CASE WHEN regexp_full_match({t}, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?(Z|[+-]\d{2}:?\d{2})?')
  THEN TRY_CAST(left({t}, 10) || ' ' || CASE WHEN substr({t}, 11, 1) IN ('T', ' ') THEN substr({t}, 12, 8) ELSE '00:00:00' END AS TIMESTAMP) END"""

CUSTOMER_IDENTITY_MERGE_SQL = """
WITH p AS (SELECT *, MIN(customer_id) OVER (PARTITION BY CASE WHEN trim(email) <> '' THEN lower(trim(email)) END,
                                            CASE WHEN trim(email) <> '' THEN NULL ELSE customer_id END) AS person_id FROM shoppers),
o AS (SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS s, MAX(order_date) AS d FROM purchases GROUP BY 1),
l AS (SELECT customer_id, COUNT(*) AS n FROM login_history GROUP BY 1),
t AS (SELECT CustomerID AS customer_id, COUNT(*) AS n FROM support_tickets GROUP BY 1)
SELECT person_id, COUNT(*), arg_min(first_name, p.customer_id) FILTER (first_name IS NOT NULL),
       arg_min(email, p.customer_id) FILTER (email IS NOT NULL), arg_min(country, p.customer_id) FILTER (country IS NOT NULL),
       CAST(COALESCE(SUM(o.n), 0) AS BIGINT), CAST(COALESCE(SUM(o.s), 0) AS DECIMAL(22,2)), MAX(o.d),
       CAST(COALESCE(SUM(l.n), 0) AS BIGINT), CAST(COALESCE(SUM(t.n), 0) AS BIGINT)
FROM p LEFT JOIN o USING (customer_id) LEFT JOIN l USING (customer_id) LEFT JOIN t USING (customer_id)
GROUP BY person_id
"""

CUSTOMER_TIMELINE_SQL = """
WITH i AS (SELECT CustomerID, unnest(Interactions) AS i FROM campaign_engagement),
e AS (SELECT customer_id, order_date AS event_time, 'order' AS event_type, order_id AS event_id, NULL AS label, total_amount AS amount FROM purchases
  UNION ALL SELECT customer_id, login_date, 'login', NULL, ip_address, NULL FROM login_history
  UNION ALL SELECT CustomerID, {interaction}, 'interaction', i.InteractionID, i.Action, NULL FROM i
  UNION ALL SELECT CustomerID, {ticket}, 'ticket', TicketID, Issue.Status, NULL FROM support_tickets)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY event_time, event_type, event_id NULLS FIRST, label NULLS FIRST),
       event_time, event_type, event_id, label, amount
FROM e WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
""".replace("{interaction}", _TIME.replace("{t}", "i.Timestamp")).replace("{ticket}", _TIME.replace("{t}", '"Timestamp"'))

ACCOUNT_TAKEOVER_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM signin_attempts WHERE customer_id IS NOT NULL AND attempt_time IS NOT NULL),
s AS (SELECT s.attempt_id, s.customer_id, s.attempt_time, s.ip_address, COUNT(*) AS failures,
             COUNT(DISTINCT lower(trim(f.ip_address))) AS failed_addresses
      FROM a s JOIN a f ON s.customer_id = f.customer_id AND f.outcome = 'failure'
        AND f.attempt_time >= s.attempt_time - INTERVAL 1 HOUR AND f.attempt_time < s.attempt_time
      WHERE s.outcome = 'success' GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT s.*, COUNT(o.order_id), CAST(COALESCE(SUM(o.total_amount), 0) AS DECIMAL(22,2))
FROM s LEFT JOIN purchases o ON o.customer_id = s.customer_id AND o.order_date >= s.attempt_time
  AND o.order_date < s.attempt_time + INTERVAL 24 HOUR
GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines
           WHERE order_id IN (SELECT order_id FROM purchases) AND product_id IN (SELECT product_id FROM products)),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING COUNT(*) >= 5),
r AS (SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b2.n AS orders_b,
             CAST(p.n * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE) / (a.n * b2.n) AS lift
      FROM p JOIN c a ON a.product_id = product_a JOIN c b2 ON b2.product_id = product_b)
SELECT * FROM r WHERE lift > 1
"""

CAMPAIGN_PERIOD_LIFT_SQL = """
WITH p AS (SELECT campaign_id, start_time, end_time, start_time - (end_time - start_time) AS prior_time
           FROM campaigns WHERE start_time < end_time),
i AS (SELECT CustomerID AS customer_id, CampaignID AS campaign_id, unnest(Interactions) AS i FROM campaign_engagement),
r AS (SELECT DISTINCT p.*, customer_id FROM p JOIN i USING (campaign_id)
      WHERE customer_id IS NOT NULL AND {time} >= start_time AND {time} < end_time),
s AS (SELECT campaign_id, COUNT(DISTINCT r.customer_id) AS customers,
             COUNT(*) FILTER (order_date >= start_time AND order_date < end_time) AS orders,
             CAST(COALESCE(SUM(total_amount) FILTER (order_date >= start_time AND order_date < end_time), 0) AS DECIMAL(22,2)) AS revenue,
             COUNT(*) FILTER (order_date >= prior_time AND order_date < start_time) AS prior_orders,
             CAST(COALESCE(SUM(total_amount) FILTER (order_date >= prior_time AND order_date < start_time), 0) AS DECIMAL(22,2)) AS prior_revenue
      FROM r LEFT JOIN purchases o USING (customer_id) GROUP BY 1)
SELECT campaign_id, COALESCE(customers, 0), COALESCE(orders, 0), COALESCE(revenue, 0), COALESCE(prior_orders, 0), COALESCE(prior_revenue, 0),
       CASE WHEN prior_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) - 1 END
FROM p LEFT JOIN s USING (campaign_id)
""".replace("{time}", _TIME.replace("{t}", "i.Timestamp"))
