"""Look-backs of 30, 90 and 365 days kept current day by day, without reading old rows again.

New rows are summed up per day and customer.  Moving the as-of date on then takes three small inputs:
the totals of the last run, the new rows' sums, and the stored sums of the days that leave
the window.  Rows may arrive late; they count in every window that still covers their day.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.dates import date_literal
from shopscope.operators.filters import exceeds_any
from shopscope.sinks.records import append_record, read_records

WINDOWS = (30, 90, 365)
# What is summed per day: (keys, sums, latest time).  Sums can be taken back, and the latest time stays
# right when only the oldest days leave.
ORDER_SUMS = "customer_id BIGINT, orders BIGINT, paid_orders BIGINT, spent DECIMAL(22,2), last TIMESTAMP_NTZ"
LOGIN_SUMS = "customer_id BIGINT, ip_address STRING, logins BIGINT, last TIMESTAMP_NTZ"
_KINDS = {"orders": (ORDER_SUMS, ["customer_id"], ["orders", "paid_orders", "spent"]),
          "logins": (LOGIN_SUMS, ["customer_id", "ip_address"], ["logins"])}
_LOG = "batch_id BIGINT, as_of STRING, location STRING"


def _daily_orders(orders: DataFrame) -> DataFrame:
    return (orders.filter("order_date IS NOT NULL").groupBy("customer_id", F.to_date("order_date").alias("day"))
            .agg(F.count("*").alias("orders"), F.count("total_amount").alias("paid_orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("spent"), F.max("order_date").alias("last")))


def _daily_logins(logins: DataFrame) -> DataFrame:
    return (logins.filter("login_date IS NOT NULL").groupBy("customer_id", "ip_address", F.to_date("login_date").alias("day"))
            .agg(F.count("*").alias("logins"), F.max("login_date").alias("last")))


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _latest(spark: SparkSession, store: str):
    return max(read_records(spark, f"{store}/_runs", _LOG).collect(), key=lambda r: r.batch_id, default=None)


def advance(spark: SparkSession, store: str, batch_id: int, as_of: _dt.date, orders: DataFrame, logins: DataFrame) -> bool:
    """Take in the rows that arrived since the last batch and move all windows to ``as_of``.

    Batches are numbered in the order of their dates.  False if the batch was taken in before; one
    that was stopped midway is done again and replaces what it left.
    """
    before = _latest(spark, store)
    if before and before.batch_id >= batch_id:
        return False
    if before and before.as_of > as_of.isoformat():
        raise ValueError(f"the windows already stand at {before.as_of}")
    location = f"{store}/windows/{batch_id}-{uuid.uuid4().hex[:8]}"
    for kind, sums in (("orders", _daily_orders(orders)), ("logins", _daily_logins(logins))):
        schema, keys, values = _KINDS[kind]
        days = f"{store}/{kind}_by_day"
        # Days before every window never leave one again; by day, a task writes to few months.
        (sums.filter(F.col("day") >= date_literal(as_of - _dt.timedelta(days=max(WINDOWS))))
         .withColumn("month", _month(F.col("day"))).withColumn("batch", F.lit(batch_id)).repartitionByRange("day", "customer_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(days))
        try:
            stored = spark.read.schema(f"{schema}, day DATE, month DATE, batch BIGINT").parquet(days)
        except AnalysisException as e:  # no dated row has arrived yet
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = spark.createDataFrame([], f"{schema}, day DATE, month DATE, batch BIGINT")
        for window in WINDOWS:
            first = as_of - _dt.timedelta(days=window)
            parts = stored.filter((F.col("batch") == batch_id) & (F.col("day") >= date_literal(first))).drop("day", "month", "batch")
            if before:
                was_first = date_literal(_dt.date.fromisoformat(before.as_of) - _dt.timedelta(days=window))
                left = stored.filter((F.col("batch") < batch_id) & (F.col("day") >= was_first) & (F.col("day") < date_literal(first))
                                     & F.col("month").between(_month(was_first), _month(date_literal(first))))
                gone = left.select(*keys, *((-F.col(v)).alias(v) for v in values), F.lit(None).cast("timestamp_ntz").alias("last"))
                parts = parts.unionByName(gone).unionByName(spark.read.schema(schema).parquet(f"{before.location}/{kind}-{window}"))
            types = {f.name: f.dataType for f in parts.schema}
            (parts.groupBy(*keys).agg(*(F.sum(v).cast(types[v]).alias(v) for v in values), F.max("last").alias("last"))
             .filter(F.col(values[0]) > 0).write.parquet(f"{location}/{kind}-{window}"))
    append_record(spark, f"{store}/_runs", (batch_id, as_of.isoformat(), location), _LOG)
    return True


def _window(spark: SparkSession, store: str, kind: str, days: int) -> DataFrame:
    latest = _latest(spark, store)
    if latest is None:
        return spark.createDataFrame([], _KINDS[kind][0])
    return spark.read.schema(_KINDS[kind][0]).parquet(f"{latest.location}/{kind}-{days}")


def recent_spend(spark: SparkSession, store: str, days: int) -> DataFrame:
    """Per customer with an order in the window: total_spent, total_orders and last_purchase_date."""
    return _window(spark, store, "orders", days).select(
        "customer_id", F.when(F.col("paid_orders") > 0, F.col("spent")).alias("total_spent"),
        F.col("orders").alias("total_orders"), F.col("last").alias("last_purchase_date"))


def recent_logins(spark: SparkSession, store: str, days: int) -> DataFrame:
    """Per known customer with a login in the window: unique_ips and total_attempts."""
    return (_window(spark, store, "logins", days).filter("customer_id IS NOT NULL").groupBy("customer_id")
            .agg(F.count("ip_address").alias("unique_ips"), F.sum("logins").alias("total_attempts")))


def current_fraud_suspects(spark: SparkSession, store: str, days: int = 30, max_ips: int = 3, max_attempts: int = 10,
                           max_spend: float = 5000, max_orders: int = 5) -> DataFrame:
    """Customers over a login limit and an order limit within the window."""
    by_logins = exceeds_any(recent_logins(spark, store, days), {"unique_ips": max_ips, "total_attempts": max_attempts})
    by_orders = exceeds_any(recent_spend(spark, store, days), {"total_spent": max_spend, "total_orders": max_orders})
    return by_orders.select("customer_id").join(by_logins.select("customer_id"), "customer_id", "left_semi")


def lookback_totals(spark: SparkSession, store: str) -> DataFrame:
    """All windows in one table: days, customer_id, total_spent, total_orders, unique_ips, total_attempts."""
    out = None
    for days in WINDOWS:
        both = recent_spend(spark, store, days).filter("customer_id IS NOT NULL").join(
            recent_logins(spark, store, days), "customer_id", "full")
        both = both.select(F.lit(days).alias("days"), "customer_id", "total_spent", "total_orders", "unique_ips", "total_attempts")
        out = both if out is None else out.unionByName(both)
    return out


# The same totals from all rows at once.
LOOKBACK_TOTALS_SQL = "\nUNION ALL\n".join(f"""
SELECT {days} AS days, customer_id, total_spent, total_orders, unique_ips, total_attempts
FROM (SELECT customer_id, SUM(total_amount) AS total_spent, COUNT(*) AS total_orders FROM purchases
      WHERE customer_id IS NOT NULL AND order_date >= DATE '{{as_of}}' - INTERVAL {days} DAY GROUP BY 1) o
FULL JOIN (SELECT customer_id, COUNT(DISTINCT ip_address) AS unique_ips, COUNT(*) AS total_attempts FROM login_history
           WHERE customer_id IS NOT NULL AND login_date >= DATE '{{as_of}}' - INTERVAL {days} DAY GROUP BY 1) l
USING (customer_id)""" for days in WINDOWS)
