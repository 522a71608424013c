"""Counts over sliding spans and running totals: against pair-by-pair counting, and with one very busy account."""

from __future__ import annotations

import datetime as dt
import random
import time

from pyspark.sql import functions as F
from shopscope.plans.journeys import takeover_alerts

START = dt.datetime(2024, 1, 1, 22, 0)
ATTEMPTS = "attempt_id BIGINT, customer_id BIGINT, attempt_time TIMESTAMP_NTZ, ip_address STRING, outcome STRING"
ORDERS = "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DECIMAL(12,2)"


def busy_hour(spark, n):
    """``n`` made-up events of one customer within an hour that crosses midnight."""
    at = F.timestamp_micros(F.lit(1_704_151_800_000_000) + F.col("id") * (3_600_000_000 // n)).cast("timestamp_ntz")
    return spark.range(n).select("id", F.lit(1).cast("bigint").alias("customer_id"), at.alias("at"))


def test_an_attack_of_many_attempts_is_counted_in_seconds(spark):
    n = 300_000
    outcome = F.when(F.col("id") % 3 == 2, "success").otherwise("failure")
    attempts = busy_hour(spark, n).select(F.col("id").alias("attempt_id"), "customer_id", F.col("at").alias("attempt_time"),
                                          F.concat(F.lit("10.0.0."), F.col("id") % 200).alias("ip_address"), outcome.alias("outcome"))
    begun = time.monotonic()
    top = takeover_alerts(attempts, spark.createDataFrame([], ORDERS)).agg(
        F.count("*"), F.max("failures"), F.max("failed_addresses")).first()
    assert tuple(top) == (n // 3 - 2, n // 3 * 2, 200)
    assert time.monotonic() - begun < 60


def test_takeover_counts_equal_pairwise_counting(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([1, 2]), START + dt.timedelta(seconds=rng.choice([0, 1, 1800, 3600]) + 600 * rng.randint(0, 24)),
             rng.choice([None, " A", "a", "b", "c"]), rng.choice(["success", "failure", "failure", "timeout"])) for k in range(500)]
    got = {r.attempt_id: (r.failures, r.failed_addresses) for r in takeover_alerts(
        spark.createDataFrame(rows, ATTEMPTS), spark.createDataFrame([], ORDERS), min_failures=1).collect()}
    want = {}
    for k, who, t, _, outcome in rows:
        failed = [a for _, w, x, a, o in rows if o == "failure" and w == who and t - dt.timedelta(hours=1) <= x < t]
        if outcome == "success" and failed:
            want[k] = (len(failed), len({a.strip().lower() for a in failed if a}))
    assert got == want
