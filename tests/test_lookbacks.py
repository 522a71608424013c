"""Look-backs moved on day by day equal those over all rows, and old days are not read again."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shopscope.plans import lookbacks

FIRST = dt.date(2023, 1, 10)
ORDERS = "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DECIMAL(12,2)"
LOGINS = "customer_id BIGINT, login_date TIMESTAMP_NTZ, ip_address STRING"


def made_up_days(spark, rng, day, n):
    """Rows that arrive on ``day``: most of the last days, some late, undated or without a customer."""
    def moment():
        back = rng.choice([0, 0, 0, 1, 40, 200, -3])
        return rng.choice([None] + [dt.datetime.combine(day, dt.time(rng.randint(0, 23))) - dt.timedelta(days=back)] * 9)
    orders = [(rng.randint(1, 10**9), rng.choice([None, 1, 2, 3, 4]), moment(), rng.choice([None, Decimal("1200.50"), Decimal("3")])) for _ in range(n)]
    logins = [(rng.choice([None, 1, 2, 3]), moment(), rng.choice([None, "a", "b", "c", "d", "A"])) for _ in range(n)]
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(logins, LOGINS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_new_day_reads_only_the_months_of_days_that_leave(spark, tmp_path):
    store = str(tmp_path / "store")
    days = [FIRST - dt.timedelta(days=n) for n in range(366)]
    orders = spark.createDataFrame([(k, 1, dt.datetime.combine(d, dt.time(5)), Decimal("1")) for k, d in enumerate(days)], ORDERS)
    none = spark.createDataFrame([], LOGINS)
    lookbacks.advance(spark, store, 0, FIRST, orders, none)
    leaving = {(FIRST - dt.timedelta(days=n)).replace(day=1).isoformat() for n in lookbacks.WINDOWS} | {FIRST.replace(day=1).isoformat()}
    for folder in (tmp_path / "store" / "orders_by_day").glob("month=*"):
        if folder.name[6:] not in leaving:
            for file in folder.rglob("*.parquet"):
                file.write_bytes(b"not a table")  # reading it would fail
    new = spark.createDataFrame([(999, 1, dt.datetime.combine(FIRST, dt.time(9)), Decimal("5"))], ORDERS)
    lookbacks.advance(spark, store, 1, FIRST + dt.timedelta(days=1), new, none)
    assert {n: tuple(lookbacks.recent_spend(spark, store, n).first())[1:3] for n in lookbacks.WINDOWS} == {
        n: (Decimal(n + 5), n + 1) for n in lookbacks.WINDOWS}


def test_quantiles_of_any_period_come_from_daily_sketches(spark, root):
    from pyspark.sql import functions as F

    from shopscope.plans import sketches
    from shopscope.sources.tables import read_table
    orders, people = read_table(spark, root, "purchases"), read_table(spark, root, "shoppers")
    daily = sketches.daily_value_sketches(orders, people)
    values = {}
    for r in (orders.filter("order_date IS NOT NULL AND total_amount IS NOT NULL").join(people, "customer_id", "left")
              .select("country", F.year("order_date").alias("y"), "total_amount").collect()):
        values.setdefault((r.country, r.y), []).append(r.total_amount)
    got = sketches.period_value_quantiles(daily, F.year("order_day")).collect()
    assert {(r.country, r.period): r.orders for r in got} == {k: len(v) for k, v in values.items()}
    for r in got:
        known = values[r.country, r.period]
        for value, rank in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            below, upto = sum(v < value for v in known), sum(v <= value for v in known)
            slack = 0.01 * len(known) + 1
            assert below - slack <= rank * len(known) <= upto + slack
