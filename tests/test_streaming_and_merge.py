"""Streaming jobs and merge tables on small made-up batches (late rows, repeats, null keys)."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopscope.operators import merge
from shopscope.plans import incremental
from tests.compare import normalised

ORDERS = "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, total_amount DECIMAL(12,2)"
LOGINS = "customer_id BIGINT, login_date TIMESTAMP_NTZ, ip_address STRING"

ORDER_BATCHES = [
    [(1, 1, dt.datetime(2024, 6, 1, 10), D("10.00")), (2, 2, dt.datetime(2024, 6, 2, 11), None)],
    [(3, None, dt.datetime(2024, 6, 1, 23), D("5.00")), (4, 1, None, D("7.00"))],
    # A late order for an early day, after later days were already seen.
    [(5, 3, dt.datetime(2024, 5, 30, 1), D("1.50")), (6, 1, dt.datetime(2024, 6, 2, 0), D("2.00"))],
]


def _land(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_merge_table_skips_repeats_and_survives_compaction(spark):
    target = tempfile.mkdtemp(prefix="shopscope-merge-") + "/spend"
    batches = [spark.createDataFrame(rows, ORDERS) for rows in ORDER_BATCHES]
    assert incremental.merge_spend_batch(spark, target, 0, batches[0])
    assert incremental.merge_spend_batch(spark, target, 1, batches[1])
    assert not incremental.merge_spend_batch(spark, target, 1, batches[1])
    merge.compact(spark, target, incremental.SPEND_PARTIALS, ["customer_id"], incremental.SPEND_COMBINE)
    assert incremental.merge_spend_batch(spark, target, 2, batches[2])
    assert not incremental.merge_spend_batch(spark, target, 0, batches[0])
    got = incremental.customer_spend_table(spark, target)
    everything = spark.createDataFrame([r for b in ORDER_BATCHES for r in b], ORDERS)
    want = everything.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    assert normalised(got.collect()) == normalised(want.collect())


def test_merge_table_compacts_itself(spark):
    target = tempfile.mkdtemp(prefix="shopscope-merge-") + "/spend"
    batches = [spark.createDataFrame(rows, ORDERS) for rows in ORDER_BATCHES]
    for i, b in enumerate(batches):
        incremental.merge_spend_batch(spark, target, i, b, compact_every=2)
    assert merge.pending_batches(spark, target) == 1
    everything = spark.createDataFrame([r for b in ORDER_BATCHES for r in b], ORDERS)
    want = incremental.spend_partials(everything)
    assert normalised(incremental.customer_spend_table(spark, target).collect()) == normalised(want.collect())
