"""Publishing run: snapshots, catalog registration, resume, audit and partitioned writes."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopscope.plans import quality
from tests.compare import normalised


def _rows(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.fixture()
def out_root():
    return tempfile.mkdtemp(prefix="shopscope-publish-")


def test_order_validation_writes_clean_and_quarantined_tables(spark, root, out_root):
    from shopscope.sources.tables import read_table
    orders, people = read_table(spark, root, "purchases"), read_table(spark, root, "shoppers")
    counts = {r.rule: r.orders for r in quality.write_validation(
        orders, people, f"{out_root}/clean", f"{out_root}/quarantine").collect()}
    clean = spark.read.parquet(f"{out_root}/clean")
    held = spark.read.parquet(f"{out_root}/quarantine")
    assert clean.count() + held.count() == orders.count()
    assert clean.join(held, "order_id").count() == 0
    assert _rows(clean.unionByName(held.drop("reasons"))) == _rows(orders)
    assert counts.get("null_customer", 0) == orders.filter("customer_id IS NULL").count()
    assert counts.get("null_date", 0) == orders.filter("order_date IS NULL").count()
    assert set(counts) <= set(quality.ORDER_RULES)


def test_validation_job_writes_all_three_tables(spark, root, tmp_path):
    out = str(tmp_path / "validated")
    quarantined = quality.orders_validation_quarantine_job(spark, root, out).count()
    clean = spark.read.parquet(f"{out}/clean").count()
    assert quarantined > 0 and clean + quarantined == spark.read.parquet(f"{root}/purchases.parquet").count()
    assert {r.rule for r in spark.read.parquet(f"{out}/rule_counts").collect()} >= {"null_customer", "null_date"}


def test_time_audit_reports_fields_without_values(spark):
    from shopscope.schemas import CAMPAIGN_ENGAGEMENT, SUPPORT_TICKETS
    rows = quality.document_time_audit(spark.createDataFrame([], CAMPAIGN_ENGAGEMENT), spark.createDataFrame([], SUPPORT_TICKETS))
    assert sorted(tuple(r) for r in rows.collect()) == [("interactions.Timestamp", 0, 0, 0), ("tickets.Timestamp", 0, 0, 0)]
