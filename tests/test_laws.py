"""Laws the results must obey, checked on the regular tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shopscope.plans import  logins, pricing
from tests.compare import normalised


@pytest.mark.parametrize("job", [
                                 logins.login_sessions_job, logins.login_velocity_job,
                                 logins.shared_ip_clusters_job, pricing.monthly_price_trends_job])
def test_partitioning_never_changes_a_result(spark, root, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(normalised(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_monthly_totals_add_up_to_quarters(spark, root):
    m = pricing.monthly_price_trends_job(spark, root)
    q = pricing.quarterly_price_trends_job(spark, root)
    rolled = (m.withColumn("order_quarter", F.quarter(F.make_date("order_year", "order_month", F.lit(1))))
              .groupBy("product_id", "order_year", "order_quarter")
              .agg(F.sum("total_sales").alias("s"), F.sum("total_qt").alias("u")))
    direct = q.select("product_id", "order_year", "order_quarter",
                      F.col("total_sales").alias("s2"), F.col("total_qt").alias("u2"))
    keys = ["product_id", "order_year", "order_quarter"]
    r, d = rolled.alias("r"), direct.alias("d")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
    diff = r.join(d, cond, "full_outer").filter(
        ~F.col("s").eqNullSafe(F.col("s2")) | ~F.col("u").eqNullSafe(F.col("u2")))
    assert diff.count() == 0
    assert rolled.count() == direct.count()


@pytest.mark.parametrize("job", [logins.login_sessions_job,
                                 logins.login_velocity_job,
                                 
                                 
                                 logins.customer_ip_first_seen_job, pricing.yoy_product_revenue_job])
def test_session_time_zone_never_changes_a_result(spark, root, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalised(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
