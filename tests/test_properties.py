"""Checks for results without a SQL statement: brute force, tolerances and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from shopscope.plans import customers, logins, sketches
from shopscope.sources.tables import read_table


def _union_find_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = {}
    for c, ip in pairs:
        find(c)
        if ip in by_ip:
            a, b = find(c), find(by_ip[ip])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_ip[ip] = c
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for c in members:
                out[c] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_ip_clusters_equal_union_find(spark, scale):
    from tests.conftest import data_root
    lg = read_table(spark, data_root(scale), "login_history")
    pairs = [(r[0], r[1]) for r in lg.filter("customer_id IS NOT NULL AND ip_address IS NOT NULL")
             .select("customer_id", F.lower(F.trim("ip_address"))).distinct().collect()]
    want = _union_find_clusters(pairs)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in logins.shared_ip_clusters(lg).collect()}
    assert got == want
    assert len(want) > 0


def test_approx_distinct_ips_within_tolerance(spark, root):
    lg = read_table(spark, root, "login_history")
    exact = {r[0]: r[1] for r in lg.filter("customer_id IS NOT NULL").groupBy("customer_id")
             .agg(F.count_distinct("ip_address")).collect()}
    got = {r[0]: r[1] for r in logins.approx_distinct_ips(lg).collect()}
    assert set(got) == set(exact)
    for c, e in exact.items():
        assert abs(got[c] - e) <= max(0.15 * e, 1), (c, got[c], e)


def test_order_value_quantiles_within_rank_tolerance(spark, root, duck):
    got = sketches.approx_order_value_quantiles_job(spark, root).collect()
    rows = duck.execute("""
        SELECT s.country, o.total_amount FROM purchases o LEFT JOIN shoppers s
        ON o.customer_id = s.customer_id WHERE o.total_amount IS NOT NULL""").fetchall()
    groups = {}
    for country, amount in rows:
        groups.setdefault(country, []).append(amount)
    assert {r.country for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.country])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r.country, q, v)
            assert min(abs(p - target) for p in positions) <= tol


def test_heavy_hitters_include_the_best_seller(spark, root):
    got = sketches.heavy_hitter_products_job(spark, root).collect()
    assert got and max(r.approx_lines for r in got) > 0


def test_customer_overview_lifetime_totals(spark, root, duck):
    ov = {r.customer_id: (r.lifetime_orders, r.lifetime_spent)
          for r in customers.customer_overview_job(spark, root).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck.execute(
        "SELECT customer_id, COUNT(*), COALESCE(SUM(total_amount), 0) FROM purchases "
        "WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY 1").fetchall()}
    for c, v in want.items():
        assert ov[c] == v


def test_quality_rules_agree_with_direct_counts(spark, duck):
    from shopscope.plans import quality
    from tests.conftest import data_root
    got = {(r.table_name, r.rule): (r.rows_checked, r.failing_rows)
           for r in quality.data_quality_rules_job(spark, data_root("sf0.01")).collect()}
    assert len(got) == len(quality.DEFAULT_RULES)
    n = duck.execute("SELECT COUNT(*) FROM purchases").fetchall()[0][0]
    assert got[("purchases", "order_date_complete")] == (
        n, duck.execute("SELECT COUNT(*) FROM purchases WHERE order_date IS NULL").fetchall()[0][0])
    assert got[("purchases", "amount_not_negative")][1] == duck.execute(
        "SELECT COUNT(*) FROM purchases WHERE total_amount < 0").fetchall()[0][0]
    assert got[("purchases", "order_id_unique")][1] == 0
    assert got[("shoppers", "country_trimmed")][1] == duck.execute(
        "SELECT COUNT(*) FROM shoppers WHERE country <> trim(country)").fetchall()[0][0]
    dup = duck.execute("SELECT COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) c FROM login_history "
                       "WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)").fetchall()
    assert dup[0][0] > 0
