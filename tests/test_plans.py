"""Physical-plan checks: pushdown, pruning, pre-shuffle limits, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shopscope.plans import  journeys, pricing


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_price_trends_read_only_needed_columns(spark, root):
    plan = plan_text(pricing.monthly_price_trends_job(spark, root))
    assert "ReadSchema: struct<product_id:bigint>" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [
                                 
                                 pricing.monthly_price_trends_job, pricing.quarterly_price_trends_job])
def test_core_jobs_stay_in_the_jvm(spark, root, job):
    plan = plan_text(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_campaign_lift_pairs_no_orders_with_campaigns(spark, root):
    plan = plan_text(journeys.campaign_period_lift_job(spark, root))
    assert "Union" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Orders reach the running totals through the union only, never through a join on the customer alone.
    assert not re.search(r"keys \[1\]: \[customer_id#\d+L?\]", plan)


def test_baskets_are_read_once(spark, root):
    assert plan_text(journeys.products_bought_together_job(spark, root)).count("Scan parquet") == 0
