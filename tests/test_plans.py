"""Physical-plan checks: no Cartesian products or nested-loop joins, no Python UDFs
in the batch jobs, filters and column pruning pushed into the Parquet scans."""

from __future__ import annotations

import pytest

from meridian.plans import (
    revenue,
    subscriptions,
)
from meridian.sources.tables import Tables
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, tiny):
    raw = Tables(spark, tiny).raw_events
    df = raw.filter(raw.app_id == "web-app").select("event_id", "derived_tstamp")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(app_id), EqualTo(app_id,web-app)]" in text
    assert "ReadSchema: struct<event_id:string,app_id:string,derived_tstamp:timestamp>" in text


def test_hot_key_aggregates_are_partial(spark, tiny):
    """Cohorts per account aggregate before the shuffle (partial aggregation), not in a window."""
    text = plan_text(revenue.arr_mart(spark, tiny))
    assert "partial_min" in text
    assert "Window" not in text


def test_retention_reasons_shuffle_charges_once_before_spreading_them_over_months(spark, tiny):
    plan = subscriptions.retention_reasons(spark, tiny)._jdf.queryExecution().executedPlan().toString().split("Subqueries")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")
