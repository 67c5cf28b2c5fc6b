"""Physical plans: built-in expressions only, equi-joins, filters at the scan."""

import pytest

from souq.plans import analytics, listings, processing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    analytics.category_performance,
    analytics.profit_metrics,
    analytics.profit_report,
    listings.admin_dashboard,
    listings.order_detail,
    listings.unread_notifications,
    listings.product_catalog,
    processing.ingest_inbound_messages,
    processing.place_order_requests,
    processing.apply_status_updates,
    processing.apply_carrier_webhooks,
    processing.book_shipments,
    processing.constraint_audit,
    processing.validate_orders,
    processing.request_quota,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_batch_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_carrier_matching_uses_equi_joins(spark, small_dir):
    plan = _plan(processing.apply_carrier_webhooks(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(analytics.category_performance(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "created_at" in line]
    assert scans and all("PushedFilters: [" in s and "GreaterThanOrEqual(created_at" in s for s in scans)
    assert any("In(status" in s for s in scans)
