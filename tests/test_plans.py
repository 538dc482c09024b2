"""Physical plans: no cartesian products or nested-loop joins, no Python UDFs, and
no single-partition funnel in the row-scale reports."""

import contextlib
import io

import pytest

from clickscope import jobs

# Reports built lazily from the tables (no writes, no streams, no model fitting).
LAZY = [
    "daily_funnel", "product_conversion", "conversion_anomalies", "anomalies_calendar_window", "sessionize",
    "session_summary", "session_funnel", "cart_abandonment", "last_touch_attribution", "first_touch_attribution",
    "last_non_direct_referrer", "referrer_revenue_daily", "unattributed_orders", "lookback_sweep",
    "linear_touch_attribution", "time_decay_attribution", "kpi_snapshot", "daily_kpis", "events_by_type",
    "top_products_placeholder", "top_products_by_lines", "daily_active_users", "hourly_traffic",
    "top_users_by_events", "user_rfm", "weekly_retention_cohorts", "category_daily_units", "null_profile",
    "vocabulary_violations", "canonical_events", "order_corrections", "orphan_event_products",
    "orphan_order_lines", "duplicate_catalog_keys", "buyers_without_events", "late_arrival_report",
    "load_events_tsv", "load_orders_tsv", "load_catalog_tsv", "landing_quarantine", "catalog_upsert",
    "co_viewed_pairs", "bought_together_rules", "approx_daily_active_users", "approx_segment_sessions",
    "approx_order_value_quantiles", "approx_top_viewed_products", "total_events",
]

# Reports whose single-partition steps are bounded by construction: a top-100
# ranking, a global sort (range-partitioned) and one-row aggregates.
BOUNDED_SINGLE_PARTITION = {
    "top_users_by_events", "top_products_by_lines", "top_products_placeholder", "kpi_snapshot",
    "approx_order_value_quantiles", "approx_top_viewed_products", "null_profile", "bought_together_rules",
    "total_events",
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan
