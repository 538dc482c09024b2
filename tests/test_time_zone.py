"""Days and hours are UTC whatever the session time zone."""

import pytest

from clickscope import jobs
from tests.oracle import rows_of_spark

NAMES = ["daily_funnel", "hourly_traffic", "late_arrival_report", "daily_kpis", "load_orders_tsv", "sessionize"]


@pytest.mark.parametrize("name", NAMES)
def test_results_do_not_depend_on_session_time_zone(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(rows_of_spark(getattr(jobs, name)(spark, odd_dir)))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted(rows_of_spark(getattr(jobs, name)(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
