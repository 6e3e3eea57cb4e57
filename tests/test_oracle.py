"""The jobs agree with independent DuckDB statements, on regular data and on odd rows."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over
from tripmart.operators.oracle_sql import ORACLE_SQL
from tripmart.plans import jobs

PURE = [
    "clean_trips", "enrich_trips", "conform_trips", "duplicate_trip_groups", "cleaning_rejections",
    "daily_revenue", "peak_hour_analysis", "payment_distribution", "top_routes", "trip_duration_analysis",
    "trip_duration_analysis_contiguous", "weekly_revenue", "verify_load", "report_reconciliation",
    "rides_by_hour", "rides_by_day", "ride_duration_breakdown", "shared_vs_solo", "driver_pay_vs_platform_cut",
    "ride_headlines", "zone_demand", "rides_by_platform", "rides_by_base", "rejections_by_drop",
    "rides_in_progress", "prior_ride_fare", "near_repeat_trips",
    "revenue_subtotals", "revenue_outliers", "shareable_rides",
]
WRITING = [
    "taxi_etl_run", "lake_partition_counts", "daily_revenue_for_date", "register_lake_table", "cluster_trips",
    "compact_trips", "taxi_etl_replace_month", "schema_audit", "publish_report_views", "publish_ride_panels",
    "quarantine_invalid_trips", "extend_trip_schema",
]
ORDERED = {
    "daily_revenue", "peak_hour_analysis", "payment_distribution", "top_routes", "trip_duration_analysis",
    "trip_duration_analysis_contiguous", "weekly_revenue", "rides_by_hour", "rides_by_day",
    "ride_duration_breakdown", "shared_vs_solo", "driver_pay_vs_platform_cut", "cleaning_rejections",
    "zone_demand", "rides_by_platform", "rides_by_base", "rejections_by_drop",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def zone(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", PURE)
def test_pure_query(spark, zone, name):
    assert_same_rows(getattr(jobs, name)(spark, zone), duckdb_over(zone), ORACLE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", WRITING)
def test_writing_query(spark, data_dir, name):
    zone = f"{data_dir}/odd"
    assert_same_rows(getattr(jobs, name)(spark, zone), duckdb_over(zone), ORACLE_SQL[name])
