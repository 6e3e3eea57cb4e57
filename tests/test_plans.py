"""Physical plans: pushed filters, pruned columns, top-k, co-located dates, no Python."""

from __future__ import annotations

from tripmart.operators import reports, rides
from tripmart.plans import jobs
from tripmart.plans.pipeline import build_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_rules_reach_the_scan(spark, data_dir):
    plan = _plan(build_trips(spark, jobs.taxi_sources(f"{data_dir}/sf0.001")))
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount)" in plan


def test_ride_panels_read_only_needed_columns(spark, data_dir):
    plan = _plan(rides.rides_by_hour(jobs.read_ride_feed(spark, f"{data_dir}/sf0.001")))
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan


def test_top_routes_is_a_top_k(spark, data_dir):
    plan = _plan(reports.top_routes(build_trips(spark, jobs.taxi_sources(f"{data_dir}/sf0.001"))))
    assert "TakeOrderedAndProject" in plan


def test_no_python_evaluation(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    t = build_trips(spark, jobs.taxi_sources(zone))
    frames = [reports.report(t, n) for n in reports.REPORT_NAMES]
    frames += [rides.panel(jobs.read_ride_feed(spark, zone), n) for n in rides.PANEL_NAMES]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
