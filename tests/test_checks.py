"""Load checks agree with each other; views compute when read."""

from __future__ import annotations

from tripmart.operators import reports, rides
from tripmart.plans import jobs
from tripmart.plans.pipeline import  run_pipeline
from tripmart.plans.workspace import new_work_folder, unique_name
from tripmart.sources.raw import read_raw_zone
from tripmart.sources.tables import create_trips_table


def test_views_show_a_reload(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    work = new_work_folder(spark, "test-views")
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{work}/table")
    run_pipeline(spark, jobs.taxi_sources(zone, ("taxi_trips",)), f"{work}/lake", table)
    counts = {r.view_name: r.row_count for r in reports.publish_report_views(spark, table).collect()}
    assert set(counts) == {f"vw_{n}" for n in reports.REPORT_NAMES}
    before = spark.table("vw_daily_revenue").groupBy().sum("total_trips").first()[0]
    run_pipeline(spark, jobs.taxi_sources(zone), f"{work}/lake", table)
    after = spark.table("vw_daily_revenue").groupBy().sum("total_trips").first()[0]
    assert after == spark.table(table).count() > before
    reports.publish_report_views(spark, table)  # publishing again replaces the views


def test_panel_views(spark, data_dir):
    table = unique_name("rides")
    rides.register_ride_files(spark, jobs.ride_files(f"{data_dir}/sf0.001"), table)
    counts = {r.view_name: r.row_count for r in rides.publish_panel_views(spark, table).collect()}
    assert counts["vw_rides_by_hour"] == 24 and counts["vw_shared_vs_solo"] == 2


def test_global_views_are_seen_by_other_sessions(spark, data_dir):
    table = unique_name("rides")
    rides.register_ride_files(spark, jobs.ride_files(f"{data_dir}/sf0.001"), table)
    rides.publish_panel_views(spark, table, prefix="vwg_", scope="global")
    other = spark.newSession()
    assert other.table("global_temp.vwg_rides_by_hour").count() == 24


def test_qualified_table_creates_its_namespace(spark):
    work = new_work_folder(spark, "test-namespace")
    namespace = unique_name("trips_ns")
    create_trips_table(spark, f"{namespace}.trips", location=f"{work}/trips", namespace_location=f"{work}/ns")
    assert spark.catalog.databaseExists(namespace)
    assert spark.table(f"{namespace}.trips").count() == 0
