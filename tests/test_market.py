"""Ride lake, market share and travel times agree with plain DuckDB statements; views follow their table."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over
from tripmart.operators import reports, rides
from tripmart.operators.oracle_sql import (
    REPORT_VIEWS_AFTER_RELOAD_SQL,
    RIDE_LAKE_SQL,
    TAXI_RIDE_HAIL_SHARE_SQL,
    ZONE_TRAVEL_TIMES_SQL,
)
from tripmart.plans import jobs
from tripmart.plans.workspace import unique_name


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.ride_lake_run, RIDE_LAKE_SQL),
        (jobs.taxi_ride_hail_share, TAXI_RIDE_HAIL_SHARE_SQL),
        (jobs.zone_travel_times, ZONE_TRAVEL_TIMES_SQL),
        (jobs.report_views_after_reload, REPORT_VIEWS_AFTER_RELOAD_SQL),
    ],
)
def test_job(spark, data_dir, size, job, sql):
    zone = f"{data_dir}/{size}"
    assert_same_rows(job(spark, zone), duckdb_over(zone), sql)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_views_return_the_rows_of_their_reports(spark, data_dir, size):
    zone = f"{data_dir}/{size}"
    table, ride_table = jobs.load_zone(spark, zone).table, unique_name("rides")
    reports.publish_report_views(spark, table)
    rides.register_ride_files(spark, jobs.ride_files(zone), ride_table)
    rides.publish_panel_views(spark, ride_table)
    client = spark.newSession()
    for names, query, source in ((reports.REPORT_NAMES, reports.report, table), (rides.PANEL_NAMES, rides.panel, ride_table)):
        for name in names:
            expected = query(spark.table(source), name)
            view = client.table(f"vw_{name}")
            assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema]
            assert view.collect() == expected.collect(), name


def test_panel_views_show_each_new_ride_file(spark, data_dir, tmp_path):
    files, table = str(tmp_path / "rides"), unique_name("rides")
    feed = jobs.read_ride_feed(spark, f"{data_dir}/sf0.001")
    for arrived in (1, 2, 3):
        feed.write.mode("append").parquet(files)
        rides.register_ride_files(spark, files, table)
        if arrived == 1:
            rides.publish_panel_views(spark, table, prefix="vw_new_")
        total = sum(row.total_trips for row in spark.table("vw_new_rides_by_hour").collect())
        assert total == arrived * feed.count()
