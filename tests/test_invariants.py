"""Cleaning is idempotent; results do not depend on partitioning or the session time zone."""

from __future__ import annotations

from tripmart.operators import reports, rides
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.plans import jobs
from tripmart.sources.raw import read_raw_zone, read_rides


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cleaning_is_idempotent(spark, data_dir):
    raw = read_raw_zone(spark, jobs.taxi_sources(f"{data_dir}/odd"))
    once = clean_trips(raw)
    assert _rows(clean_trips(once)) == _rows(once)


def test_partition_count_does_not_matter(spark, data_dir):
    raw = read_raw_zone(spark, jobs.taxi_sources(f"{data_dir}/odd"))
    few = conform_trips(enrich_trips(clean_trips(raw.coalesce(1))))
    many = conform_trips(enrich_trips(clean_trips(raw.repartition(13))))
    for name in reports.REPORT_NAMES:
        assert _rows(reports.report(few, name)) == _rows(reports.report(many, name))


def test_session_time_zone_does_not_matter(spark, data_dir):
    zone = f"{data_dir}/odd"
    before_zone = spark.conf.get("spark.sql.session.timeZone")

    def results():
        t = conform_trips(enrich_trips(clean_trips(read_raw_zone(spark, jobs.taxi_sources(zone)))))
        r = read_rides(spark, jobs.ride_files(zone))
        return [_rows(reports.daily_revenue(t)), _rows(reports.peak_hour_analysis(t)), _rows(rides.rides_by_hour(r))]

    base = results()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before_zone)
    assert shifted == base
