"""Rejection counts, quarantine and duplicate groups: laws, and a heavily repeated row."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from trips import raw_frame, trip
from tripmart.operators import quality
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import enrich_trips
from tripmart.plans import jobs
from tripmart.sources.raw import read_raw_zone


def test_laws_on_odd_rows(spark, data_dir):
    zone = f"{data_dir}/odd"
    raw = read_raw_zone(spark, jobs.taxi_sources(zone), source_column="source_table")
    reasons = {r.reason: r.records for r in quality.cleaning_rejections(raw.drop("source_table")).collect()}
    assert sum(reasons.values()) == raw.count()
    assert reasons["kept"] == enrich_trips(clean_trips(raw.drop("source_table"))).count()
    quarantined = quality.quarantine_invalid_trips(raw)
    assert dict(Counter(r.reason for r in quarantined.select("reason").collect())) == {
        k: v for k, v in reasons.items() if k != "kept"
    }
    groups = quality.duplicate_trip_groups(raw.drop("source_table"))
    removed = groups.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert removed == raw.count() - raw.drop("source_table").distinct().count()


def test_hot_row_across_partitions_and_sources(spark):
    hot = trip(PULocationID=132)
    rows = [hot] * 3000 + [trip(PULocationID=i, tip_amount=float(i)) for i in range(300)] + [trip(seconds=-5, PULocationID=7)] * 3
    df = raw_frame(spark, rows, partitions=6).withColumn(
        "source_table", F.when(F.rand(3) < 0.5, "taxi_trips").otherwise("taxi_trips_next")
    )
    out = Counter((r.PULocationID, r.reason) for r in quality.quarantine_invalid_trips(df).collect())
    assert out[(132, "duplicate")] == 2999
    assert out[(7, "duplicate")] == 2 and out[(7, "bad_duration")] == 1
    assert sum(out.values()) == 2999 + 2 + 1  # the 300 distinct trips are all kept
    rej = {r.reason: r.records for r in quality.cleaning_rejections(df.drop("source_table")).collect()}
    assert rej == {"duplicate": 3001, "bad_duration": 1, "kept": 301}


def test_quarantine_job_writes_a_folder(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    out = jobs.quarantine_invalid_trips(spark, zone)
    files = out.inputFiles()
    assert files and all("/quarantine/reason=" in f for f in files)
    reasons = {r.reason: r.records for r in jobs.cleaning_rejections(spark, zone).collect()}
    assert out.count() == sum(v for k, v in reasons.items() if k != "kept")


def test_late_rows_count_pickups_before_the_drop_month(spark):
    at = lambda *when: trip(tpep_pickup_datetime=when and dt.datetime(*when) or None)
    july = [at(2025, 7, 1), at(2025, 6, 30, 23, 59, 59), at(2009, 1, 1), at(2009, 1, 1), at(2025, 8, 2), at()]
    august = [at(2025, 7, 31, 23, 59, 59), at(2025, 8, 1), at(2026, 3, 1)]
    raw = raw_frame(spark, july).withColumn("source_table", F.lit("a")).unionByName(
        raw_frame(spark, august).withColumn("source_table", F.lit("b"))
    )
    got = quality.late_rows_by_drop(raw, {"a": dt.date(2025, 7, 1), "b": dt.date(2025, 8, 1)})
    assert [tuple(r) for r in got.collect()] == [("a", 2009, 1, 2), ("a", 2025, 6, 1), ("b", 2025, 7, 1)]
    assert got.dtypes == [("source_table", "string"), ("pickup_year", "int"), ("pickup_month", "int"), ("late_rows", "bigint")]
