"""The batch load: replacement, reruns, refusal of overlapping folders, partition pruning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import enrich_trips
from tripmart.plans import jobs
from tripmart.plans.pipeline import run_pipeline
from tripmart.plans.workspace import new_work_folder, unique_name
from tripmart.sources.lake import read_lake, read_lake_day, register_lake_table, write_partitioned
from tripmart.sources.raw import read_raw_zone
from tripmart.sources.schemas import RAW_TRIP_SCHEMA
from tripmart.sources.tables import create_trips_table


def _fresh(spark):
    work = new_work_folder(spark, "test")
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{work}/table", buckets=4)
    return work, f"{work}/lake", table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_run_twice_equals_once(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    _, lake, table = _fresh(spark)
    first = run_pipeline(spark, jobs.taxi_sources(zone), lake, table).first()
    lake_once, table_once = _rows(read_lake(spark, lake)), _rows(spark.table(table))
    second = run_pipeline(spark, jobs.taxi_sources(zone), lake, table).first()
    assert first == second
    assert first.raw_records >= first.enriched_records == len(lake_once) == len(table_once)
    assert _rows(read_lake(spark, lake)) == lake_once and _rows(spark.table(table)) == table_once


def test_second_drop_replaces_first(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    _, lake, table = _fresh(spark)
    run_pipeline(spark, jobs.taxi_sources(zone, ("taxi_trips",)), lake, table)
    run_pipeline(spark, jobs.taxi_sources(zone, ("taxi_trips_next",)), lake, table)
    expected = enrich_trips(clean_trips(read_raw_zone(spark, jobs.taxi_sources(zone, ("taxi_trips_next",)))))
    assert read_lake(spark, lake).count() == expected.count() == spark.table(table).count()
    months = {(r.pickup_year, r.pickup_month) for r in expected.select("pickup_year", "pickup_month").distinct().collect()}
    folders = {
        (int(y.split("=")[1]), int(m.split("=")[1]))
        for y in os.listdir(lake.replace("file:", "")) if y.startswith("pickup_year=")
        for m in os.listdir(os.path.join(lake.replace("file:", ""), y)) if m.startswith("pickup_month=")
    }
    assert folders == months


def test_overlapping_lake_is_refused(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError, match="overlaps"):
        run_pipeline(spark, jobs.taxi_sources(zone), zone, unique_name("never"))


def test_day_query_prunes_partitions(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    _, lake, table = _fresh(spark)
    run_pipeline(spark, jobs.taxi_sources(zone), lake, table)
    day = read_lake_day(spark, lake, dt.date(2025, 7, 15))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_year" in plan and "(pickup_month" in plan
    read = {r.f for r in day.select(F.col("_metadata.file_path").alias("f")).distinct().collect()}
    assert read and all("pickup_year=2025/pickup_month=7/" in f for f in read)


def test_lake_table_sees_new_partitions(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    _, lake, table = _fresh(spark)
    run_pipeline(spark, jobs.taxi_sources(zone, ("taxi_trips",)), lake, table)
    name = unique_name("lake")
    assert register_lake_table(spark, lake, name).count() == read_lake(spark, lake).count()
    run_pipeline(spark, jobs.taxi_sources(zone, ("taxi_trips_next",)), lake, table)
    again = register_lake_table(spark, lake, name)
    assert again.count() == read_lake(spark, lake).count()
    assert again.filter(F.col("pickup_month") == 8).count() > 0


def test_empty_lake_registers(spark):
    lake = f"{new_work_folder(spark, 'test-empty')}/lake"
    empty = enrich_trips(clean_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA)))
    write_partitioned(empty, lake)
    out = register_lake_table(spark, lake, unique_name("empty_lake"))
    assert out.count() == 0 and out.columns == empty.columns
