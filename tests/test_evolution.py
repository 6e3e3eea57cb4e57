"""Columns that differ between drops: a new charge, and files of one folder with other types."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.plans import evolution
from tripmart.plans.pipeline import run_pipeline
from tripmart.plans.workspace import unique_name
from tripmart.sources.raw import read_raw_folder
from tripmart.sources.tables import create_trips_table
from trips import raw_frame, trip

CHARGE = "cbd_fee"


@pytest.mark.parametrize("by_month", [True, False])
def test_new_charge_reaches_lake_and_table(spark, tmp_path, by_month):
    first = [trip(seconds=60), trip(seconds=90)]
    # Made up: the next drop repeats a trip without the charge, and has one trip twice that differs in the charge only.
    following = raw_frame(spark, [trip(seconds=60), trip(seconds=200), trip(tpep_pickup_datetime=dt.datetime(2024, 2, 1), seconds=60)])
    following = following.withColumn(CHARGE, F.when(F.col("tpep_dropoff_datetime") != first[0]["tpep_dropoff_datetime"], 0.755))
    following = following.unionByName(following.where(f"{CHARGE} IS NOT NULL").limit(1).withColumn(CHARGE, F.lit(0.0)))
    raw_frame(spark, first).write.parquet(f"{tmp_path}/first")
    following.write.parquet(f"{tmp_path}/next")
    table, lake = unique_name("trips"), f"{tmp_path}/lake"
    create_trips_table(spark, table, location=f"{tmp_path}/table", by_month=by_month)
    run_pipeline(spark, f"{tmp_path}/first", lake, table)
    for _ in range(2):
        evolution.add_drop_with_charge(spark, f"{tmp_path}/next", lake, table, CHARGE)
        stored = spark.table(table)
        assert sorted(str(r[0]) for r in stored.select(CHARGE).collect()) == ["0.00", "0.76", "0.76", "None", "None"]
        assert evolution.read_extended_lake(spark, lake, CHARGE).count() == 5
    run_pipeline(spark, f"{tmp_path}/first", lake, table)  # an ordinary load still fits the longer table
    assert spark.table(table).select(F.count("*"), F.count(CHARGE)).first()[:] == (2, 0)


def test_folder_of_files_with_other_types(spark, tmp_path):
    for number in range(5):
        rows = raw_frame(spark, [trip(passenger_count=number + 1)])
        if number in (1, 2, 4):
            rows = rows.withColumn("passenger_count", F.col("passenger_count").cast("double")).withColumn("extra_column", F.lit(1))
        rows.write.parquet(f"{tmp_path}/raw/2025-0{number + 1}")
    got = read_raw_folder(spark, f"{tmp_path}/raw")
    assert got.schema == raw_frame(spark, []).schema and sorted(r.passenger_count for r in got.collect()) == [1, 2, 3, 4, 5]
