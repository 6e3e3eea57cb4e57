"""Targets that overlap their sources are refused, however the paths are written."""

import pytest

from tripmart.operators.rides import register_ride_files
from tripmart.plans.pipeline import run_pipeline
from tripmart.plans.workspace import unique_name
from tripmart.sources.paths import paths_overlap
from tripmart.sources.schemas import RIDE_SCHEMA
from tripmart.sources.tables import create_trips_table
from trips import raw_frame, trip

OVERLAPPING = [
    ("s3://bucket/raw/lake", "s3a://bucket/raw"), ("hdfs://nn:8020/data/raw/lake", "/data/raw"), ("hdfs://nn/data/raw", "hdfs://nn:8020/data/raw/july"),
    ("/data/raw/lake", "/data/raw/*"), ("/data/raw", "/data/*/july"), ("/data/raw/../raw//july/", "file:///data/raw"),
    ("/data/{raw,other}/x", "/data/raw"), ("/data/raw", "/data/raw"), ("file:/data/raw/a", "file:///data/raw"),
]
APART = [
    ("s3://bucket/lake", "s3a://bucket/raw"), ("s3://one/raw", "s3://two/raw"), ("/data/rawer", "/data/raw"), ("/data/lake", "/data/raw/*"),
    ("hdfs://nn/data/raw", "s3://nn/data/raw"), ("/data/lake/july", "/data/raw*/july"),
]


def test_overlap():
    assert [pair for pair in OVERLAPPING if not (paths_overlap(*pair) and paths_overlap(*reversed(pair)))] == []
    assert [pair for pair in APART if paths_overlap(*pair) or paths_overlap(*reversed(pair))] == []


def test_load_into_a_wildcard_source_leaves_the_raw_files(spark, tmp_path):
    raw_frame(spark, [trip()]).write.parquet(f"{tmp_path}/raw/july")
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{tmp_path}/table")
    with pytest.raises(ValueError, match="overlaps"):
        run_pipeline(spark, f"{tmp_path}/raw/*", f"{tmp_path}/raw/july", table)
    assert spark.read.parquet(f"{tmp_path}/raw/july").count() == 1


def test_ride_table_follows_a_new_path(spark, tmp_path):
    for name, rows in (("old", 1), ("new", 3)):
        spark.range(rows).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in RIDE_SCHEMA]).write.parquet(f"{tmp_path}/{name}")
    table = unique_name("rides")
    assert [register_ride_files(spark, f"{tmp_path}/{name}", table).count() for name in ("old", "old", "new")] == [1, 1, 3]
    trips = unique_name("trips")
    create_trips_table(spark, trips, location=f"{tmp_path}/trips")
    with pytest.raises(ValueError, match="refusing"):
        register_ride_files(spark, f"{tmp_path}/new", trips)
