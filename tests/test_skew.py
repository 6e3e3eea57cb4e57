"""A pickup date holding a third of all rows is split across tasks, never written by one."""

from __future__ import annotations

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tripmart.operators import maintenance
from tripmart.plans.workspace import new_work_folder, unique_name
from tripmart.sources.lake import write_partitioned
from tripmart.sources.schemas import TRIPS_COLUMNS


@contextmanager
def small_tasks(spark):
    """Make adaptive execution treat a few hundred kilobytes as a full task."""
    keys = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed_trips(spark):
    # Made-up typed trips: 60,000 rows over 31 July dates, a third of them on July 4th.
    n = 60_000
    day = F.when(F.col("id") % 3 == 0, F.lit(4)).otherwise(F.col("id") % 31 + 1)
    ts = F.make_timestamp_ntz(F.lit(2025), F.lit(7), day, F.col("id") % 24, F.col("id") % 60, F.lit(0))
    rows = spark.range(n).select(
        F.col("id").cast("int").alias("vendor_id"),
        ts.alias("tpep_pickup_datetime"),
        (ts + F.expr("INTERVAL 10 MINUTES")).alias("tpep_dropoff_datetime"),
        F.to_date(ts).alias("pickup_date"),
        F.hour(ts).alias("pickup_hour"),
        F.dayofweek(ts).alias("pickup_day"),
        F.lit(7).alias("pickup_month"),
        F.lit(2025).alias("pickup_year"),
    )
    for name in TRIPS_COLUMNS[8:]:
        if name in ("store_and_fwd_flag", "payment_type_desc"):
            rows = rows.withColumn(name, F.lit("N"))
        elif name in ("pu_location_id", "do_location_id", "rate_code_id", "passenger_count", "payment_type"):
            rows = rows.withColumn(name, (F.col("vendor_id") % 7).cast("int"))
        else:
            rows = rows.withColumn(name, (F.col("vendor_id") % 5000 / 100).cast("decimal(10,2)"))
    return rows.select(*TRIPS_COLUMNS).repartition(8)


def test_cluster_splits_a_hot_date(spark, skewed_trips):
    work = new_work_folder(spark, "test-skew")
    name = unique_name("skewed")
    with small_tasks(spark):
        maintenance.cluster_trips(skewed_trips, name, 4, f"{work}/{name}")
    audit = {r.pickup_date: r for r in maintenance.layout_audit(spark, name).collect()}
    hot = [r for d, r in audit.items() if d.day == 4][0]
    assert hot.total_trips == skewed_trips.filter(F.dayofmonth("pickup_date") == 4).count() > 20_000
    assert hot.n_files > 1, "the hot date should be written by several tasks"
    files = (
        spark.table(name).filter(F.dayofmonth("pickup_date") == 4)
        .groupBy(F.col("_metadata.file_name").alias("f")).count().collect()
    )
    assert max(r["count"] for r in files) < hot.total_trips
    buckets = {re.search(r"_(\d{5})(?:\.c\d+)?\.", r.f).group(1) for r in files}
    assert len(buckets) == 1, "all of a date's files stay in its bucket"
    assert spark.table(name).count() == skewed_trips.count()


def test_lake_write_splits_a_hot_date(spark, skewed_trips):
    path = f"{new_work_folder(spark, 'test-skew-lake')}/lake"
    enriched_like = skewed_trips.withColumnsRenamed(
        {"vendor_id": "VendorID", "pu_location_id": "PULocationID", "do_location_id": "DOLocationID",
         "rate_code_id": "RatecodeID"}
    )
    with small_tasks(spark):
        write_partitioned(enriched_like, path)
    files = (
        spark.read.parquet(path).filter(F.dayofmonth("pickup_date") == 4)
        .groupBy(F.col("_metadata.file_path").alias("f")).count().collect()
    )
    assert len(files) > 1
    assert sum(r["count"] for r in files) == skewed_trips.filter(F.dayofmonth("pickup_date") == 4).count()
