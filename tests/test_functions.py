"""Row rules, derived columns and report arithmetic on hand-built trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trips import BASE_PICKUP, raw_frame, trip
from tripmart.functions import columns as C
from tripmart.operators import reports, rides
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.sources.schemas import RIDE_SCHEMA, TRIPS_SCHEMA


def load(spark, rows):
    return conform_trips(enrich_trips(clean_trips(raw_frame(spark, rows)))).collect()


def test_base_trip(spark):
    (row,) = enrich_trips(clean_trips(raw_frame(spark, [trip()]))).collect()
    assert row.trip_duration_minutes == 10.0
    assert (row.pickup_hour, row.pickup_day, row.pickup_month, row.pickup_year) == (18, 1, 1, 2024)
    assert row.revenue_per_mile == 7.5 and row.payment_type_desc == "Credit Card"
    t = conform_trips(enrich_trips(clean_trips(raw_frame(spark, [trip()]))))
    out = t.select(C.duration_bucket("trip_duration_minutes").alias("b"), C.week_start("pickup_date").alias("w")).first()
    assert out.b == "6-15 min" and out.w == dt.date(2024, 1, 1)


def test_row_rules(spark):
    rows = [
        trip(tpep_pickup_datetime=None),
        trip(tpep_dropoff_datetime=None),
        trip(trip_distance=0.0), trip(trip_distance=-1.0), trip(trip_distance=None),
        trip(fare_amount=0.0), trip(fare_amount=-3.0), trip(fare_amount=None),
        trip(passenger_count=0), trip(passenger_count=7), trip(passenger_count=None),
        trip(passenger_count=6, PULocationID=10),
        trip(passenger_count=1, PULocationID=11),
    ]
    kept = clean_trips(raw_frame(spark, rows)).collect()
    assert sorted(r.PULocationID for r in kept) == [10, 11]


def test_duplicates(spark):
    rows = [trip(tip_amount=None), trip(tip_amount=None), trip(VendorID=2), trip(VendorID=1, PULocationID=5)]
    kept = clean_trips(raw_frame(spark, rows, partitions=3)).collect()
    assert len(kept) == 3


def test_duration_bounds(spark):
    rows = [trip(seconds=s, PULocationID=i) for i, s in enumerate([-60, 0, 18000, 1, 17999])]
    rows.append(trip(tpep_pickup_datetime=BASE_PICKUP.replace(microsecond=900000), tpep_dropoff_datetime=BASE_PICKUP + dt.timedelta(seconds=1, microseconds=100000), PULocationID=20))
    rows.append(trip(tpep_pickup_datetime=BASE_PICKUP.replace(microsecond=100000), tpep_dropoff_datetime=BASE_PICKUP.replace(microsecond=900000), PULocationID=21))
    out = {r.PULocationID: r.trip_duration_minutes for r in enrich_trips(clean_trips(raw_frame(spark, rows))).collect()}
    assert set(out) == {3, 4, 20}
    assert out[20] == 1 / 60


def test_year_boundary(spark):
    start = dt.datetime(2023, 12, 31, 23, 55)
    (row,) = load(spark, [trip(tpep_pickup_datetime=start, seconds=900)])
    assert (row.pickup_year, row.pickup_month) == (2023, 12)
    df = spark.createDataFrame([row], TRIPS_SCHEMA)
    assert reports.weekly_revenue(df).first().week_start == dt.date(2023, 12, 25)


def test_revenue_per_mile_and_labels(spark):
    rows = [
        trip(total_amount=None, PULocationID=1),
        trip(total_amount=-5.0, PULocationID=2),
        trip(total_amount=2.01, PULocationID=3),
        trip(payment_type=0, PULocationID=4),
        trip(payment_type=5, PULocationID=5),
        trip(payment_type=None, PULocationID=6),
    ]
    out = {r.PULocationID: r for r in enrich_trips(clean_trips(raw_frame(spark, rows))).collect()}
    assert out[1].revenue_per_mile is None
    assert out[2].revenue_per_mile == -2.5
    assert out[3].revenue_per_mile == 1.01
    assert {out[i].payment_type_desc for i in (4, 5, 6)} == {"Unknown"}
    alone = spark.createDataFrame([(10.0, 0.0), (1.005, 1.0)], "t double, d double")
    assert [r[0] for r in alone.select(C.revenue_per_mile("t", "d")).collect()] == [0.0, 1.01]


def test_duration_buckets(spark):
    secs = [300, 360, 900, 960, 1800, 1860, 3600, 330, 930, 1830, 3601]
    gapped = ["0-5 min", "6-15 min", "6-15 min", "16-30 min", "16-30 min", "31-60 min", "31-60 min", "60+ min", "60+ min", "60+ min", "60+ min"]
    contiguous = gapped[:7] + ["6-15 min", "16-30 min", "31-60 min", "60+ min"]
    df = spark.createDataFrame([(s / 60,) for s in secs], "m double").select(F.col("m").cast("decimal(10,2)").alias("m"))
    assert [r[0] for r in df.select(C.duration_bucket("m")).collect()] == gapped
    assert [r[0] for r in df.select(C.duration_bucket("m", contiguous=True)).collect()] == contiguous
    assert spark.range(1).select(C.duration_bucket(F.lit(None).cast("decimal(10,2)"))).first()[0] == "60+ min"


def test_exact_means_and_shares(spark):
    rows = [trip(total_amount=1.00, PULocationID=1), trip(total_amount=1.01, PULocationID=2)]
    t = spark.createDataFrame(load(spark, rows), TRIPS_SCHEMA)
    assert reports.daily_revenue(t).first().avg_fare_per_trip == 1.01
    three = [trip(payment_type=p, PULocationID=p) for p in (1, 2, 3)]
    t3 = spark.createDataFrame(load(spark, three), TRIPS_SCHEMA)
    assert {r.percentage_share for r in reports.payment_distribution(t3).collect()} == {33.33}
    halves = spark.createDataFrame([(5,), (-5,), (15,), (-15,)], "c long").select(
        C.mean_dollars(F.col("c"), F.lit(10).cast("long")).alias("m")
    )
    assert [r.m for r in halves.collect()] == [0.01, -0.01, 0.02, -0.02]


def test_top_routes_rules(spark):
    rows = [trip(PULocationID=1, DOLocationID=2) for _ in range(100)]
    rows += [trip(PULocationID=2, DOLocationID=1, tpep_pickup_datetime=BASE_PICKUP + dt.timedelta(minutes=i), seconds=600) for i in range(101)]
    rows += [trip(PULocationID=None, DOLocationID=1, tpep_pickup_datetime=BASE_PICKUP + dt.timedelta(minutes=i), seconds=600) for i in range(150)]
    base = load(spark, rows)
    t = spark.createDataFrame(base, TRIPS_SCHEMA)
    got = [(r.pickup_zone, r.dropoff_zone, r.total_trips) for r in reports.top_routes(t).collect()]
    # The 100 copies of the first route collapse to one trip; the second has 101 distinct trips.
    assert got == [(2, 1, 101)]
    many = spark.range(51 * 102).select(
        (F.col("id") % 51).cast("int").alias("pu_location_id"), F.lit(7).alias("do_location_id"),
        F.lit(1).cast("decimal(10,2)").alias("total_amount"), F.lit(1).cast("decimal(10,2)").alias("trip_distance"),
    )
    top = reports.top_routes(many).collect()
    assert len(top) == 50 and [r.pickup_zone for r in top] == list(range(50))


def ride(trip_time, shared_match_flag):
    row = dict.fromkeys(RIDE_SCHEMA.fieldNames())
    row.update(
        pickup_datetime=dt.datetime(2025, 7, 1, 8), trip_time=trip_time, base_passenger_fare=10.0,
        driver_pay=2.0, shared_request_flag="N", shared_match_flag=shared_match_flag,
    )
    return tuple(row.values())


def test_ride_buckets_and_types(spark):
    df = spark.createDataFrame(
        [ride(599, "Y"), ride(600, "N"), ride(1200, None), ride(1800, "y"), ride(1801, "N"), ride(None, "N")],
        RIDE_SCHEMA,
    )
    got = [(r.duration_bucket, r.total_trips) for r in rides.ride_duration_breakdown(df).collect()]
    assert got == [("Under 10min", 1), ("10-20min", 1), ("20-30min", 2), ("Over 30min", 1), (None, 1)]
    assert [(r.ride_type, r.total_trips) for r in rides.shared_vs_solo(df).collect()] == [("Solo", 5), ("Shared", 1)]
    head = rides.ride_headlines(df).first()
    assert (head.total_trips, head.peak_hour, head.peak_hour_trips, head.solo_share, head.avg_platform_cut) == (
        6, 8, 6, 83.33, 8.0,
    )


def test_shares_and_means_stay_exact_past_double_precision(spark):
    # A share of 3 trillion trips in 7 trillion, and a mean of 9e15 cents over 3 values.
    df = spark.createDataFrame([(3_000_000_000_000, 7_000_000_000_000, 9_000_000_000_000_001, 3)], "p long, w long, c long, n long")
    row = df.select(
        C.percent_share(F.col("p"), F.col("w")).alias("share"), C.mean_dollars(F.col("c"), F.col("n")).alias("mean")
    ).first()
    assert row.share == 42.86
    assert row.mean == 30_000_000_000_000.0


def test_conform_rejects_amounts_too_large_unless_lenient(spark):
    huge = enrich_trips(clean_trips(raw_frame(spark, [trip(total_amount=123_456_789.0)])))
    with pytest.raises(Exception, match="(?i)overflow|NUMERIC_VALUE_OUT_OF_RANGE|cannot be represented"):
        conform_trips(huge).collect()
    assert conform_trips(huge, lenient=True).first().total_amount is None


def test_conform_rejects_amounts_too_large_without_ansi_mode(spark):
    frame = enrich_trips(raw_frame(spark, [trip(total_amount=123456789.0)]))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="cannot be represented"):
            conform_trips(frame).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
