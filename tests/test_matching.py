"""Rides under way, the ride before a trip, near repeats and the two-way layout, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tripmart.operators import layout
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.operators.fleet import rides_in_progress, shareable_rides
from tripmart.operators.matching import near_repeat_trips, prior_ride_fare
from tripmart.plans.workspace import unique_name
from tripmart.sources.tables import create_trips_table, reload_table
from trips import raw_frame, trip

NOON = dt.datetime(2025, 3, 30, 2, 30)  # an hour that clocks skip where summer time begins
RIDES = "PULocationID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, base_passenger_fare double, trip_miles double"


def after(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def typed(spark, rows):
    return conform_trips(enrich_trips(clean_trips(raw_frame(spark, rows))))


def test_rides_ending_as_others_begin_do_not_overlap(spark):
    at = lambda h, m, s=0: dt.datetime(2025, 7, 1, h, m, s)
    rides = [(1, at(9, 50), at(10, 10)), (1, at(10, 5), at(10, 20)), (1, at(10, 20), at(10, 21)), (2, at(23, 59), at(23, 59) + dt.timedelta(minutes=121))]
    frame = spark.createDataFrame([(*r, 1.0, 1.0) for r in rides], RIDES)
    got = {(r.pickup_zone, r.hour_start.hour): (r.peak_rides, r.ride_seconds) for r in rides_in_progress(frame).collect()}
    assert got == {(1, 9): (1, 600), (1, 10): (2, 1560), (2, 23): (1, 60), (2, 0): (1, 3600), (2, 1): (1, 3600)}
    assert rides_in_progress(frame.limit(0)).count() == 0


def test_pairs_of_solo_rides(spark):
    midnight = dt.datetime(2025, 7, 2)
    starts = {1: [0, 200, 400], 2: [0, 200, 400, 600], 3: [0, 301], 4: [-100, 100, 100], 5: [-90_000, -100, 200, 400, 90_000], 6: [0, 300, 300.5]}
    rides = [(zone, 9, midnight + dt.timedelta(seconds=s), "N") for zone, times in starts.items() for s in times] + [(1, 9, midnight, "Y")]
    frame = spark.createDataFrame(rides, "PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz, shared_match_flag string")
    got = {r.pickup_zone: (r.solo_rides, r.possible_pairs) for r in shareable_rides(frame).collect()}
    assert got == {1: (3, 1), 2: (4, 2), 3: (2, 0), 4: (3, 1), 5: (5, 1), 6: (3, 1)}


@pytest.mark.parametrize("slice_minutes", [1, 60, 10_000_000])
def test_ride_before_each_trip(spark, slice_minutes):
    rng = random.Random(slice_minutes)
    rides = [(rng.choice([1, 1, 1, 2]), after(rng.randrange(-20_000, 20_000)), NOON, float(rng.randrange(3)), float(rng.randrange(3))) for _ in range(200)]
    rows = [trip(PULocationID=rng.choice([1, 1, 2, 3, None]), tpep_pickup_datetime=after(rng.randrange(-30_000, 30_000)), seconds=60 + i) for i in range(200)]
    rows += [trip(PULocationID=1, tpep_pickup_datetime=r[1], seconds=500) for r in rides[:20]]
    trips = typed(spark, rows)
    expected = []
    for t in trips.collect():
        earlier = [r for r in rides if r[0] == t.pu_location_id and r[1] < t.tpep_pickup_datetime]
        last = [r for r in earlier if r[1] == max(e[1] for e in earlier)]
        best = min(((r[3], r[4], r[1]) for r in last), default=(None, None, None))
        expected.append((t.vendor_id, t.tpep_pickup_datetime, t.pu_location_id, t.trip_distance, t.fare_amount, best[2], best[0], best[1]))
    got = prior_ride_fare(trips, spark.createDataFrame(rides, RIDES), slice_minutes).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_near_repeats_count_each_neighbour(spark):
    # 0, 50 and 100 seconds apart, then exactly 60 and just over 60 seconds; equal rows count each for itself.
    rows = [trip(PULocationID=None, tpep_pickup_datetime=after(s), seconds=300) for s in (0, 50, 100)]
    rows += [trip(PULocationID=5, tpep_pickup_datetime=after(s), seconds=300) for s in (0.25, 60.25, 120.250001)]
    rows += [trip(PULocationID=6, tpep_pickup_datetime=NOON, seconds=s, VendorID=v) for s, v in ((300, 1), (300, 2), (361, 1))]
    trips = typed(spark, rows)
    got = {(r.pu_location_id, r.tpep_pickup_datetime, r.vendor_id): r.near_repeats for r in near_repeat_trips(trips).collect()}
    assert got == {
        (None, after(0), 1): 1, (None, after(50), 1): 2, (None, after(100), 1): 1,
        (5, after(0.25), 1): 1, (5, after(60.25), 1): 1, (6, NOON, 1): 1, (6, NOON, 2): 1,
    }
    doubled = near_repeat_trips(trips.unionAll(trips))
    assert doubled.count() == 2 * len(rows) and doubled.agg(F.sum("near_repeats")).first()[0] % 2 == 0
    assert near_repeat_trips(trips, 0).count() == 2


@pytest.mark.parametrize("max_seconds", [0, 7, 60])
def test_near_repeats_across_the_edges_of_spans(spark, max_seconds):
    rng = random.Random(max_seconds)
    hour = dt.datetime(1969, 12, 31, 23, 0)
    starts = [hour + dt.timedelta(seconds=rng.choice([0, 3600, 7200]) + rng.randrange(-70, 70)) for _ in range(150)]
    rows = [trip(DOLocationID=rng.choice([1, 2]), VendorID=i, tpep_pickup_datetime=at, seconds=600 + rng.randrange(-40, 40)) for i, at in enumerate(starts)]
    rows += [row | {"VendorID": 1000 + i} for i, row in enumerate(rows[:20])]
    reach = dt.timedelta(seconds=max_seconds)
    times = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    expected = {
        a["VendorID"]: near
        for a in rows
        if (near := sum(a["DOLocationID"] == b["DOLocationID"] and all(abs(a[t] - b[t]) <= reach for t in times) for b in rows) - 1)
    }
    assert {r.vendor_id: r.near_repeats for r in near_repeat_trips(typed(spark, rows), max_seconds).collect()} == expected


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_near_repeats_copy_few_trips(spark, tmp_path):
    rng = random.Random(5)
    rows = [trip(PULocationID=rng.randrange(1, 60), tpep_pickup_datetime=after(rng.randrange(10**6)), seconds=rng.randrange(60, 3000)) for _ in range(2000)]
    typed(spark, rows).write.parquet(f"{tmp_path}/trips")
    # A fixed plan lists its exchanges; without broadcasts it is the plan of a large table.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_repeat_trips(spark.read.parquet(f"{tmp_path}/trips"))
        found.collect()
        assert 0 < shuffled_rows(found._jdf.queryExecution().executedPlan()) < 4 * len(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_queries_on_a_date_or_a_zone_read_a_small_part(spark, tmp_path):
    rng = random.Random(1)
    start = dt.datetime(2025, 7, 1)
    rows = [
        trip(PULocationID=rng.choice([None, *range(1, 60)]), tpep_pickup_datetime=start + dt.timedelta(hours=rng.randrange(720)), seconds=60 + i)
        for i in range(2000)
    ]
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{tmp_path}/table")
    reload_table(typed(spark, rows), table)
    stored = layout.cluster_by_date_and_zone(spark, table, f"{tmp_path}/clustered")
    trips = spark.table(table)
    assert stored.columns == trips.columns and stored.exceptAll(trips).isEmpty() and stored.count() == 2000
    files = {}
    for r in stored.select("pickup_date", "pu_location_id", "_metadata.file_path").collect():
        files.setdefault(r.file_path, []).append(r)
    for column, values, read in (("pickup_date", 30, dt.date.fromisoformat), ("pu_location_id", 59, int)):
        got = layout.rows_to_read(stored).where(F.col("filter_column") == column).collect()
        assert len(got) == values and sum(r.rows_to_read for r in got) / values < 500
        held = [([r[column] for r in rows if r[column] is not None], len(rows)) for rows in files.values()]
        for r in got:
            assert r.trips <= r.rows_to_read == sum(n for known, n in held if known and min(known) <= read(r.filter_value) <= max(known))
    with pytest.raises(ValueError, match="overlaps"):
        layout.cluster_by_date_and_zone(spark, table, f"{tmp_path}/table/inside")
