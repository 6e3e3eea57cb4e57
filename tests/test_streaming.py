"""Streams: exactly-once ingest across restarts and files, and late rides still counted."""

from __future__ import annotations

import datetime as dt
import os

from trips import raw_frame, trip
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import enrich_trips
from tripmart.plans.workspace import new_work_folder, unique_name
from tripmart.sources.lake import read_lake, register_lake_table, write_partitioned
from tripmart.sources.schemas import RIDE_SCHEMA
from tripmart.streaming.ingest import ingest_trip_stream
from tripmart.streaming.rides import latest_counts, rides_per_hour_stream


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def test_ingest_removes_repeats_across_files_and_restarts(spark):
    work = new_work_folder(spark, "test-stream")
    landing = {"feed": f"{work}/landing/feed"}
    os.makedirs(_local(landing["feed"]))
    lake, checkpoint = f"{work}/lake", f"{work}/checkpoint"
    a = [trip(PULocationID=i) for i in range(5)]
    b = [trip(PULocationID=i) for i in range(3, 8)] + [trip(passenger_count=0, PULocationID=50)]
    raw_frame(spark, a).coalesce(1).write.mode("append").parquet(landing["feed"])
    ingest_trip_stream(spark, landing, lake, checkpoint).awaitTermination()
    assert read_lake(spark, lake).count() == 5
    ingest_trip_stream(spark, landing, lake, checkpoint).awaitTermination()
    assert read_lake(spark, lake).count() == 5
    raw_frame(spark, b).coalesce(1).write.mode("append").parquet(landing["feed"])
    ingest_trip_stream(spark, landing, lake, checkpoint).awaitTermination()
    got = sorted(r.PULocationID for r in read_lake(spark, lake).collect())
    assert got == list(range(8))


def test_ingest_adds_to_a_batch_loaded_lake(spark):
    work = new_work_folder(spark, "test-stream-after-batch")
    landing, lake = {"feed": f"{work}/landing"}, f"{work}/lake"
    os.makedirs(_local(landing["feed"]))
    write_partitioned(enrich_trips(clean_trips(raw_frame(spark, [trip(PULocationID=i) for i in range(5)]))), lake)
    raw_frame(spark, [trip(PULocationID=i) for i in range(3, 8)]).coalesce(1).write.mode("append").parquet(landing["feed"])
    for checkpoint in ("first", "replayed"):  # a new checkpoint reads the same files again
        ingest_trip_stream(spark, landing, lake, f"{work}/{checkpoint}").awaitTermination()
        assert sorted(r.PULocationID for r in read_lake(spark, lake).collect()) == list(range(8))
    table = unique_name("streamed_lake")
    assert register_lake_table(spark, lake, table).count() == 8


def test_ride_counts_keep_late_records(spark):
    work = new_work_folder(spark, "test-rides")
    landing, output, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"

    def rides_at(*times):
        rows = []
        for t in times:
            row = dict.fromkeys(RIDE_SCHEMA.fieldNames())
            row["pickup_datetime"] = t
            rows.append(tuple(row.values()))
        return spark.createDataFrame(rows, RIDE_SCHEMA)

    july = dt.datetime(2025, 7, 10, 18, 5)
    rides_at(july, july, july.replace(hour=9)).coalesce(1).write.mode("append").parquet(landing)
    rides_per_hour_stream(spark, landing, output, checkpoint).awaitTermination()
    # A stray ride from years earlier and one more July ride arrive after a restart.
    rides_at(dt.datetime(2009, 1, 1, 0, 30), july).coalesce(1).write.mode("append").parquet(landing)
    rides_per_hour_stream(spark, landing, output, checkpoint).awaitTermination()
    got = {(r.pickup_date, r.pickup_hour): r.total_trips for r in latest_counts(spark, output).collect()}
    assert got == {(dt.date(2025, 7, 10), 18): 3, (dt.date(2025, 7, 10), 9): 1, (dt.date(2009, 1, 1), 0): 1}
    assert latest_counts(spark, f"{work}/nothing").count() == 0


def test_ingest_stopped_mid_run_resumes_exactly_once(spark):
    import time

    work = new_work_folder(spark, "test-stream-stop")
    landing = {"feed": f"{work}/landing/feed"}
    os.makedirs(_local(landing["feed"]))
    lake, checkpoint = f"{work}/lake", f"{work}/checkpoint"
    for i in range(4):
        rows = [trip(PULocationID=100 * i + k) for k in range(50)] + [trip(PULocationID=1)]
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing["feed"])
    query = ingest_trip_stream(
        spark, landing, lake, checkpoint, max_files_per_trigger=1, available_now=False, processing_time="0 seconds"
    )
    deadline = time.time() + 60
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    ingest_trip_stream(spark, landing, lake, checkpoint).awaitTermination()
    got = sorted(r.PULocationID for r in read_lake(spark, lake).collect())
    assert got == sorted({100 * i + k for i in range(4) for k in range(50)} | {1})
