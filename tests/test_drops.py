"""Drops that arrive, come again corrected, and loads that stop part-way."""

from __future__ import annotations

import datetime as dt
import functools

import pytest

from tripmart.operators import report_sums, reports
from tripmart.plans import drops
from tripmart.plans.drops import load_drop
from tripmart.plans.pipeline import build_trips
from tripmart.plans.workspace import unique_name
from tripmart.sources.lake import read_lake
from tripmart.sources.tables import create_trips_table
from trips import raw_frame, trip

JULY, AUGUST, STRAY = dt.datetime(2025, 7, 3, 9), dt.datetime(2025, 8, 5, 9), dt.datetime(2009, 1, 1, 9)
SHARED = trip(tpep_pickup_datetime=JULY, seconds=60, fare_amount=5.0)
# Made-up drops: both hold one equal July trip; the first version of July also has a stray date and a trip that is withdrawn.
FIRST = [SHARED, SHARED, trip(tpep_pickup_datetime=JULY, seconds=90), trip(tpep_pickup_datetime=STRAY, seconds=90)]
SECOND = [SHARED, trip(tpep_pickup_datetime=AUGUST, seconds=90), trip(tpep_pickup_datetime=JULY, seconds=400, total_amount=None)]
CORRECTED = [trip(tpep_pickup_datetime=JULY, seconds=120)]


@pytest.fixture
def place(spark, tmp_path, request):
    """Folders and a table for one test, with the drops' files."""
    for name, rows in {"july": FIRST, "august": SECOND, "july-again": CORRECTED, "empty": []}.items():
        raw_frame(spark, rows).write.parquet(f"{tmp_path}/raw/{name}")
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{tmp_path}/table", by_month=getattr(request, "param", True))

    def load(drop, file, **options):
        return load_drop(spark, drop, f"{tmp_path}/raw/{file}", f"{tmp_path}/record", f"{tmp_path}/lake", table, **options)

    def holds(*files):
        expected = build_trips(spark, [f"{tmp_path}/raw/{f}" for f in files])
        stored = spark.table(table).select(*expected.columns)
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
        assert read_lake(spark, f"{tmp_path}/lake").count() == expected.count()

    return load, holds, table, tmp_path


@pytest.mark.parametrize("place", [True, False], ids=["by month", "whole"], indirect=True)
def test_corrected_drop_replaces_only_its_own_trips(spark, place):
    load, holds, _, _ = place
    assert load("july", "july") == [200901, 202507]
    load("august", "august")
    holds("july", "august")
    for _ in range(2):
        assert 202508 not in load("july", "july-again")
    holds("july-again", "august")
    load("august", "empty")
    load("july", "empty")
    holds("empty")


def test_next_load_repairs_one_that_stopped(spark, place, monkeypatch):
    load, holds, _, _ = place
    load("july", "july")
    with monkeypatch.context() as broken:
        # The table load fails after the lake has been changed.
        for name in ("reload_table", "reload_months"):
            broken.setattr(drops, name, lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load("july", "july-again")
    load("august", "august")  # another drop, while July's correction never finished
    holds("july", "august")


def test_stored_reports_follow_every_arrival(spark, place):
    load, _, table, path = place
    refresh = functools.partial(report_sums.refresh_reports, spark, table, folder=f"{path}/reports")
    for drop, file in (("july", "july"), ("august", "august"), ("july", "july-again")):
        load(drop, file, then=refresh)
        stored = report_sums.stored_reports(spark, f"{path}/reports")
        for name in reports.REPORT_NAMES:
            fresh = reports.report(spark.table(table), name)
            assert stored[name].collect() == fresh.collect() and stored[name].dtypes == fresh.dtypes
    assert {r.group_key for r in report_sums.report_groups(stored).where("report_name = 'weekly_revenue'").collect()} == {"2025-06-30", "2025-08-04"}
