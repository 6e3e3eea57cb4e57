"""Ride waits: exact means against a brute-force pass, medians within the stated rank error."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tripmart.operators import rides
from tripmart.plans import jobs
from tripmart.sources.schemas import RIDE_SCHEMA


def _minutes(total_seconds: int, n: int) -> float | None:
    if not n:
        return None
    return float((Decimal(total_seconds) / Decimal(60 * n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _seconds(start: dt.datetime, end: dt.datetime) -> int:
    return int((end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds())


def test_against_brute_force(spark, data_dir):
    frame = jobs.read_ride_feed(spark, f"{data_dir}/odd")
    got = {(r.hvfhs_license_num, r.pickup_hour): r for r in rides.ride_wait_times(frame).collect()}
    groups = defaultdict(lambda: {"n": 0, "w": [], "s": []})
    for r in frame.select("hvfhs_license_num", "request_datetime", "on_scene_datetime", "pickup_datetime").collect():
        g = groups[(r.hvfhs_license_num, r.pickup_datetime.hour)]
        g["n"] += 1
        w = _seconds(r.request_datetime, r.pickup_datetime)
        if w >= 0:
            g["w"].append(w)
        if r.on_scene_datetime is not None:
            s = _seconds(r.request_datetime, r.on_scene_datetime)
            if s >= 0:
                g["s"].append(s)
    assert set(got) == set(groups)
    for key, g in groups.items():
        row = got[key]
        assert row.total_trips == g["n"]
        assert row.avg_wait_minutes == _minutes(sum(g["w"]), len(g["w"]))
        assert row.avg_on_scene_minutes == _minutes(sum(g["s"]), len(g["s"]))
        if g["w"]:
            ordered = sorted(g["w"])
            lo = ordered[max(0, (len(ordered) - 1) // 2 - 1)] / 60
            hi = ordered[min(len(ordered) - 1, len(ordered) // 2 + 1)] / 60
            assert lo - 0.01 <= row.median_wait_minutes <= hi + 0.01, (key, row.median_wait_minutes, statistics.median(ordered) / 60)


def test_negative_waits_count_as_rides_only(spark):
    base = dict.fromkeys(RIDE_SCHEMA.fieldNames())
    t = dt.datetime(2025, 7, 1, 9, 0)
    # Made-up rides: one normal, one picked up before it was requested.
    rows = [
        {**base, "hvfhs_license_num": "HV0101", "request_datetime": t, "pickup_datetime": t + dt.timedelta(minutes=5)},
        {**base, "hvfhs_license_num": "HV0101", "request_datetime": t + dt.timedelta(minutes=9), "pickup_datetime": t + dt.timedelta(minutes=1)},
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], RIDE_SCHEMA)
    (row,) = rides.ride_wait_times(df).collect()
    assert (row.total_trips, row.avg_wait_minutes, row.median_wait_minutes, row.avg_on_scene_minutes) == (2, 5.0, 5.0, None)
