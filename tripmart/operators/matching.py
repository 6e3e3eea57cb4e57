"""Trips set beside other trips: the last ride before them, and trips sent twice with small differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import micros

RIDE_COLUMNS = ("ride_pickup_datetime", "ride_fare", "ride_miles")


def prior_ride_fare(trips: DataFrame, rides: DataFrame, slice_minutes: int = 60) -> DataFrame:
    """Each taxi trip with the ride-hail ride that last started strictly before it in its pickup zone.

    ``trips`` is the typed trip table and ``rides`` the ride lake. Of rides that started
    together, the one with the lowest fare, then the fewest miles, is taken. Trips without a
    zone or an earlier ride there keep NULLs.

    Trips and rides are lined up by zone and slice of time, so a busy zone is spread over many
    tasks. Within a slice, the last ride above a trip is its own; a trip before its slice's first
    ride takes the last one of the zone's earlier slices, which are one small row each.
    """
    taxi = trips.select(
        F.col("pu_location_id").alias("zone"),
        F.col("tpep_pickup_datetime").alias("at"),
        F.struct("vendor_id", "tpep_pickup_datetime", "trip_distance", "fare_amount").alias("trip"),
        F.lit(None).cast("struct<at:timestamp_ntz,fare:double,miles:double>").alias("ride"),
    )
    # One ride is left of those that started at the same instant.
    started = (
        rides.where(F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("zone"), F.col("pickup_datetime").alias("at"))
        .agg(F.min(F.struct(F.col("base_passenger_fare").alias("fare"), F.col("trip_miles").alias("miles"))).alias("least"))
        .select("zone", "at", F.lit(None).alias("trip"), F.struct("at", "least.fare", "least.miles").alias("ride"))
    )
    part = F.floor(F.unix_timestamp("at") / (slice_minutes * 60)).alias("slice")
    last_of_slice = started.groupBy("zone", part).agg(F.max("ride").alias("ride"))
    slices = taxi.where("zone IS NOT NULL").select("zone", part).distinct()
    before = Window.partitionBy("zone").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slices.join(last_of_slice, ["zone", "slice"], "full")
        .withColumn("ride", F.last("ride", ignorenulls=True).over(before))
        .where("ride IS NOT NULL")
        # Stands at the very beginning of its slice, before anything that happens then.
        .select("zone", "slice", F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).alias("trip"), "ride")
    )
    lined_up = taxi.where("zone IS NOT NULL").unionByName(started).select("zone", part, "at", "trip", "ride").unionByName(carried)
    # At one instant trips come first, so a ride that starts with them is not before them.
    order = Window.partitionBy("zone", "slice").orderBy(F.asc_nulls_first("at"), F.col("trip").isNull())
    matched = lined_up.withColumn("ride", F.last("ride", ignorenulls=True).over(order)).where("trip IS NOT NULL").select("zone", "trip", "ride")
    return matched.unionByName(taxi.where("zone IS NULL").select("zone", "trip", "ride")).select(
        "trip.vendor_id",
        "trip.tpep_pickup_datetime",
        F.col("zone").alias("pickup_zone"),
        "trip.trip_distance",
        "trip.fare_amount",
        *[F.col(f"ride.{field}").alias(name) for field, name in zip(("at", "fare", "miles"), RIDE_COLUMNS)],
    )


REPEAT_KEYS = ("pu_location_id", "do_location_id", "fare_amount")
REPEAT_COLUMNS = (
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
    "trip_distance", "fare_amount", "total_amount",
)


def near_repeat_trips(trips: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Trips of the typed table that have near repeats, and how many.

    Trips are near repeats if zones and fare agree (NULL with NULL) and both their pickup and
    their drop-off times lie at most ``max_seconds`` apart.

    Trips with equal times and keys are first counted as one. Time is then cut, at pickup and at drop-off,
    into spans much longer than ``max_seconds``, so a busy route is spread over many tasks. A trip
    close to the edge of its span also visits the next one, so every trip meets all its near
    repeats within its own span and few trips are copied.
    """
    if max_seconds < 0:
        raise ValueError("max_seconds must not be negative")
    reach = max_seconds * 1_000_000
    # A trip is compared with those picked up within reach that share its drop-off span, so that one is shorter.
    spans = {"picked": 60 * max(reach, 1_000_000), "dropped": 10 * max(reach, 1_000_000)}

    times = {"picked": "tpep_pickup_datetime", "dropped": "tpep_dropoff_datetime"}
    moment = {name: micros(column) for name, column in times.items()}
    distinct = trips.groupBy(*REPEAT_KEYS, *[value.alias(name) for name, value in moment.items()]).agg(F.count(F.lit(1)).alias("copies"))
    visits, at_home = distinct, F.lit(True)
    for name, span in spans.items():
        first, own, last = (F.floor((F.col(name) + shift) / span) for shift in (-reach, 0, reach))
        visits = visits.withColumn(f"at_{name}", F.explode(F.sequence(first, last)))
        at_home &= F.col(f"at_{name}") == own
    picked_near = Window.partitionBy(*REPEAT_KEYS, *[f"at_{name}" for name in spans]).orderBy("picked").rangeBetween(-reach, reach)
    near = F.filter("others", lambda other: F.abs(other["dropped"] - F.col("dropped")) <= reach)
    repeats = (
        visits.withColumn("others", F.collect_list(F.struct("dropped", "copies")).over(picked_near))
        .where(at_home)
        .select(*REPEAT_KEYS, *times, (F.aggregate(near, F.lit(0).cast("long"), lambda total, other: total + other["copies"]) - 1).alias("near_repeats"))
        .where("near_repeats > 0")
    )
    same = F.lit(True)
    repeats = repeats.withColumnsRenamed({key: f"of_{key}" for key in (*REPEAT_KEYS, *times)})
    for key in REPEAT_KEYS:
        same &= F.col(key).eqNullSafe(F.col(f"of_{key}"))
    for name, value in moment.items():
        same &= value == F.col(f"of_{name}")
    return trips.join(repeats, same).select(*REPEAT_COLUMNS, "near_repeats")
