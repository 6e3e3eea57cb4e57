"""Metered taxis and ride-hail together: market share and travel times by zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import columns as C

ROUTE_HOUR = ("pickup_zone", "dropoff_zone", "pickup_hour")


def taxi_ride_hail_share(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """Trips of each kind and the ride-hail share per pickup date and zone.

    ``trips`` is the typed trip table and ``rides`` the ride lake. Trips without a
    pickup zone are left out. Both kinds go through one grouping, so a date or zone
    that only one of them has needs no join.
    """
    taxi = trips.select("pickup_date", F.col("pu_location_id").alias("pickup_zone"), F.lit(0).alias("hail"))
    hail = rides.select("pickup_date", F.col("PULocationID").alias("pickup_zone"), F.lit(1).alias("hail"))
    counts = (
        taxi.unionByName(hail)
        .where(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_date", "pickup_zone")
        .agg(F.sum(1 - F.col("hail")).alias("taxi_trips"), F.sum("hail").alias("hail_trips"))
    )
    share = C.percent_share(F.col("hail_trips"), F.col("taxi_trips") + F.col("hail_trips"))
    return counts.withColumn("hail_share", share)


def zone_travel_times(trips: DataFrame, rides: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile travel seconds per zone pair and hour of day.

    ``trips`` is the taxi lake and ``rides`` the ride lake. Trips are first counted per
    duration. As a lake's trips last under 300 minutes, a busy route then has at most
    18,000 rows to put in order, however many trips it has.
    """
    pooled = reduce(
        DataFrame.unionByName,
        [
            kind.select(
                F.col("PULocationID").alias("pickup_zone"),
                F.col("DOLocationID").alias("dropoff_zone"),
                "pickup_hour",
                (F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)).alias("seconds"),
            )
            for kind, pickup, dropoff in (
                (trips, "tpep_pickup_datetime", "tpep_dropoff_datetime"),
                (rides, "pickup_datetime", "dropoff_datetime"),
            )
        ],
    ).where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    route = Window.partitionBy(*ROUTE_HOUR)
    counted = pooled.groupBy(*ROUTE_HOUR, "seconds").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumns(
        {"up_to": F.sum("n").over(route.orderBy("seconds")), "total": F.sum("n").over(route)}
    )
    return ranked.groupBy(*ROUTE_HOUR).agg(
        F.sum("n").alias("trips"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("seconds"))).alias("median_seconds"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("seconds"))).alias("slow_seconds"),
    )
