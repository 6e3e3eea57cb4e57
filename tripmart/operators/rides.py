"""Ride-hail dashboard panels over the raw ride records.

No row rules apply to rides: every stored row, repeats included, is a ride.
Times are zone-less and used as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.cleaning import drop_duplicate_trips, duration_in_range
from tripmart.operators.reports import share_of_total
from tripmart.operators.summary import in_order
from tripmart.operators.view_sql import PANEL_VIEWS
from tripmart.sources.schemas import RIDE_SCHEMA
from tripmart.sources.paths import same_path
from tripmart.sources.tables import forget_external_table, publish_views, table_location

RIDE_DURATION_BUCKETS = ("Under 10min", "10-20min", "20-30min", "Over 30min")
SHARED, SOLO = "Shared", "Solo"
PANEL_NAMES = (
    "rides_by_hour",
    "rides_by_day",
    "ride_duration_breakdown",
    "shared_vs_solo",
    "driver_pay_vs_platform_cut",
)


def ride_duration_bucket(seconds: Column | str) -> Column:
    """Panel bucket of a ride time in seconds; NULL stays NULL.

    Under 600 s, 600 to under 1200 s, 1200 to 1800 s inclusive, over 1800 s.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return (
        F.when(s < 600, RIDE_DURATION_BUCKETS[0])
        .when(s < 1200, RIDE_DURATION_BUCKETS[1])
        .when(s <= 1800, RIDE_DURATION_BUCKETS[2])
        .when(s > 1800, RIDE_DURATION_BUCKETS[3])
    )


def ride_type(shared_match_flag: Column | str = "shared_match_flag") -> Column:
    """'Shared' when the ride was shared (flag exactly 'Y'), else 'Solo'."""
    flag = F.col(shared_match_flag) if isinstance(shared_match_flag, str) else shared_match_flag
    return F.when(flag == "Y", SHARED).otherwise(SOLO)


def platform_cut_cents() -> tuple[Column, Column]:
    """(passenger fare minus driver pay, driver pay) in whole cents.

    The cut is NULL when either input is. Tips, tolls, taxes and fees are left out.
    """
    fare = C.cents(C.to_money("base_passenger_fare"))
    pay = C.cents(C.to_money("driver_pay"))
    return fare - pay, pay


def rides_by_hour(rides: DataFrame) -> DataFrame:
    """Rides per hour of day over all dates."""
    return (
        rides.groupBy(C.pickup_hour("pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .transform(in_order, "pickup_hour")
    )


def rides_by_day(rides: DataFrame) -> DataFrame:
    """Rides per pickup date; stray dates make their own rows."""
    return (
        rides.groupBy(C.pickup_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .transform(in_order, "pickup_date")
    )


def ride_duration_breakdown(rides: DataFrame) -> DataFrame:
    """Rides and share of all rides per duration bucket, NULL bucket last."""
    grouped = rides.groupBy(ride_duration_bucket("trip_time").alias("duration_bucket")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return in_order(share_of_total(grouped), C.bucket_order("duration_bucket", RIDE_DURATION_BUCKETS))


def shared_vs_solo(rides: DataFrame) -> DataFrame:
    """Count and share of shared and solo rides, most rides first."""
    grouped = rides.groupBy(ride_type().alias("ride_type")).agg(F.count(F.lit(1)).alias("total_trips"))
    return in_order(share_of_total(grouped), F.desc("total_trips"), F.asc("ride_type"))


def driver_pay_vs_platform_cut(rides: DataFrame) -> DataFrame:
    """Daily mean driver pay and mean platform cut (fare minus pay), in dollars."""
    cut, pay = platform_cut_cents()
    per_day = rides.groupBy(C.pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.sum(pay).alias("pay_cents"),
        F.count(pay).alias("n_pay"),
        F.sum(cut).alias("cut_cents"),
        F.count(cut).alias("n_cut"),
    )
    return per_day.select(
        "pickup_date",
        C.mean_dollars(F.col("pay_cents"), F.col("n_pay")).alias("avg_driver_pay"),
        C.mean_dollars(F.col("cut_cents"), F.col("n_cut")).alias("avg_platform_cut"),
    ).transform(in_order, "pickup_date")


def ride_headlines(rides: DataFrame) -> DataFrame:
    """Total rides, busiest hour of day (earliest on ties) and its rides, solo share
    and mean platform cut, in one row.

    Rides are first summed per hour of day, so the final single-row aggregate
    reads at most 24 rows.
    """
    cut, _ = platform_cut_cents()
    hourly = rides.groupBy(C.pickup_hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(ride_type() == SOLO, 1).otherwise(0)).alias("solo"),
        F.sum(cut).alias("cut_cents"),
        F.count(cut).alias("n_cut"),
    )
    total = F.coalesce(F.sum("n"), F.lit(0))
    busiest = F.max_by(F.struct("hour", "n"), F.struct(F.col("n"), -F.col("hour")))
    return hourly.agg(
        total.alias("total_trips"),
        busiest.getField("hour").alias("peak_hour"),
        busiest.getField("n").alias("peak_hour_trips"),
        C.percent_share(F.sum("solo"), F.sum("n")).alias("solo_share"),
        C.mean_dollars(F.sum("cut_cents"), F.sum("n_cut")).alias("avg_platform_cut"),
    )


def panel(rides: DataFrame, name: str) -> DataFrame:
    """A dashboard panel query by name."""
    return {
        "rides_by_hour": rides_by_hour,
        "rides_by_day": rides_by_day,
        "ride_duration_breakdown": ride_duration_breakdown,
        "shared_vs_solo": shared_vs_solo,
        "driver_pay_vs_platform_cut": driver_pay_vs_platform_cut,
    }[name](rides)


def base_code(code: Column | str = "dispatching_base_num") -> Column:
    """A dispatching base code in its clean form: blanks trimmed, upper case."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c))


def rides_by_platform(rides: DataFrame) -> DataFrame:
    """Per platform licence: rides, shared rides and their share, mean driver pay and mean platform cut.

    One licence holds most rides; the partial aggregate before the shuffle keeps
    that from concentrating rows in one task.
    """
    cut, pay = platform_cut_cents()
    grouped = rides.groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(F.when(ride_type() == SHARED, 1).otherwise(0)).alias("shared_trips"),
        F.sum(pay).alias("pay_cents"),
        F.count(pay).alias("n_pay"),
        F.sum(cut).alias("cut_cents"),
        F.count(cut).alias("n_cut"),
    )
    out = grouped.select(
        "hvfhs_license_num",
        "total_trips",
        F.col("shared_trips").cast("long").alias("shared_trips"),
        C.percent_share(F.col("shared_trips"), F.col("total_trips")).alias("shared_share"),
        C.mean_dollars(F.col("pay_cents"), F.col("n_pay")).alias("avg_driver_pay"),
        C.mean_dollars(F.col("cut_cents"), F.col("n_cut")).alias("avg_platform_cut"),
    )
    return in_order(out, F.desc("total_trips"), F.asc("hvfhs_license_num"))


def rides_by_base(rides: DataFrame) -> DataFrame:
    """Rides and share of all rides per dispatching base, codes in clean form."""
    grouped = rides.groupBy(base_code().alias("dispatching_base")).agg(F.count(F.lit(1)).alias("total_trips"))
    return in_order(share_of_total(grouped), F.desc("total_trips"), F.asc("dispatching_base"))


def publish_panel_views(spark: SparkSession, table: str, prefix: str = "vw_", scope: str = "catalog") -> DataFrame:
    """Create or replace one view per dashboard panel over the ride table ``table``.

    Returns each view's name and current row count.
    """
    return publish_views(spark, table, PANEL_VIEWS, prefix, scope)


def register_ride_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register ride files as an external table with the declared ride schema; files stay in place.

    Registering again shows files that came since, and a new ``path`` takes the place of
    the old one.
    """
    if spark.catalog.tableExists(table) and not same_path(table_location(spark, table), path):
        forget_external_table(spark, table, RIDE_SCHEMA.names)
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=RIDE_SCHEMA)
    return spark.table(table)


def lake_rides(rides: DataFrame) -> DataFrame:
    """The ride lake's content: valid rides, repeats kept once, with duration and calendar columns.

    The trip rules apply to the matching ride columns: both times present, miles and
    fare above 0, and a duration strictly between 0 and 300 minutes.
    """
    pickup, dropoff = "pickup_datetime", "dropoff_datetime"
    valid = F.col(pickup).isNotNull() & F.col(dropoff).isNotNull()
    valid &= (F.col("trip_miles") > 0) & (F.col("base_passenger_fare") > 0)
    return (
        rides.where(valid & duration_in_range(C.trip_duration(pickup, dropoff)))
        .transform(drop_duplicate_trips, tuple(RIDE_SCHEMA.names))
        .withColumns(
            {
                "trip_duration_minutes": C.trip_duration(pickup, dropoff),
                "pickup_hour": C.pickup_hour(pickup),
                "pickup_day": C.pickup_day(pickup),
                "pickup_date": C.pickup_date(pickup),
                "pickup_month": C.pickup_month(pickup),
                "pickup_year": C.pickup_year(pickup),
            }
        )
    )


def ride_wait_times(rides: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per platform licence and pickup hour: rides, and how long riders waited.

    wait = pickup minus request, in minutes. ``avg_wait_minutes`` is the exact mean
    over rides with a non-negative wait, rounded once, half away from zero, to 2
    places; ``median_wait_minutes`` is an approximate median (rank error at most
    1/``accuracy`` of the group) so no group is ever held in memory whole;
    ``avg_on_scene_minutes`` is the mean of request to driver arrival where the
    platform reports arrival. Rides with a negative wait count in ``total_trips``
    but not in the wait figures.
    """
    wait = F.unix_timestamp("pickup_datetime") - F.unix_timestamp("request_datetime")
    on_scene = F.unix_timestamp("on_scene_datetime") - F.unix_timestamp("request_datetime")
    valid_wait = F.when(wait >= 0, wait)
    valid_scene = F.when(on_scene >= 0, on_scene)
    grouped = rides.groupBy("hvfhs_license_num", C.pickup_hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(valid_wait).alias("wait_s"),
        F.count(valid_wait).alias("n_wait"),
        F.percentile_approx(valid_wait, 0.5, accuracy).alias("median_wait_s"),
        F.sum(valid_scene).alias("scene_s"),
        F.count(valid_scene).alias("n_scene"),
    )
    out = grouped.select(
        "hvfhs_license_num",
        "pickup_hour",
        "total_trips",
        C.ratio_2dp(F.col("wait_s"), F.col("n_wait") * 60).alias("avg_wait_minutes"),
        C.ratio_2dp(F.col("median_wait_s"), F.lit(60)).alias("median_wait_minutes"),
        C.ratio_2dp(F.col("scene_s"), F.col("n_scene") * 60).alias("avg_on_scene_minutes"),
    )
    return in_order(out, "hvfhs_license_num", "pickup_hour")
