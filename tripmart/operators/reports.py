"""The six trip reports over the typed trip table.

Each report is a ``DataFrame -> DataFrame`` function over the 27-column typed
table. Money figures are exact: sums are rounded to cents, means are rounded once,
half away from zero (see :mod:`tripmart.operators.summary`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.cleaning import require_zones
from tripmart.operators.summary import in_order, summarize
from tripmart.operators.view_sql import REPORT_VIEWS
from tripmart.sources.tables import publish_views

REPORT_NAMES = (
    "daily_revenue",
    "peak_hour_analysis",
    "payment_distribution",
    "top_routes",
    "trip_duration_analysis",
    "weekly_revenue",
)


def share_of_total(grouped: DataFrame, count_col: str = "total_trips", alias: str = "percentage_share") -> DataFrame:
    """Each group's count as a percentage of all counts, to 2 places.

    The window has no partition key, so apply it only to an aggregated frame of a
    handful of rows.
    """
    whole = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(alias, C.percent_share(F.col(count_col), whole))


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean amount charged, tips and mean distance per pickup date."""
    return summarize(
        trips,
        ["pickup_date"],
        [
            ("total_trips", "count", None),
            ("total_revenue", "sum", "total_amount"),
            ("avg_fare_per_trip", "mean", "total_amount"),
            ("total_tips", "sum", "tip_amount"),
            ("avg_trip_distance", "mean", "trip_distance"),
        ],
    ).transform(in_order, "pickup_date")


def peak_hour_analysis(trips: DataFrame) -> DataFrame:
    """Demand profile per hour of day, pooling all dates."""
    return summarize(
        trips,
        ["pickup_hour"],
        [
            ("total_trips", "count", None),
            ("avg_fare", "mean", "total_amount"),
            ("avg_distance", "mean", "trip_distance"),
            ("avg_duration_minutes", "mean", "trip_duration_minutes"),
            ("total_revenue", "sum", "total_amount"),
        ],
    ).transform(in_order, "pickup_hour")


def payment_distribution(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean charge and share of trips per payment label."""
    grouped = summarize(
        trips,
        ["payment_type_desc"],
        [
            ("total_trips", "count", None),
            ("total_revenue", "sum", "total_amount"),
            ("avg_fare", "mean", "total_amount"),
        ],
    )
    return in_order(share_of_total(grouped), F.desc("total_trips"), F.asc("payment_type_desc"))


def top_routes(trips: DataFrame, min_trips: int = 100, k: int = 50) -> DataFrame:
    """The ``k`` highest-revenue directed zone pairs with more than ``min_trips`` trips.

    Ties in revenue are broken by pickup zone, then drop-off zone; NULL revenue
    ranks last. Spark plans the sort and limit as a top-k, not a full sort.
    """
    routes = trips.transform(require_zones).withColumnsRenamed(
        {"pu_location_id": "pickup_zone", "do_location_id": "dropoff_zone"}
    )
    grouped = summarize(
        routes,
        ["pickup_zone", "dropoff_zone"],
        [
            ("total_trips", "count", None),
            ("avg_fare", "mean", "total_amount"),
            ("total_revenue", "sum", "total_amount"),
            ("avg_distance_miles", "mean", "trip_distance"),
        ],
    )
    return (
        grouped.filter(F.col("total_trips") > min_trips)
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("pickup_zone"), F.asc("dropoff_zone"))
        .limit(k)
    )


def duration_report(trips: DataFrame, bucket: Column) -> DataFrame:
    """Trips, mean charge, mean distance and revenue per duration bucket, shortest first."""
    grouped = summarize(
        trips.withColumn("duration_bucket", bucket),
        ["duration_bucket"],
        [
            ("total_trips", "count", None),
            ("avg_fare", "mean", "total_amount"),
            ("avg_distance", "mean", "trip_distance"),
            ("total_revenue", "sum", "total_amount"),
        ],
    )
    return in_order(grouped, C.bucket_order("duration_bucket", C.DURATION_BUCKETS))


def trip_duration_analysis(trips: DataFrame, contiguous: bool = False) -> DataFrame:
    """Histogram over the five duration buckets, shortest first.

    The default buckets keep the original closed ranges, so a 5.5-minute trip is
    counted as '60+ min'; ``contiguous=True`` uses gap-free buckets instead.
    """
    return duration_report(trips, C.duration_bucket("trip_duration_minutes", contiguous))


def weekly_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean charge and tips per Monday-starting week; partial weeks kept."""
    return summarize(
        trips.withColumn("week_start", C.week_start("pickup_date")),
        ["week_start"],
        [
            ("total_trips", "count", None),
            ("total_revenue", "sum", "total_amount"),
            ("avg_fare", "mean", "total_amount"),
            ("total_tips", "sum", "tip_amount"),
        ],
    ).transform(in_order, "week_start")


def report(trips: DataFrame, name: str) -> DataFrame:
    """A report by name."""
    return {
        "daily_revenue": daily_revenue,
        "peak_hour_analysis": peak_hour_analysis,
        "payment_distribution": payment_distribution,
        "top_routes": top_routes,
        "trip_duration_analysis": trip_duration_analysis,
        "weekly_revenue": weekly_revenue,
    }[name](trips)


def zone_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean charge per pickup zone and hour of day.

    Trips without a pickup zone form their own group, listed last. The busiest
    zone is summed map-side before the shuffle like every other.
    """
    grouped = summarize(
        trips.withColumnRenamed("pu_location_id", "pickup_zone"),
        ["pickup_zone", "pickup_hour"],
        [
            ("total_trips", "count", None),
            ("total_revenue", "sum", "total_amount"),
            ("avg_fare", "mean", "total_amount"),
        ],
    )
    return in_order(grouped, F.asc_nulls_last("pickup_zone"), F.asc("pickup_hour"))


def publish_report_views(spark: SparkSession, table: str, prefix: str = "vw_", scope: str = "catalog") -> DataFrame:
    """Create or replace one view per report over the catalog table ``table``.

    Returns each view's name and current row count.
    """
    return publish_views(spark, table, REPORT_VIEWS, prefix, scope)
