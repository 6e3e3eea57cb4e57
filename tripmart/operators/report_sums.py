"""Stored trip reports that stay current without reading every trip again.

Per month, the trips' counts and exact sums are stored for each group of each report. A
month whose trips changed replaces its own sums; the reports are then added up from the
sums of all months. Since nothing is subtracted, trips that a correction withdraws are gone
from the sums as soon as their month has been summed again.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators import reports
from tripmart.operators.summary import partial_totals
from tripmart.sources.lake import month_number, months_in, replace_months

MONTH = ["pickup_year", "pickup_month"]
MEASURED = ("total_amount", "tip_amount", "trip_distance", "trip_duration_minutes")
# The columns that each kind of stored sum is grouped by; weeks are added up from days.
GROUPED_BY = {
    "day": ["pickup_date"],
    "hour": ["pickup_hour"],
    "payment": ["payment_type_desc"],
    "route": ["pu_location_id", "do_location_id"],
    "duration": ["duration_bucket"],
}
# The group of each report as text; a route is written pickup zone first.
GROUP_KEYS: dict[str, Column | str] = {
    "daily_revenue": "pickup_date",
    "peak_hour_analysis": "pickup_hour",
    "payment_distribution": "payment_type_desc",
    "top_routes": "route",
    "trip_duration_analysis": "duration_bucket",
    "weekly_revenue": "week_start",
}


def monthly_sums(trips: DataFrame) -> DataFrame:
    """Counts and sums of the typed trips per month and report group, all kinds in one pass."""
    keys = [key for group in GROUPED_BY.values() for key in group]
    trips = trips.withColumn("duration_bucket", C.duration_bucket("trip_duration_minutes"))
    kind = F.coalesce(*[F.when(F.grouping(group[0]) == 0, F.lit(name)) for name, group in GROUPED_BY.items()])
    return trips.groupingSets([[*MONTH, *group] for group in GROUPED_BY.values()], *MONTH, *keys).agg(
        kind.alias("kind"), *partial_totals(trips, MEASURED)
    )


def reports_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The six reports by name, added up from stored sums."""
    part = {name: sums.where(F.col("kind") == name) for name in GROUPED_BY}
    return {
        "daily_revenue": reports.daily_revenue(part["day"]),
        "peak_hour_analysis": reports.peak_hour_analysis(part["hour"]),
        "payment_distribution": reports.payment_distribution(part["payment"]),
        "top_routes": reports.top_routes(part["route"]),
        "trip_duration_analysis": reports.duration_report(part["duration"], F.col("duration_bucket")),
        "weekly_revenue": reports.weekly_revenue(part["day"]),
    }


def refresh_reports(spark: SparkSession, table: str, months: Collection[int], folder: str) -> None:
    """Bring the reports stored in ``folder`` up to date with the ``months`` (such as 202507) of the typed table that changed.

    Only these months of the table are read, if it is partitioned by month. Doing it again changes nothing.
    """
    trips = spark.table(table).where(month_number().isin(*months) if months else F.lit(False))
    sums_path = f"{folder.rstrip('/')}/sums"
    sums = monthly_sums(trips)
    replace_months(sums, sums_path, set(months) - months_in(trips))
    stored = spark.read.schema(sums.select(*[c for c in sums.columns if c not in MONTH], *MONTH).schema).parquet(sums_path)
    for name, report in reports_from_sums(stored).items():
        report.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def stored_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored reports by name."""
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in GROUP_KEYS}


def report_groups(by_name: Mapping[str, DataFrame]) -> DataFrame:
    """All groups of all reports in one table: report_name, group_key, total_trips, total_revenue, avg_fare."""

    def groups(name: str, report: DataFrame) -> DataFrame:
        if name == "top_routes":
            report = report.withColumn("route", F.concat_ws(">", "pickup_zone", "dropoff_zone"))
        mean = "avg_fare_per_trip" if name == "daily_revenue" else "avg_fare"
        key = F.col(GROUP_KEYS[name]).cast("string").alias("group_key")
        return report.select(F.lit(name).alias("report_name"), key, "total_trips", "total_revenue", F.col(mean).alias("avg_fare"))

    return reduce(DataFrame.unionByName, [groups(name, report) for name, report in by_name.items()])
