"""Ready-to-run jobs over a raw zone folder.

Each job takes a session and the raw zone folder, which holds one Parquet entry
per monthly taxi drop and the ride-hail feed, and returns a DataFrame. Jobs that
write (the lake, the typed table, quarantine, rewrites) put their outputs in a
new folder under the cluster's shared checkpoint folder and register their
tables under new names, so runs never collide.
"""

from __future__ import annotations

import datetime as dt
import functools
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import checks, fleet, layout, maintenance, market, matching, quality, reports, revenue, rides
from tripmart.operators.cleaning import clean_trips as _clean
from tripmart.operators.enrichment import conform_trips as _conform
from tripmart.operators.enrichment import enrich_trips as _enrich
from tripmart.operators.summary import in_order
from tripmart.plans import evolution
from tripmart.plans.pipeline import build_enriched, build_trips, run_pipeline, run_ride_pipeline
from tripmart.plans.workspace import materialize, new_work_folder, unique_name
from tripmart.sources import lake as lake_io
from tripmart.sources import raw as raw_io
from tripmart.sources.schemas import RAW_TRIP_SCHEMA
from tripmart.sources.tables import create_trips_table

# Monthly metered-taxi drops in the raw zone, in arrival order (July, then August 2025).
TAXI_DROPS = ("taxi_trips", "taxi_trips_next")
# The month each drop reports on.
DROP_MONTHS = {"taxi_trips": dt.date(2025, 7, 1), "taxi_trips_next": dt.date(2025, 8, 1)}
# The ride-hail feed in the raw zone.
RIDE_FEED = "hail_rides"
# The day daily_revenue_for_date reports on unless told otherwise.
REPORT_DAY = dt.date(2025, 7, 15)


def taxi_sources(zone: str, drops: tuple[str, ...] = TAXI_DROPS) -> dict[str, str]:
    """The raw zone's taxi drops by name."""
    return {name: f"{zone.rstrip('/')}/{name}.parquet" for name in drops}


def ride_files(zone: str) -> str:
    """The raw zone's ride-hail files."""
    return f"{zone.rstrip('/')}/{RIDE_FEED}.parquet"


def _raw(spark: SparkSession, zone: str) -> DataFrame:
    return raw_io.read_raw_zone(spark, taxi_sources(zone))


def _trips(spark: SparkSession, zone: str) -> DataFrame:
    return build_trips(spark, taxi_sources(zone))


class Loaded(NamedTuple):
    """Where a batch load put its outputs, and its stage counts."""

    work: str
    lake: str
    table: str
    counts: DataFrame


def load_zone(spark: SparkSession, zone: str, drops: tuple[str, ...] = TAXI_DROPS) -> Loaded:
    """Run the batch load into a new lake folder and a new typed table."""
    work = new_work_folder(spark, "load")
    table = unique_name("trips")
    create_trips_table(spark, table, location=f"{work}/table")
    counts = run_pipeline(spark, taxi_sources(zone, drops), f"{work}/lake", table)
    return Loaded(work, f"{work}/lake", table, counts)


# Cleaning and enrichment


def clean_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Distinct raw trips that pass the load's row rules."""
    return _clean(_raw(spark, zone))


def enrich_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Cleaned trips with derived columns, 0 to 300 minutes long: the lake's content."""
    return _enrich(_clean(_raw(spark, zone)))


def conform_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Enriched trips as the 27-column typed table."""
    return _conform(_enrich(_clean(_raw(spark, zone))))


def raw_schema_check(spark: SparkSession, zone: str) -> DataFrame:
    """Column and type drift of each raw drop against the declared raw schema."""
    return raw_io.raw_schema_check(spark, taxi_sources(zone), RAW_TRIP_SCHEMA)


def cleaning_rejections(spark: SparkSession, zone: str) -> DataFrame:
    """Raw rows removed per rule, and rows kept."""
    return quality.cleaning_rejections(_raw(spark, zone))


def rejections_by_drop(spark: SparkSession, zone: str) -> DataFrame:
    """Raw rows per rejection reason for each monthly drop."""
    raw = raw_io.read_raw_zone(spark, taxi_sources(zone), source_column="source_table")
    return quality.rejections_by_source(raw)


def late_rows_by_drop(spark: SparkSession, zone: str) -> DataFrame:
    """Rows of each monthly drop picked up in an earlier month, per pickup month."""
    raw = raw_io.read_raw_zone(spark, taxi_sources(zone), source_column="source_table")
    return quality.late_rows_by_drop(raw, DROP_MONTHS)


def duplicate_trip_groups(spark: SparkSession, zone: str) -> DataFrame:
    """Raw rows arriving more than once, with their number of copies."""
    return quality.duplicate_trip_groups(_raw(spark, zone))


def quarantine_invalid_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Write every dropped raw row, with source and reason, to a new quarantine folder; return it."""
    raw = raw_io.read_raw_zone(spark, taxi_sources(zone), source_column="source_table")
    path = f"{new_work_folder(spark, 'quarantine')}/quarantine"
    quality.write_quarantine(quality.quarantine_invalid_trips(raw), path)
    return quality.read_quarantine(spark, path)


# Reports over the typed table


def daily_revenue(spark: SparkSession, zone: str) -> DataFrame:
    """Daily revenue trend."""
    return reports.daily_revenue(_trips(spark, zone))


def peak_hour_analysis(spark: SparkSession, zone: str) -> DataFrame:
    """Demand by hour of day."""
    return reports.peak_hour_analysis(_trips(spark, zone))


def payment_distribution(spark: SparkSession, zone: str) -> DataFrame:
    """Payment mix."""
    return reports.payment_distribution(_trips(spark, zone))


def top_routes(spark: SparkSession, zone: str) -> DataFrame:
    """Top 50 routes by revenue among routes with over 100 trips."""
    return reports.top_routes(_trips(spark, zone))


def trip_duration_analysis(spark: SparkSession, zone: str) -> DataFrame:
    """Duration histogram in the original buckets."""
    return reports.trip_duration_analysis(_trips(spark, zone))


def trip_duration_analysis_contiguous(spark: SparkSession, zone: str) -> DataFrame:
    """Duration histogram in gap-free buckets."""
    return reports.trip_duration_analysis(_trips(spark, zone), contiguous=True)


def weekly_revenue(spark: SparkSession, zone: str) -> DataFrame:
    """Weekly revenue."""
    return reports.weekly_revenue(_trips(spark, zone))


def zone_demand(spark: SparkSession, zone: str) -> DataFrame:
    """Trips and revenue per pickup zone and hour of day."""
    return reports.zone_demand(_trips(spark, zone))


def revenue_subtotals(spark: SparkSession, zone: str) -> DataFrame:
    """Revenue per pickup zone and in all, per day, month and year and overall."""
    return revenue.revenue_subtotals(_trips(spark, zone))


def revenue_outliers(spark: SparkSession, zone: str) -> DataFrame:
    """Zones and days of the drops' months whose revenue departs sharply from the four weeks before."""
    first = min(DROP_MONTHS.values())
    after = max(DROP_MONTHS.values()) + dt.timedelta(days=31)
    return revenue.revenue_outliers(_trips(spark, zone), first, after.replace(day=1) - dt.timedelta(days=1))


def verify_load(spark: SparkSession, zone: str) -> DataFrame:
    """Row count, date coverage and revenue totals of the typed table."""
    return checks.verify_load(_trips(spark, zone))


def report_reconciliation(spark: SparkSession, zone: str) -> DataFrame:
    """Whether each grouped report accounts for every row of the typed table.

    The typed rows are stored once, so the five reports and the row count scan
    the stored columns instead of each repeating the de-duplication.
    """
    stored = materialize(_trips(spark, zone), f"{new_work_folder(spark, 'reconcile')}/trips")
    return checks.report_reconciliation(stored)


# Ride-hail panels


def read_ride_feed(spark: SparkSession, zone: str) -> DataFrame:
    """The raw zone's ride-hail records with the declared schema."""
    return raw_io.read_rides(spark, ride_files(zone))


def rides_by_hour(spark: SparkSession, zone: str) -> DataFrame:
    """Rides per hour of day."""
    return rides.rides_by_hour(read_ride_feed(spark, zone))


def rides_by_day(spark: SparkSession, zone: str) -> DataFrame:
    """Rides per pickup date."""
    return rides.rides_by_day(read_ride_feed(spark, zone))


def ride_duration_breakdown(spark: SparkSession, zone: str) -> DataFrame:
    """Rides per panel duration bucket."""
    return rides.ride_duration_breakdown(read_ride_feed(spark, zone))


def shared_vs_solo(spark: SparkSession, zone: str) -> DataFrame:
    """Shared and solo rides."""
    return rides.shared_vs_solo(read_ride_feed(spark, zone))


def driver_pay_vs_platform_cut(spark: SparkSession, zone: str) -> DataFrame:
    """Daily mean driver pay and platform cut."""
    return rides.driver_pay_vs_platform_cut(read_ride_feed(spark, zone))


def ride_headlines(spark: SparkSession, zone: str) -> DataFrame:
    """Headline ride-hail figures."""
    return rides.ride_headlines(read_ride_feed(spark, zone))


def rides_by_platform(spark: SparkSession, zone: str) -> DataFrame:
    """Rides, shared share, driver pay and platform cut per platform licence."""
    return rides.rides_by_platform(read_ride_feed(spark, zone))


def ride_wait_times(spark: SparkSession, zone: str) -> DataFrame:
    """Rides and waits from request to pickup per platform licence and hour of day."""
    return rides.ride_wait_times(read_ride_feed(spark, zone))


def rides_by_base(spark: SparkSession, zone: str) -> DataFrame:
    """Rides per dispatching base, with base codes cleaned."""
    return rides.rides_by_base(read_ride_feed(spark, zone))


def publish_ride_panels(spark: SparkSession, zone: str) -> DataFrame:
    """Register the ride files as a table and publish the five panel views."""
    table = unique_name("hail_rides")
    rides.register_ride_files(spark, ride_files(zone), table)
    return rides.publish_panel_views(spark, table)


def ride_lake_run(spark: SparkSession, zone: str) -> DataFrame:
    """Load the valid rides into a new ride lake; return its rows read back."""
    lake = f"{new_work_folder(spark, 'rides')}/lake"
    run_ride_pipeline(spark, ride_files(zone), lake)
    columns = rides.lake_rides(read_ride_feed(spark, zone)).schema
    return spark.read.schema(columns).parquet(lake).select(*columns.names)


def _lake_rides(spark: SparkSession, zone: str) -> DataFrame:
    return rides.lake_rides(read_ride_feed(spark, zone))


def rides_in_progress(spark: SparkSession, zone: str) -> DataFrame:
    """Rides under way at once, and time driven, per pickup zone and hour."""
    return fleet.rides_in_progress(_lake_rides(spark, zone))


def shareable_rides(spark: SparkSession, zone: str) -> DataFrame:
    """Solo rides per route and the most pairs they could have formed."""
    return fleet.shareable_rides(_lake_rides(spark, zone))


# Taxis and ride-hail together


def prior_ride_fare(spark: SparkSession, zone: str) -> DataFrame:
    """Each taxi trip beside the last ride-hail ride that started before it in its zone."""
    return matching.prior_ride_fare(_trips(spark, zone), _lake_rides(spark, zone))


def near_repeat_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Taxi trips that were sent twice with small differences.

    The typed rows are stored first, since they are read three times.
    """
    trips = materialize(_trips(spark, zone), f"{new_work_folder(spark, 'near-repeats')}/trips")
    return matching.near_repeat_trips(trips)


def taxi_ride_hail_share(spark: SparkSession, zone: str) -> DataFrame:
    """Taxi and ride-hail trips and the ride-hail share per pickup date and zone."""
    return market.taxi_ride_hail_share(_trips(spark, zone), rides.lake_rides(read_ride_feed(spark, zone)))


def zone_travel_times(spark: SparkSession, zone: str) -> DataFrame:
    """Usual and slow travel time per zone pair and hour of day."""
    trips = build_enriched(spark, taxi_sources(zone))
    return market.zone_travel_times(trips, rides.lake_rides(read_ride_feed(spark, zone)))


# Batch load, lake and table


def taxi_etl_run(spark: SparkSession, zone: str) -> DataFrame:
    """The whole batch load into a new lake folder and typed table; stage counts."""
    return load_zone(spark, zone).counts


def taxi_etl_replace_month(spark: SparkSession, zone: str) -> DataFrame:
    """Load the first drop, then the second drop alone into the same lake and table.

    Returns, per year-month partition left in the lake, its rows and the table's
    rows for that month; only the second drop's trips remain.
    """
    first = load_zone(spark, zone, TAXI_DROPS[:1])
    lake, table = first.lake, first.table
    run_pipeline(spark, taxi_sources(zone, TAXI_DROPS[1:2]), lake, table)
    keys = ["pickup_year", "pickup_month"]
    in_lake = lake_io.read_lake(spark, lake).groupBy(*keys).agg(F.count(F.lit(1)).alias("lake_trips"))
    in_table = spark.table(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("table_trips"))
    joined = in_lake.join(in_table, keys, "full_outer").select(*keys, "lake_trips", "table_trips")
    return in_order(joined, *keys)


def extend_trip_schema(spark: SparkSession, zone: str, charge: str = "cbd_congestion_fee") -> DataFrame:
    """Load the first drop, then the next one with a charge that is new; trips per date and charge afterwards."""
    first = load_zone(spark, zone, TAXI_DROPS[:1])
    evolution.add_drop_with_charge(spark, taxi_sources(zone)[TAXI_DROPS[1]], first.lake, first.table, charge)
    return evolution.held_by_date_and_charge(
        evolution.read_extended_lake(spark, first.lake, charge), spark.table(first.table), charge
    )


def lake_partition_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows and date range per lake partition after a load."""
    lake = load_zone(spark, zone).lake
    return lake_io.lake_partition_counts(lake_io.read_lake(spark, lake))


def daily_revenue_for_date(spark: SparkSession, zone: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """One day's revenue read from the lake, touching only that day's month partition."""
    lake = load_zone(spark, zone).lake
    return reports.daily_revenue(_conform(lake_io.read_lake_day(spark, lake, day)))


def register_lake_table(spark: SparkSession, zone: str) -> DataFrame:
    """Register a loaded lake as a catalog table; return its rows by name."""
    lake = load_zone(spark, zone).lake
    return lake_io.register_lake_table(spark, lake, unique_name("trips_lake"))


def publish_report_views(spark: SparkSession, zone: str) -> DataFrame:
    """Publish the six reports as views over a loaded typed table."""
    table = load_zone(spark, zone).table
    return reports.publish_report_views(spark, table)


def report_views_after_reload(spark: SparkSession, zone: str) -> DataFrame:
    """Publish the report views, reload their table with the next drop, and read them in another session.

    Returns the rows of each view and the trips they count.
    """
    first = load_zone(spark, zone, TAXI_DROPS[:1])
    reports.publish_report_views(spark, first.table)
    maintenance.analyze_trips(spark, first.table)
    run_pipeline(spark, taxi_sources(zone, TAXI_DROPS[1:2]), first.lake, first.table)
    client = spark.newSession()
    read = [
        client.table(f"vw_{name}").agg(
            F.lit(f"vw_{name}").alias("view_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).alias("total_trips"),
        )
        for name in reports.REPORT_NAMES
    ]
    return functools.reduce(DataFrame.unionByName, read)


# Maintenance


def cluster_trips(spark: SparkSession, zone: str, buckets: int | None = None) -> DataFrame:
    """Rewrite a loaded typed table bucketed by pickup date, in as many buckets as its size asks for; return its rows."""
    loaded = load_zone(spark, zone)
    work, table = loaded.work, loaded.table
    buckets = buckets or maintenance.buckets_for_dates(spark, table)
    return maintenance.cluster_trips(spark.table(table), unique_name("trips_clustered"), buckets, f"{work}/clustered")


def compact_trips(spark: SparkSession, zone: str, files: int | None = None) -> DataFrame:
    """Rewrite a loaded typed table as a few sorted files at a new location; return them."""
    loaded = load_zone(spark, zone)
    work, table = loaded.work, loaded.table
    files = files or maintenance.files_for_compaction(spark, f"{work}/table")
    return maintenance.compact_trips(spark, table, f"{work}/compacted", files)


def cluster_by_date_and_zone(spark: SparkSession, zone: str) -> DataFrame:
    """Store the trips for queries on one date or one zone; how much each such query reads."""
    loaded = load_zone(spark, zone)
    stored = layout.cluster_by_date_and_zone(spark, loaded.table, f"{loaded.work}/by-date-and-zone")
    return layout.rows_to_read(stored)


def analyze_trips(spark: SparkSession, zone: str) -> DataFrame:
    """Store and return column statistics of a loaded typed table."""
    table = load_zone(spark, zone).table
    return maintenance.analyze_trips(spark, table)


def schema_audit(spark: SparkSession, zone: str) -> DataFrame:
    """Declared columns of a loaded typed table beside NULL counts and text lengths."""
    table = load_zone(spark, zone).table
    return maintenance.schema_audit(spark, table)


def layout_audit(spark: SparkSession, zone: str) -> DataFrame:
    """How the pickup dates of a loaded typed table spread over its files."""
    table = load_zone(spark, zone).table
    return maintenance.layout_audit(spark, table)
