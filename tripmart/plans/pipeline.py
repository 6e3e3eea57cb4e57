"""The batch load: raw zone to partitioned lake and typed trip table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.operators.rides import lake_rides
from tripmart.sources.jdbc import read_jdbc, reload_jdbc
from tripmart.sources.lake import read_lake, write_partitioned
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.raw import Sources, read_raw_folder, read_raw_zone, read_rides, source_map
from tripmart.sources.tables import reload_table

STAGE_COUNTS_SCHEMA = "raw_records bigint, enriched_records bigint"


def build_enriched(spark: SparkSession, sources: Sources) -> DataFrame:
    """Raw zone, cleaned and enriched: the lake's content."""
    return enrich_trips(clean_trips(read_raw_zone(spark, sources)))


def build_trips(spark: SparkSession, sources: Sources) -> DataFrame:
    """Raw zone, cleaned, enriched and conformed: the typed table's content."""
    return conform_trips(build_enriched(spark, sources))


def run_pipeline(spark: SparkSession, sources: Sources, lake: str, table: str) -> DataFrame:
    """Load the raw zone into the lake and the existing typed table; return stage counts.

    Steps: refuse a lake folder overlapping the raw zone; read each drop with the
    declared schema; clean and enrich; replace the whole lake folder, partitioned
    by pickup year and month; read the lake back, conform it and fully reload the
    table. The table is loaded from the written lake, so both outputs hold the same
    rows and the second write repeats neither the de-duplication nor, since lake
    files hold whole dates, a regrouping by date.

    Both counts read no column: Parquet answers them from file footers, and the
    enriched count is taken from the written lake itself.
    Both writes replace everything, so running again after a stop part-way (during
    either write or between them) leaves exactly what one run leaves: Spark's
    commit protocol keeps a stopped write's files out of sight, and the rerun
    rewrites both outputs in full.
    """
    named = source_map(sources)
    refuse_overlap(lake, named.values())
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table!r} does not exist; create it before the load")
    raw = read_raw_zone(spark, named)
    raw_records = raw.count()
    write_partitioned(enrich_trips(clean_trips(raw)), lake)
    enriched_records = read_lake(spark, lake).count()
    reload_table(conform_trips(read_lake(spark, lake)), table, dates_together=True)
    return spark.createDataFrame([(raw_records, enriched_records)], STAGE_COUNTS_SCHEMA)


def run_warehouse_pipeline(
    spark: SparkSession, raw_folder: str, lake: str, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a folder of monthly drops into the lake and an existing database table; return stage counts.

    The table is looked up before anything is written, and is loaded from the written
    lake. Running again, also after a stop part-way, replaces both in full.
    """
    refuse_overlap(lake, [raw_folder])
    read_jdbc(spark, url, table, properties)  # fails if the table does not exist
    raw = read_raw_folder(spark, raw_folder)
    raw_records = raw.count()
    write_partitioned(enrich_trips(clean_trips(raw)), lake)
    enriched = read_lake(spark, lake)
    reload_jdbc(conform_trips(enriched), url, table, properties)
    return spark.createDataFrame([(raw_records, enriched.count())], STAGE_COUNTS_SCHEMA)


def run_ride_pipeline(spark: SparkSession, source: str, lake: str) -> DataFrame:
    """Replace the ride lake with the valid rides of ``source``; return raw and kept ride counts.

    The lake is partitioned by pickup year and month. Running again, also after a stop
    part-way, leaves the same lake.
    """
    refuse_overlap(lake, [source])
    raw = read_rides(spark, source)
    kept = lake_rides(raw)
    write_partitioned(kept, lake)
    stored = spark.read.schema(kept.schema).parquet(lake)
    return spark.createDataFrame([(raw.count(), stored.count())], "raw_rides bigint, kept_rides bigint")
