"""Load a drop that brings a charge which lake and typed table do not have yet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.plans.workspace import materialize, new_work_folder
from tripmart.sources.lake import LAKE_SCHEMA, append_partitioned, month_number, months_in
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.raw import conform_to_schema, scan_raw_trips
from tripmart.sources.schemas import ENRICHED_TRIP_COLUMNS, MONEY, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.sources.tables import MONTH_COLUMNS, add_column, partition_columns, reload_months, reload_table


def read_extended_lake(spark: SparkSession, lake: str, charge: str) -> DataFrame:
    """The lake's trips with an added charge, NULL in files from before it."""
    schema = T.StructType([T.StructField(charge, T.DoubleType()), *LAKE_SCHEMA.fields])
    return spark.read.schema(schema).parquet(lake).select(*ENRICHED_TRIP_COLUMNS, charge)


def add_drop_with_charge(spark: SparkSession, source: str, lake: str, table: str, charge: str) -> None:
    """Add a drop's trips, with their new ``charge``, to lake and typed table, which get the column if they lack it.

    Earlier trips keep NULL there. Trips are the same if they agree in all delivered
    columns, the new one included, and are held once. Adding the drop again, also after a stop
    part-way, changes nothing more: the lake takes only trips it does not hold, and the
    table's months are loaded from the lake.
    """
    refuse_overlap(lake, [source])
    declared = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField(charge, T.DoubleType())])
    delivered = conform_to_schema(scan_raw_trips(spark, source), declared)
    drop = enrich_trips(clean_trips(delivered, (charge,)), (charge,))
    drop = materialize(drop, f"{new_work_folder(spark, 'extended-drop')}/trips")
    months = months_in(drop)
    touched = month_number().isin(*months) if months else F.lit(False)
    held = read_extended_lake(spark, lake, charge).where(touched)
    same = reduce(Column.__and__, [drop[c].eqNullSafe(held[c]) for c in (*RAW_TRIP_COLUMNS, charge)])
    append_partitioned(drop.join(held, same, "left_anti"), lake)

    add_column(spark, table, charge, MONEY)
    by_month = partition_columns(spark, table) == list(MONTH_COLUMNS)
    stored = read_extended_lake(spark, lake, charge)
    trips = conform_trips(stored.where(touched) if by_month else stored, charges=(charge,))
    if by_month:
        reload_months(trips, table)
    else:
        reload_table(trips, table, dates_together=True)


def held_by_date_and_charge(lake: DataFrame, table: DataFrame, charge: str) -> DataFrame:
    """Trips that lake and typed table hold per pickup date and value of the charge."""
    sides = [
        side.select("pickup_date", F.col(charge).cast(MONEY).alias(charge), F.lit(n).alias("in_lake"), F.lit(1 - n).alias("in_table"))
        for side, n in ((lake, 1), (table, 0))
    ]
    return sides[0].unionByName(sides[1]).groupBy("pickup_date", charge).agg(
        F.sum("in_lake").alias("lake_trips"), F.sum("in_table").alias("table_trips")
    )
