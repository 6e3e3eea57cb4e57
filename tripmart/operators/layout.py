"""A stored layout in which queries on one pickup date, and on one pickup zone, read few files."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.maintenance import parts_for_size
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.tables import table_location

FILTER_COLUMNS = ("pickup_date", "pu_location_id")
CELL = "date_zone_cell"


def _slices(trips: DataFrame, column: str, slices: int) -> DataFrame:
    """The slice of each value: values in order, cut where another ``1 / slices`` of the rows is reached.

    There is one row per date or zone, however many trips they have.
    """
    so_far = Window.orderBy(F.asc_nulls_first(column)).rowsBetween(Window.unboundedPreceding, -1)
    counted = trips.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    share = F.coalesce(F.sum("n").over(so_far), F.lit(0)) * slices / F.sum("n").over(Window.partitionBy())
    return counted.select(F.col(column).alias(f"{column}_value"), F.floor(share).cast("int").alias(f"{column}_slice"))


def cluster_by_date_and_zone(spark: SparkSession, table: str, destination: str, least_slices: int = 16) -> DataFrame:
    """Write the typed trip table to a new location, each file holding one slice of dates and one of zones.

    Dates and zones are each cut into slices of about equal numbers of trips; every pair of slices
    is a folder of its own. A query on one date skips all files but those of its slice, and so
    does one on a zone, by the files' smallest and largest values. Large tables get more slices; adaptive execution
    splits a folder too large for one task. Returns the rows read back.
    """
    refuse_overlap(destination, [table_location(spark, table)], what="destination")
    trips = spark.table(table)
    slices = max(least_slices, math.isqrt(parts_for_size(spark, table_location(spark, table))))
    rows = trips
    for column in FILTER_COLUMNS:
        # One row per date of the calendar or code of the zone map.
        of_value = F.broadcast(_slices(trips, column, slices))
        rows = rows.join(of_value, F.col(column).eqNullSafe(F.col(f"{column}_value")))
    cell = F.col("pickup_date_slice") * slices + F.col("pu_location_id_slice")
    (
        rows.select(*trips.columns, cell.alias(CELL))
        .hint("rebalance", CELL)
        .sortWithinPartitions(CELL, *FILTER_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy(CELL)
        .parquet(destination)
    )
    return spark.read.parquet(destination).select(*trips.columns)


def rows_to_read(stored: DataFrame) -> DataFrame:
    """For each date and zone, its trips and the rows of all files whose range of values it lies in.

    Files are never paired with values: going up the values, a file's rows are added at
    its smallest and taken away after its largest.
    """

    def measured(column: str) -> DataFrame:
        kind, value = F.lit(column).alias("filter_column"), F.col(column)
        number = (F.unix_date(column) if column == "pickup_date" else value).cast("long")
        files = stored.groupBy(F.col("_metadata.file_path")).agg(
            F.count(F.lit(1)).alias("n"), F.min(number).alias("low"), F.max(number).alias("high")
        )
        values = stored.where(value.isNotNull()).groupBy(value.cast("string").alias("filter_value"), number.alias("at")).agg(F.count(F.lit(1)).alias("trips"))
        edges = files.where("low IS NOT NULL").select(
            F.inline(F.expr("array(struct(low AS at, 0 AS turn, n AS change), struct(high AS at, 2 AS turn, -n AS change))"))
        )
        nothing = F.lit(None)
        return edges.groupBy("at", "turn").agg(F.sum("change").alias("change")).select(
            kind, "at", "turn", "change", nothing.cast("string").alias("filter_value"), nothing.cast("long").alias("trips")
        ).unionByName(values.select(kind, "at", F.lit(1).alias("turn"), F.lit(0).cast("long").alias("change"), "filter_value", "trips"))

    upwards = Window.partitionBy("filter_column").orderBy("at", "turn")
    return (
        reduce(DataFrame.unionByName, map(measured, FILTER_COLUMNS))
        .withColumn("rows_to_read", F.sum("change").over(upwards))
        .where("turn = 1")
        .select("filter_column", "filter_value", "trips", "rows_to_read")
    )
