"""The processed zone: enriched trips as Parquet partitioned by pickup year and month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.schemas import ENRICHED_TRIP_COLUMNS, ENRICHED_TRIP_SCHEMA, LAKE_PARTITION_COLUMNS
from tripmart.sources.tables import forget_external_table, quote_name, sql_string

# Stored layout of a lake folder: data columns, then the partition columns.
LAKE_SCHEMA = T.StructType(
    [f for f in ENRICHED_TRIP_SCHEMA.fields if f.name not in LAKE_PARTITION_COLUMNS]
    + [ENRICHED_TRIP_SCHEMA[c] for c in LAKE_PARTITION_COLUMNS]
)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: tuple[str, ...] = LAKE_PARTITION_COLUMNS,
    *,
    cluster: tuple[str, ...] = ("pickup_date",),
    order: tuple[str, ...] = ("pickup_date", "pickup_hour"),
) -> None:
    """Replace the whole folder with ``df`` partitioned by ``by``.

    Every existing partition goes, including ones this write does not produce.
    Rows are rebalanced on the partition columns plus ``cluster``, so each file
    holds whole pickup dates, and sorted by ``order`` inside each file. Files stay
    few and large, a date-range read skips files by their min/max statistics, and
    a reader that needs dates together (the typed table load) needs no
    shuffle. Adaptive execution splits a date too large for one task.
    """
    rows = df.hint("rebalance", *by, *cluster).sortWithinPartitions(*by, *order)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def append_partitioned(df: DataFrame, path: str) -> None:
    """Add ``df`` to the lake in files laid out like those of ``write_partitioned``."""
    rows = df.hint("rebalance", *LAKE_PARTITION_COLUMNS, "pickup_date")
    rows = rows.sortWithinPartitions(*LAKE_PARTITION_COLUMNS, "pickup_date", "pickup_hour")
    rows.write.mode("append").partitionBy(*LAKE_PARTITION_COLUMNS).parquet(path)


def month_number() -> Column:
    """A partition's year and month as one number, 202507 for July 2025."""
    return F.col("pickup_year") * 100 + F.col("pickup_month")


def months_in(df: DataFrame) -> set[int]:
    """The months that hold rows of a partitioned folder or table, read from its partition columns alone."""
    return {number for (number,) in df.select(month_number()).distinct().collect()}


def replace_months(df: DataFrame, path: str, emptied: Collection[int]) -> None:
    """Replace the partitions that ``df`` has rows for, and clear those of the ``emptied`` months; others stay.

    Rows are dealt by partition and pickup date where they have one, as in ``write_partitioned``.
    """
    dates = [c for c in ("pickup_date", "pickup_hour") if c in df.columns]
    rows = df.hint("rebalance", *LAKE_PARTITION_COLUMNS, *dates[:1]).sortWithinPartitions(*LAKE_PARTITION_COLUMNS, *dates)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*LAKE_PARTITION_COLUMNS).parquet(path)
    nothing = df.sparkSession.createDataFrame([], df.drop(*LAKE_PARTITION_COLUMNS).schema)
    for month in sorted(emptied):
        # Dynamic overwrite leaves a partition alone when no row comes for it.
        nothing.write.mode("overwrite").parquet(f"{path}/pickup_year={month // 100}/pickup_month={month % 100}")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The lake's enriched trips, partition columns taken from the folder names."""
    return spark.read.schema(LAKE_SCHEMA).parquet(path).select(*ENRICHED_TRIP_COLUMNS)


def read_lake_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Trips of one pickup date, reading only that date's year-month partition."""
    lake = read_lake(spark, path)
    return lake.filter(
        (F.col("pickup_year") == day.year)
        & (F.col("pickup_month") == day.month)
        & (F.col("pickup_date") == F.lit(day))
    )


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    """Rows and pickup-date range per (year, month) partition that holds rows."""
    return (
        lake.groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.min("pickup_date").alias("earliest_pickup_date"),
            F.max("pickup_date").alias("latest_pickup_date"),
        )
        .repartition(1)
        .sortWithinPartitions(*LAKE_PARTITION_COLUMNS)
    )


def register_lake_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register the lake folder as an external table and discover its partitions.

    The schema is read from the files and the partition columns from the folder
    names; every partition folder present is registered. An empty lake is
    registered with the lake's declared layout. Registering again
    replaces the catalog entry (never the files), so removed partitions vanish. A
    table of that name with other columns is refused.
    """
    if spark.catalog.tableExists(table):
        forget_external_table(spark, table, ENRICHED_TRIP_COLUMNS)
    if not read_lake(spark, path).isEmpty():
        spark.catalog.createTable(table, path=path, source="parquet")
    else:
        # No file to infer from: declare the lake's own layout instead.
        columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in LAKE_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE {quote_name(table)} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(LAKE_PARTITION_COLUMNS)}) LOCATION {sql_string(path)}"
        )
    spark.catalog.recoverPartitions(table)
    return spark.table(table).select(*ENRICHED_TRIP_COLUMNS)
