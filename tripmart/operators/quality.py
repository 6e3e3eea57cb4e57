"""Data-quality views of the raw zone: why rows are dropped, and repeated rows.

All three jobs group raw rows on their 19 columns. Spark aggregates copies of a
row map-side before the shuffle, so a row repeated millions of times crosses the
network as one row per input partition, never as one huge group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import columns as C
from tripmart.operators.cleaning import DROPOFF, PICKUP, REJECTION_REASONS, duration_in_range, rule_reason
from tripmart.operators.summary import in_order
from tripmart.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA


def _duration_ok() -> Column:
    return duration_in_range(C.trip_duration(PICKUP, DROPOFF))


def duplicate_trip_groups(raw: DataFrame) -> DataFrame:
    """Each distinct raw row occurring at least twice, with its number of copies."""
    return (
        raw.groupBy(*RAW_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(*RAW_TRIP_COLUMNS, "copies")
    )


def cleaning_rejections(raw: DataFrame) -> DataFrame:
    """Raw rows per rejection reason, in rule order, for reasons that occur.

    Reasons: the first failing row rule; else 'duplicate' for all but one copy of
    rows equal on all 19 columns; else 'bad_duration'; else 'kept'.
    """
    groups = raw.groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    reason = rule_reason()
    kept_reason = F.when(_duration_ok(), "kept").otherwise("bad_duration")
    parts = F.when(
        reason.isNotNull(), F.array(F.struct(reason.alias("reason"), F.col("n").alias("records")))
    ).otherwise(
        F.array(
            F.struct(F.lit("duplicate").alias("reason"), (F.col("n") - 1).alias("records")),
            F.struct(kept_reason.alias("reason"), F.lit(1).cast("long").alias("records")),
        )
    )
    return (
        groups.select(F.inline(parts))
        .groupBy("reason")
        .agg(F.sum("records").alias("records"))
        .filter(F.col("records") > 0)
        .transform(in_order, C.bucket_order("reason", REJECTION_REASONS))
    )


def quarantine_invalid_trips(raw: DataFrame, source_column: str = "source_table") -> DataFrame:
    """Every raw row the load drops, with its source and reason.

    ``raw`` holds the 19 raw columns plus ``source_column``. Rows failing a row
    rule are passed through as they are. Among rows passing the rules, each group
    of equal rows keeps one copy (from the first source in name order) and the
    other copies are quarantined as 'duplicate'; the kept copy is quarantined as
    'bad_duration' when its duration is out of range.

    Copies are counted per (row, source, input partition), so a row repeated a
    third of all times is still counted map-side in each task; the copies are
    re-expanded after a spread-out repartition on the same triple, so no task
    writes more copies than one input partition held.
    """
    tagged = raw.withColumn("reason", rule_reason())
    failed = tagged.filter(F.col("reason").isNotNull()).select(*RAW_TRIP_COLUMNS, source_column, "reason")

    passing = tagged.filter(F.col("reason").isNull()).withColumn("part", F.spark_partition_id())
    counted = passing.groupBy(*RAW_TRIP_COLUMNS, source_column, "part").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy(*RAW_TRIP_COLUMNS).orderBy(source_column, "part")
    ranked = counted.withColumn("keeper", F.row_number().over(first) == 1)
    dropped = ranked.select(
        *RAW_TRIP_COLUMNS,
        source_column,
        "part",
        (F.col("n") - F.col("keeper").cast("long")).alias("duplicates"),
        (F.col("keeper") & ~_duration_ok()).alias("bad_duration"),
    ).filter((F.col("duplicates") > 0) | F.col("bad_duration"))
    no_reason = F.array().cast("array<string>")
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), F.col("duplicates").cast("int")),
        F.when(F.col("bad_duration"), F.array(F.lit("bad_duration"))).otherwise(no_reason),
    )
    expanded = dropped.repartition(*RAW_TRIP_COLUMNS, source_column, "part").select(
        *RAW_TRIP_COLUMNS, source_column, F.explode(reasons).alias("reason")
    )
    return failed.unionByName(expanded)


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Write quarantined rows to their own new folder, one sub-folder per reason.

    Rows are rebalanced on the reason first, so each reason is written as a few
    files rather than one small file per input task.
    """
    quarantined.hint("rebalance", "reason").write.mode("errorifexists").partitionBy("reason").parquet(path)


def quarantine_schema(source_column: str = "source_table") -> T.StructType:
    """Columns of quarantined rows: the 19 raw columns, the source and the reason."""
    return T.StructType(
        RAW_TRIP_SCHEMA.fields
        + [T.StructField(source_column, T.StringType()), T.StructField("reason", T.StringType())]
    )


def read_quarantine(spark: SparkSession, path: str, source_column: str = "source_table") -> DataFrame:
    """Quarantined rows read back from their folder."""
    return spark.read.schema(quarantine_schema(source_column)).parquet(path)


def rejections_by_source(raw: DataFrame, source_column: str = "source_table") -> DataFrame:
    """Per source drop, raw rows per rejection reason, 'kept' included.

    Reasons follow :func:`cleaning_rejections`; the one kept copy of a row found in
    several drops belongs to the first drop in name order, as in quarantine. Each
    drop's records add up to its raw rows.
    """
    dropped = (
        quarantine_invalid_trips(raw, source_column)
        .groupBy(source_column, "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    totals = raw.groupBy(source_column).agg(F.count(F.lit(1)).alias("raw_rows"))
    lost = dropped.groupBy(source_column).agg(F.sum("records").alias("lost"))
    kept = totals.join(lost, source_column, "left").select(
        source_column,
        F.lit("kept").alias("reason"),
        (F.col("raw_rows") - F.coalesce(F.col("lost"), F.lit(0))).alias("records"),
    )
    return in_order(
        dropped.unionByName(kept).filter(F.col("records") > 0),
        source_column,
        C.bucket_order("reason", REJECTION_REASONS),
    )


def late_rows_by_drop(raw: DataFrame, drop_months: Mapping[str, dt.date], source_column: str = "source_table") -> DataFrame:
    """Per drop and pickup month, raw rows picked up before the drop's own month.

    ``drop_months`` gives the first day of each drop's month. Rows count as
    delivered, repeats and invalid rows included; a missing pickup time is never
    late. Months without late rows give no row.
    """
    first_day = F.lit(None).cast("date")
    for name, month in drop_months.items():
        first_day = F.when(F.col(source_column) == name, F.lit(month)).otherwise(first_day)
    late = raw.filter(F.to_date(PICKUP) < first_day)
    grouped = late.groupBy(source_column, F.year(PICKUP).alias("pickup_year"), F.month(PICKUP).alias("pickup_month"))
    return in_order(grouped.agg(F.count(F.lit(1)).alias("late_rows")), source_column, "pickup_year", "pickup_month")
