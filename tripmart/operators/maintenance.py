"""Table maintenance and audits of the stored typed trip table."""

from __future__ import annotations

import math

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.summary import in_order
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.tables import DISTRIBUTION_KEY, SORT_KEY, quote_name, table_location


def parts_for_size(spark: SparkSession, location: str, part_bytes: int = 256 << 20) -> int:
    """How many files or buckets of about ``part_bytes`` the files stored at ``location`` would fill."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    stored = files.agg(F.sum("length")).first()[0] or 0
    return max(1, math.ceil(stored / part_bytes))


def files_for_compaction(spark: SparkSession, location: str) -> int:
    """Files for ``compact_trips``: each is sorted by one task, where its rows take about twelve times their stored size."""
    return parts_for_size(spark, location, part_bytes=64 << 20)


def buckets_for_dates(spark: SparkSession, table: str) -> int:
    """Buckets for ``cluster_trips``: one for each part's worth of files, no more than there are dates or than Spark allows."""
    dates = spark.table(table).select(*DISTRIBUTION_KEY).distinct().count()
    allowed = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(1, min(parts_for_size(spark, table_location(spark, table)), dates, allowed))


def cluster_trips(trips: DataFrame, table: str, buckets: int, location: str | None = None) -> DataFrame:
    """Rewrite ``trips`` as a new table bucketed by pickup date and sorted by date and hour.

    Every row of a date lands in the same bucket, so grouping the new table by
    pickup date needs no shuffle. Rows are rebalanced on the date before the
    write, so each date is written by one task as one file; adaptive execution
    splits a date too large for one task. Returns the new table's rows.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    writer = (
        trips.hint("rebalance", *DISTRIBUTION_KEY)
        .write.mode("errorifexists")
        .bucketBy(buckets, *DISTRIBUTION_KEY)
        .sortBy(*SORT_KEY)
        .format("parquet")
    )
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return trips.sparkSession.table(table)


def compact_trips(
    spark: SparkSession, source: str, destination: str, files: int, *, source_is_table: bool = True
) -> DataFrame:
    """Rewrite the source's rows as at most ``files`` sorted files at a new location.

    Rows are range-partitioned on (pickup_date, pickup_hour), so each file holds
    a range of date-hours that no other file overlaps, and sorted by the same key
    inside each file, which lets readers skip files by their min/max statistics.
    The source is never written; a destination equal to or inside it is refused.
    Returns the rows read back from the destination.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if source_is_table:
        df = spark.table(source)
        origin = table_location(spark, source)
    else:
        df = spark.read.parquet(source)
        origin = source
    refuse_overlap(destination, [origin], what="destination")
    (
        df.repartitionByRange(files, *SORT_KEY)
        .sortWithinPartitions(*SORT_KEY)
        .write.mode("errorifexists")
        .parquet(destination)
    )
    return spark.read.schema(df.schema).parquet(destination)


ANALYZE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("num_nulls", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
    ]
)


def _stat_text(value: str | None, data_type: str) -> str | None:
    """A stored statistic as text in standard form; times drop a zero fraction."""
    if value is None or value == "NULL":
        return None
    if data_type.startswith("timestamp") and "." in value:
        whole, frac = value.split(".", 1)
        frac = frac.rstrip("0")
        return f"{whole}.{frac}" if frac else whole
    return value


NDV_ERROR_CONF = "spark.sql.statistics.ndv.maxError"


def analyze_trips(spark: SparkSession, table: str, max_error: float = 0.02) -> DataFrame:
    """Compute and store column statistics with the table, then return them.

    ``ANALYZE TABLE ... FOR ALL COLUMNS`` runs as a distributed job and stores
    exact minimum, maximum and NULL counts and an estimated distinct count in the
    catalog; the rows returned are read back from the catalog, one per column.
    Text columns carry no minimum or maximum. Distinct counts are estimated with
    relative standard error ``max_error`` (Spark's default, 0.05, can miss a small
    column by over 10%); the setting applies to this statement only and the
    session's own value is restored afterwards.
    """
    name = quote_name(table)
    before = spark.conf.get(NDV_ERROR_CONF, None)
    spark.conf.set(NDV_ERROR_CONF, str(max_error))
    try:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    finally:
        if before is None:
            spark.conf.unset(NDV_ERROR_CONF)
        else:
            spark.conf.set(NDV_ERROR_CONF, before)
    rows = []
    for column in spark.table(table).columns:
        stats = {r["info_name"]: r["info_value"] for r in spark.sql(f"DESCRIBE EXTENDED {name} {quote_name(column)}").collect()}
        data_type = stats.get("data_type", "")
        text = data_type.startswith(("string", "varchar", "char"))
        nulls, distinct = stats.get("num_nulls"), stats.get("distinct_count")
        rows.append(
            (
                column,
                None if text else _stat_text(stats.get("min"), data_type),
                None if text else _stat_text(stats.get("max"), data_type),
                int(nulls) if nulls not in (None, "NULL") else None,
                int(distinct) if distinct not in (None, "NULL") else None,
            )
        )
    return spark.createDataFrame(rows, ANALYZE_SCHEMA)


SCHEMA_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("character_maximum_length", T.IntegerType()),
    ]
)


def declared_columns(spark: SparkSession, table: str) -> list[tuple[int, str, str, int | None]]:
    """(position, name, declared type, declared text length) from the catalog."""
    out = []
    for row in spark.sql(f"DESCRIBE TABLE {quote_name(table)}").collect():
        name, data_type = row["col_name"], row["data_type"]
        if not name or name.startswith("#"):
            break
        m = re.fullmatch(r"(?:var)?char\((\d+)\)", data_type)
        out.append((len(out) + 1, name, data_type, int(m.group(1)) if m else None))
    return out


def schema_audit(spark: SparkSession, table: str) -> DataFrame:
    """Declared columns beside what the stored data holds.

    One aggregate over the table gives every column's NULL count and, for text
    columns, the longest value in characters; declared types come from the
    catalog. One row per declared column, in declared order.
    """
    declared = declared_columns(spark, table)
    df = spark.table(table)
    aggs = []
    for pos, name, _, length in declared:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n{pos}"))
        if length is not None:
            aggs.append(F.max(F.char_length(F.col(name))).alias(f"l{pos}"))
    measured = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(pos).alias("ordinal_position"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(length).cast("int").alias("character_maximum_length"),
            F.col(f"n{pos}").cast("long").alias("null_count"),
            (F.col(f"l{pos}") if length is not None else F.lit(None)).cast("int").alias("observed_max_length"),
        )
        for pos, name, data_type, length in declared
    ]
    return measured.select(F.inline(F.array(*entries)))


def layout_audit(spark: SparkSession, table: str) -> DataFrame:
    """Per pickup date: rows, number of stored files holding them, first and last hour."""
    return (
        spark.table(table)
        .select("pickup_date", "pickup_hour", F.col("_metadata.file_path").alias("file_path"))
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("pickup_hour").alias("min_hour"),
            F.max("pickup_hour").alias("max_hour"),
        )
        .transform(in_order, "pickup_date")
    )
