"""The typed trip table in the Spark catalog: creation, full reload and views."""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.schemas import TRIPS_COLUMNS, TRIPS_TABLE_COLUMNS

# Layout of the typed table: rows of a pickup date stored together, ordered by date and hour.
DISTRIBUTION_KEY = ("pickup_date",)
SORT_KEY = ("pickup_date", "pickup_hour")
# Partition columns of a typed table that is kept by month.
MONTH_COLUMNS = ("pickup_year", "pickup_month")
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def quote_name(name: str) -> str:
    """Quote each part of a possibly qualified table or view name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def sql_string(value: str) -> str:
    """A SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace (database) if absent."""
    where = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{where}")


def create_trips_table(
    spark: SparkSession,
    table: str,
    *,
    location: str | None = None,
    buckets: int | None = None,
    by_month: bool = False,
    namespace_location: str | None = None,
) -> None:
    """Create the 27-column typed trip table if absent; reports then read it by name.

    With ``buckets`` the table is bucketed by pickup date and sorted by date and
    hour, so date groupings and date-range reports read co-located files without
    a shuffle. With ``by_month`` it is partitioned by pickup year and month, which come
    last among its columns, and single months can be replaced. With ``location`` the table is external and keeps its files there.
    A qualified name (``namespace.table``) creates the namespace first if absent,
    at ``namespace_location`` when given.
    """
    if "." in table:
        create_namespace(spark, table.rsplit(".", 1)[0], namespace_location)
    columns = ",\n  ".join(f"{quote_name(name)} {sql_type.upper()}" for name, sql_type, _ in TRIPS_TABLE_COLUMNS)
    layout = ""
    if buckets:
        layout = (
            f"\nCLUSTERED BY ({', '.join(DISTRIBUTION_KEY)}) SORTED BY ({', '.join(SORT_KEY)}) INTO {int(buckets)} BUCKETS"
        )
    if by_month:
        layout = f"\nPARTITIONED BY ({', '.join(MONTH_COLUMNS)}){layout}"
    where = f"\nLOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} (\n  {columns}\n) USING parquet{layout}{where}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's partition columns, empty when it is not partitioned."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def bucket_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's bucket columns, empty when it is not bucketed."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isBucket]


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {table} has no location")


def forget_external_table(spark: SparkSession, table: str, columns: Collection[str]) -> None:
    """Drop the catalog entry of an external table with these columns, never its files; anything else of that name is refused."""
    kind = spark.catalog.getTable(table).tableType
    if kind != "EXTERNAL" or set(spark.table(table).columns) != set(columns):
        raise ValueError(f"{table} exists as another {kind.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE {quote_name(table)}")


def reload_table(trips: DataFrame, table: str, *, dates_together: bool = False) -> None:
    """Empty the existing table and load ``trips`` into it, keeping its definition.

    The insert is positional, in the table's declared column order. For a bucketed
    table the rows are first rebalanced on the bucket columns, so each date is
    written by one task (adaptive execution splits an oversized date across
    several tasks instead of letting one task hold it all). ``dates_together``
    says the input already keeps each date in few partitions, as lake files do,
    and skips that shuffle.
    """
    spark = trips.sparkSession
    keys = bucket_columns(spark, table)
    rows = _as_stored(trips, table)
    if keys and not dates_together:
        rows = rows.hint("rebalance", *keys)
    with partition_overwrite(spark, "static"):
        rows.write.insertInto(table, overwrite=True)


def _as_stored(trips: DataFrame, table: str) -> DataFrame:
    """The trips with the table's columns in its own order; columns that were added to the table and are not given become NULL."""
    stored = trips.sparkSession.table(table).schema
    missing = set(stored.names) - set(trips.columns)
    if missing & set(TRIPS_COLUMNS):
        raise ValueError(f"trips lack {', '.join(sorted(missing & set(TRIPS_COLUMNS)))}")
    return trips.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in missing else F.col(f.name) for f in stored])


@contextmanager
def partition_overwrite(spark: SparkSession, mode: str) -> Iterator[None]:
    """Have overwriting inserts replace the whole table (``static``) or only partitions that get rows (``dynamic``)."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def reload_months(trips: DataFrame, table: str, emptied: Collection[int] = ()) -> None:
    """Replace the months that ``trips`` has rows for in a table kept by month, and drop the ``emptied`` ones; others stay.

    Months are numbers such as 202507.
    """
    spark = trips.sparkSession
    if partition_columns(spark, table) != list(MONTH_COLUMNS):
        raise ValueError(f"table {table!r} is not partitioned by {', '.join(MONTH_COLUMNS)}")
    rows = _as_stored(trips, table)
    with partition_overwrite(spark, "dynamic"):
        rows.write.insertInto(table, overwrite=True)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in rows.schema if f.name not in MONTH_COLUMNS)
    for month in sorted(emptied):
        partition = f"PARTITION (pickup_year = {month // 100}, pickup_month = {month % 100})"
        # An external table keeps the files of a dropped partition, so they are replaced first.
        spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} {partition} SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {partition}")


def add_column(spark: SparkSession, table: str, name: str, sql_type: str) -> None:
    """Add a column to the table unless it has it; rows already stored show NULL."""
    if name not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {quote_name(table)} ADD COLUMNS ({quote_name(name)} {sql_type})")


VIEW_KINDS = {"catalog": "VIEW", "session": "TEMPORARY VIEW", "global": "GLOBAL TEMPORARY VIEW"}


def publish_views(
    spark: SparkSession, table: str, queries: Mapping[str, str], prefix: str = "vw_", scope: str = "catalog"
) -> DataFrame:
    """Create or replace one view per SQL text in ``queries``; ``{table}`` in a text becomes ``table``.

    A view looks the table up by name whenever it is read, so it shows later reloads.
    By default views are stored in the catalog, where every session and SQL client finds
    them after this one has ended. ``scope="session"`` and ``scope="global"`` make
    temporary views, the latter in the ``global_temp`` database.
    Returns each view's name and current row count, counted in one job.
    """
    if scope not in VIEW_KINDS:
        raise ValueError(f"scope must be one of {', '.join(VIEW_KINDS)}")
    counts = []
    for name, text in queries.items():
        view = f"{prefix}{name}"
        spark.sql(f"CREATE OR REPLACE {VIEW_KINDS[scope]} {quote_name(view)} AS {text.format(table=quote_name(table))}")
        counts.append(
            spark.table(quote_name(f"global_temp.{view}" if scope == "global" else view))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(view).alias("view_name"), "row_count")
        )
    return functools.reduce(DataFrame.unionByName, counts)
