"""Keep lake and typed table current as monthly drops arrive and are sent again, corrected.

A record keeps the valid trips of every drop, by drop, version and month. A drop that
arrives becomes a new version of itself. Only the months that its old or new version
touches are then rebuilt: their trips are the distinct ones of all versions in force, so
a trip that two drops hold stays while either of them still has it.

The record's log says which version of each drop is in force. A load that stops part-way
leaves its version started but not finished; the next load, of this or another drop, also rebuilds the
months which that version touched. Loading the same drop again changes nothing. One
load runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.cleaning import clean_trips, drop_duplicate_trips
from tripmart.operators.enrichment import conform_trips, enrich_trips
from tripmart.sources.lake import LAKE_SCHEMA, month_number, months_in, read_lake, replace_months
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.raw import Sources, read_raw_zone, source_map
from tripmart.sources.schemas import ENRICHED_TRIP_COLUMNS, LAKE_PARTITION_COLUMNS
from tripmart.sources.tables import MONTH_COLUMNS, partition_columns, reload_months, reload_table

LOG_SCHEMA = "number long, drop string, version string, finished boolean"
VERSION_COLUMNS = ("drop", "version")
RECORD_SCHEMA = T.StructType([*LAKE_SCHEMA.fields, *(T.StructField(name, T.StringType()) for name in VERSION_COLUMNS)])


class DropRecord:
    """The trips of every drop under one folder, and the log of their versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.trips_path, self.log_path = spark, f"{path.rstrip('/')}/trips", f"{path.rstrip('/')}/log"
        self._write_log([])  # a new record gets its empty log here
        # The log has two rows for each load ever done.
        self.log = sorted(map(tuple, spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()))

    def _write_log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def note(self, drop: str, version: str, finished: bool) -> None:
        """Add an entry to the log."""
        entry = (len(self.log), drop, version, finished)
        self._write_log([entry])
        self.log.append(entry)

    def in_force(self) -> dict[str, str]:
        """The latest finished version of each drop."""
        return {drop: version for _, drop, version, finished in self.log if finished}

    def unsettled(self) -> set[str]:
        """Versions of loads that stopped after the last finished one, and may have reached some months."""
        last = max((number for number, *_, finished in self.log if finished), default=-1)
        return {version for number, _, version, _ in self.log if number > last}

    def add(self, drop: str, source: str) -> str:
        """Store the valid, distinct trips of a drop as a new version of it, not yet in force."""
        version = uuid.uuid4().hex
        trips = enrich_trips(clean_trips(read_raw_zone(self.spark, {drop: source})))
        rows = trips.hint("rebalance", *LAKE_PARTITION_COLUMNS, "pickup_date").withColumns(
            {"drop": F.lit(drop), "version": F.lit(version)}
        )
        rows.write.mode("append").partitionBy(*VERSION_COLUMNS, *LAKE_PARTITION_COLUMNS).parquet(self.trips_path)
        return version

    def trips(self, versions: set[str]) -> DataFrame:
        """The stored trips of some versions; only their folders are read."""
        stored = self.spark.read.schema(RECORD_SCHEMA).parquet(self.trips_path)
        return stored.where(F.col("version").isin(*versions) if versions else F.lit(False))


def start_record(spark: SparkSession, sources: Sources, record: str) -> None:
    """Record the drops that a lake and table were loaded from, so that later versions can replace them."""
    known = DropRecord(spark, record)
    for drop, source in source_map(sources).items():
        refuse_overlap(record, [source], what="record folder")
        known.note(drop, known.add(drop, source), finished=True)


def load_drop(
    spark: SparkSession,
    drop: str,
    source: str,
    record: str,
    lake: str,
    table: str,
    then: Callable[[list[int]], object] | None = None,
) -> list[int]:
    """Bring a new drop, or a corrected version of an earlier one, into lake and table; returns the months rebuilt.

    Months are numbers such as 202507. Trips that only the drop's earlier version held
    disappear, other drops' trips stay. A table partitioned by month has only these
    months replaced; any other is reloaded from the lake. Lake and table must exist,
    loaded from the recorded drops, or both be empty. ``then`` gets the months before the
    load counts as finished, so what it derives from them is also redone after a stop.
    """
    for folder, what in ((lake, "lake folder"), (record, "record folder")):
        refuse_overlap(folder, [source], what=what)
    refuse_overlap(lake, [record])
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table!r} does not exist; create it before the load")
    known = DropRecord(spark, record)
    before = known.in_force()
    unsettled = known.unsettled()
    touched = unsettled | {before[other] for _, other, version, _ in known.log if version in unsettled and other in before}
    version = known.add(drop, source)
    touched |= {version} | ({before[drop]} if drop in before else set())
    months = months_in(known.trips(touched))
    known.note(drop, version, finished=False)

    rows = known.trips(set((before | {drop: version}).values())).where(month_number().isin(*months) if months else F.lit(False))
    emptied = months - months_in(rows)
    replace_months(drop_duplicate_trips(rows.select(*ENRICHED_TRIP_COLUMNS)), lake, emptied)
    stored = read_lake(spark, lake)
    if partition_columns(spark, table) == list(MONTH_COLUMNS):
        rebuilt = months - emptied
        reload_months(conform_trips(stored.where(month_number().isin(*rebuilt) if rebuilt else F.lit(False))), table, emptied)
    else:
        reload_table(conform_trips(stored), table, dates_together=True)
    if then:
        then(sorted(months))
    known.note(drop, version, finished=True)
    return sorted(months)


def held_by_date_and_vendor(lake: DataFrame, table: DataFrame) -> DataFrame:
    """Trips that lake and typed table hold per pickup date and vendor, and the table's revenue."""
    sides = [
        lake.select("pickup_date", F.col("VendorID").alias("vendor_id"), F.lit(1).alias("in_lake"), F.lit(0).alias("in_table"), F.lit(None).alias("amount")),
        table.select("pickup_date", "vendor_id", F.lit(0).alias("in_lake"), F.lit(1).alias("in_table"), F.col("total_amount").alias("amount")),
    ]
    return reduce(DataFrame.unionByName, sides).groupBy("pickup_date", "vendor_id").agg(
        F.sum("in_lake").alias("lake_trips"), F.sum("in_table").alias("table_trips"), F.sum("amount").cast("double").alias("total_revenue")
    )
