"""Continuous ingest of raw trip files into the lake with Structured Streaming."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.enrichment import enrich_trips
from tripmart.sources.lake import LAKE_SCHEMA, append_partitioned, read_lake
from tripmart.sources.paths import refuse_overlap
from tripmart.sources.raw import conform_to_schema
from tripmart.sources.schemas import LAKE_PARTITION_COLUMNS, RAW_TRIP_SCHEMA


def raw_trip_stream(
    spark: SparkSession,
    landing: Mapping[str, str],
    file_schemas: Mapping[str, T.StructType] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landing zone as one stream of raw trips in the declared schema.

    ``landing`` maps each feed to the folder its files arrive in. Files of one
    feed share a stored schema (``file_schemas``, default the declared one); each
    feed is read as its own file stream with that schema, cast to the declared
    types and unioned, because Parquet cannot read a stored double as bigint.
    """
    streams = []
    for name, folder in landing.items():
        schema = (file_schemas or {}).get(name, RAW_TRIP_SCHEMA)
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(conform_to_schema(reader.parquet(folder), RAW_TRIP_SCHEMA))
    return functools.reduce(DataFrame.unionByName, streams)


def ingest_trip_stream(
    spark: SparkSession,
    landing: Mapping[str, str],
    lake: str,
    checkpoint: str,
    *,
    file_schemas: Mapping[str, T.StructType] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream: clean, enrich and append arriving trips to the lake.

    The lake may already hold trips of a batch load; those stay as they are. Each
    micro-batch drops its own repeats and every trip the lake already holds, and
    appends the rest as ordinary lake files. A micro-batch that is replayed after a
    stop finds its trips in the lake and adds nothing, so each trip is kept once
    without any state beyond the list of files read. Only the year-month partitions
    a micro-batch touches are compared. ``available_now`` processes what has landed
    and stops; otherwise the stream runs on ``processing_time``.
    ``max_files_per_trigger`` bounds the files, and so the rows, of one micro-batch.
    """
    refuse_overlap(lake, landing.values())
    spark.createDataFrame([], LAKE_SCHEMA).write.mode("append").partitionBy(*LAKE_PARTITION_COLUMNS).parquet(lake)

    def append_new_trips(batch: DataFrame, _: int) -> None:
        trips = enrich_trips(clean_trips(batch)).persist()
        months = [tuple(row) for row in trips.select(*LAKE_PARTITION_COLUMNS).distinct().collect()]
        if months:
            touched = functools.reduce(
                Column.__or__, [(F.col("pickup_year") == year) & (F.col("pickup_month") == month) for year, month in months]
            )
            stored = read_lake(batch.sparkSession, lake).filter(touched)
            same = functools.reduce(Column.__and__, [trips[c].eqNullSafe(stored[c]) for c in trips.columns])
            append_partitioned(trips.join(stored, same, "left_anti"), lake)
        trips.unpersist()

    writer = (
        raw_trip_stream(spark, landing, file_schemas, max_files_per_trigger)
        .writeStream.foreachBatch(append_new_trips)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
