"""Live ride counts per pickup date and hour with Structured Streaming."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import columns as C
from tripmart.sources.schemas import RIDE_SCHEMA

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("total_trips", T.LongType()),
    ]
)


def rides_per_hour(rides: DataFrame) -> DataFrame:
    """Rides per (pickup date, hour); works on a batch or a streaming frame."""
    return rides.groupBy(
        C.pickup_date("pickup_datetime").alias("pickup_date"),
        C.pickup_hour("pickup_datetime").alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def _snapshot(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch={batch_id:012d}"


def rides_per_hour_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream keeping ride counts per pickup date and hour current.

    The counts live in the checkpointed state store, one entry per date and
    hour, so the state grows with the time span covered, not with the rides.
    There is no watermark: late or far out-of-order rides still count in their
    own hour. After each micro-batch the full, small table of counts is written
    as a new snapshot folder under ``output``; a replayed batch rewrites its own
    snapshot with the same rows, so nothing is counted twice.
    """
    reader = spark.readStream.schema(RIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = rides_per_hour(reader.parquet(landing))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle to one task, not a coalesce: the stateful stage stays parallel,
        # and only the small table of counts moves.
        batch.repartition(1).write.mode("overwrite").parquet(_snapshot(output, batch_id))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot of the counts (empty before the first batch).

    The newest batch id comes from the folder listing, without reading any file.
    A snapshot whose write was interrupted has no committed files, so it is never
    picked.
    """
    schema = T.StructType(COUNTS_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    try:
        snapshots = spark.read.schema(schema).parquet(output)
        batches = {int(m.group(1)) for f in snapshots.inputFiles() if (m := re.search(r"/batch=(\d+)/", f))}
    except AnalysisException:
        batches = set()
    if not batches:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return snapshots.filter(F.col("batch") == max(batches)).drop("batch")
