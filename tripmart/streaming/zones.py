"""Live ride demand per zone and hour, with hours that close and late rides set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources.schemas import RIDE_SCHEMA

HOUR_SECONDS = 3600
COUNTS_SCHEMA = "hour long, pickup_zone int, total_trips long, batch long"


def _hour() -> Column:
    """The clock hour of a pickup, numbered."""
    return F.floor(F.unix_timestamp("pickup_datetime") / HOUR_SECONDS)


def is_late(open_hours: int = 1) -> Column:
    """Whether a ride arrives, which it does at its drop-off, ``open_hours`` or more after the end of its pickup hour."""
    return F.unix_timestamp("dropoff_datetime") >= (_hour() + 1 + open_hours) * HOUR_SECONDS


def zone_demand_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    open_hours: int = 1,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> list[StreamingQuery]:
    """Start counting arriving rides per pickup zone and hour; late rides go, unchanged, to ``output``/late.

    Files arrive in the order of their rides' drop-offs. Whether a ride is late depends on the ride
    alone, so batches, stops and restarts do not change it. The counts of open hours are
    kept in the checkpoint. An hour is forgotten once pickups of an hour that begins ``open_hours + 1``
    later have arrived, after which only late rides can still belong to it. Each micro-batch
    writes the counts it changed to a folder of its own; a replayed one writes them again.

    Returns two queries, of the counts and of the late rides, with a checkpoint each.
    """
    reader = spark.readStream.schema(RIDE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rides = reader.parquet(landing)
    # The watermark follows the pickup hours that arrive; it needs times with a zone, which never leave this function.
    counts = (
        rides.where(~is_late(open_hours))
        .select(F.timestamp_seconds(_hour() * HOUR_SECONDS).alias("hour_start"), F.col("PULocationID").alias("pickup_zone"))
        .withWatermark("hour_start", f"{open_hours + 1} hours")
        .groupBy("hour_start", "pickup_zone")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select((F.unix_timestamp("hour_start") / HOUR_SECONDS).cast("long").alias("hour"), "pickup_zone", "total_trips")
        rows.write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")

    writers = [
        counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/counts"),
        rides.where(is_late(open_hours)).writeStream.format("parquet").option("path", f"{output}/late").option("checkpointLocation", f"{checkpoint}/late"),
    ]
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return [writer.trigger(**trigger).start() for writer in writers]


def zone_demand(spark: SparkSession, output: str) -> DataFrame:
    """Rides in time and late rides per hour and pickup zone, as the stream has counted them so far."""
    counted = spark.read.schema(COUNTS_SCHEMA).parquet(f"{output}/counts")
    in_time = counted.groupBy("hour", "pickup_zone").agg(F.max_by("total_trips", "batch").alias("total_trips"))
    late = spark.read.schema(RIDE_SCHEMA).parquet(f"{output}/late").groupBy(_hour().alias("hour"), F.col("PULocationID").alias("pickup_zone"))
    both = in_time.withColumn("late_trips", F.lit(0)).unionByName(
        late.agg(F.count(F.lit(1)).alias("late_trips")).withColumn("total_trips", F.lit(0))
    )
    start = F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return (
        both.groupBy("hour", "pickup_zone")
        .agg(F.sum("total_trips").alias("total_trips"), F.sum("late_trips").alias("late_trips"))
        .select(start.alias("hour_start"), "pickup_zone", "total_trips", "late_trips")
    )
