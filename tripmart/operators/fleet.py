"""How busy the fleet is: rides under way at once, and solo rides that could have been paired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import micros
from tripmart.operators.rides import SOLO, ride_type

HOUR_SECONDS = 3600
DAY_MICROS = 86_400_000_000


def rides_in_progress(rides: DataFrame) -> DataFrame:
    """Most rides under way at one instant, and seconds driven, per pickup zone and clock hour.

    A ride of the ride lake is under way from its pickup second up to its drop-off second
    and counts in every hour it touches. It is cut at the hours' ends, so each hour is
    worked out by itself: its pieces become a gain and a loss, summed per second, and a
    running sum over the seconds gives the number under way. However busy a zone is,
    an hour of it has at most 3,601 rows to put in order.
    """
    begin, end = F.unix_timestamp("pickup_datetime"), F.unix_timestamp("dropoff_datetime")
    first, last = F.floor(begin / HOUR_SECONDS), F.floor((end - 1) / HOUR_SECONDS)
    pieces = (
        rides.select(F.col("PULocationID").alias("pickup_zone"), begin.alias("begin"), end.alias("end"), F.explode(F.sequence(first, last)).alias("hour"))
        .withColumn("from", F.greatest(F.col("begin") - F.col("hour") * HOUR_SECONDS, F.lit(0)))
        .withColumn("to", F.least(F.col("end") - F.col("hour") * HOUR_SECONDS, F.lit(HOUR_SECONDS)))
    )
    turns = F.array(
        F.struct(F.col("from").alias("second"), F.lit(1).alias("change")), F.struct(F.col("to").alias("second"), F.lit(-1).alias("change"))
    )
    changes = (
        pieces.select("pickup_zone", "hour", F.inline(turns))
        .groupBy("pickup_zone", "hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("pickup_zone", "hour").orderBy("second")
    under_way = changes.withColumn("rides", F.sum("change").over(so_far))
    start = F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return (
        under_way.groupBy("hour", "pickup_zone")
        # Time driven: each change lasts until the hour is over.
        .agg(F.max("rides").alias("peak_rides"), F.sum(F.col("change") * (HOUR_SECONDS - F.col("second"))).alias("ride_seconds"))
        .select(start.alias("hour_start"), "pickup_zone", "peak_rides", "ride_seconds")
    )


def shareable_rides(rides: DataFrame, max_wait: int = 300) -> DataFrame:
    """Solo rides of the ride lake per route, and the most pairs they could have formed.

    Two rides can share if they have the same pickup and drop-off zone and started at most
    ``max_wait`` seconds apart. In order of their start, rides form chains in which each
    follows the one before closely enough; a chain of n rides gives n // 2 pairs, and no
    other choice gives more.

    A busy route is put in order day by day. Where a day's first ride stands in its chain follows
    from one row per route and day: the last start before it, and the chains begun so far.
    """
    route, day = ["pickup_zone", "dropoff_zone"], "day"
    starts = (
        rides.where(ride_type() == SOLO)
        .groupBy(F.col("PULocationID").alias(route[0]), F.col("DOLocationID").alias(route[1]), micros("pickup_datetime").alias("at"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .withColumn(day, F.floor(F.col("at") / DAY_MICROS))
    )
    in_day, over_days = Window.partitionBy(*route, day).orderBy("at"), Window.partitionBy(*route).orderBy(day)
    last_before = starts.groupBy(*route, day).agg(F.max("at").alias("last")).select(*route, day, F.lag("last").over(over_days).alias("last_before"))
    previous = F.coalesce(F.lag("at").over(in_day), "last_before")
    begins = F.when(F.col("at") - previous <= max_wait * 1_000_000, 0).otherwise(1)
    marked = starts.join(last_before, [*route, day]).withColumn("begins", begins)
    begun = marked.groupBy(*route, day).agg(F.sum("begins").alias("begun"))
    earlier = F.coalesce(F.sum("begun").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chain = F.sum("begins").over(in_day) + F.col("earlier")
    return (
        marked.join(begun.select(*route, day, earlier.alias("earlier")), [*route, day])
        .withColumn("chain", chain)
        .groupBy(*route, "chain")
        .agg(F.sum("rides").alias("rides"))
        .groupBy(*route)
        .agg(F.sum("rides").alias("solo_rides"), F.sum(F.floor(F.col("rides") / 2)).alias("possible_pairs"))
    )
