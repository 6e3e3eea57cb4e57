"""Revenue statements per pickup zone: subtotals for drill-down, and days that stand out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.summary import partial_totals, summarize

PERIODS = {"day": "pickup_date", "month": "month_start", "year": "year_start"}


def revenue_subtotals(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean charge per day, month, year and overall, for each pickup zone and for all together.

    ``period_level`` and ``zone_level`` tell a subtotal from trips without a zone, which
    form a zone of their own. Trips are read once and summed per day and zone; the
    other levels are added up from these sums.
    """
    daily = trips.groupBy("pickup_date", "pu_location_id").agg(*partial_totals(trips, ["total_amount"]))
    daily = daily.withColumns({f"{unit}_start": F.trunc("pickup_date", unit).cast("date") for unit in ("month", "year")})
    periods = [[column] for column in PERIODS.values()] + [[]]
    levels = [period + zone for period in periods for zone in (["pu_location_id"], [])]
    period_level = F.coalesce(*[F.when(F.grouping(column) == 0, F.lit(name)) for name, column in PERIODS.items()], F.lit("all"))
    zone_level = F.when(F.grouping("pu_location_id") == 0, "zone").otherwise("all")
    summed = daily.groupingSets(levels, *PERIODS.values(), "pu_location_id").agg(
        period_level.alias("period_level"), zone_level.alias("zone_level"), *partial_totals(daily, ["total_amount"])
    )
    keys = ["period_level", "period_start", "zone_level", "pickup_zone"]
    rows = summed.withColumn("period_start", F.coalesce(*PERIODS.values())).withColumnRenamed("pu_location_id", "pickup_zone")
    measures = [("total_trips", "count", None), ("total_revenue", "sum", "total_amount"), ("avg_fare", "mean", "total_amount")]
    return summarize(rows, keys, measures)


def revenue_outliers(trips: DataFrame, first: dt.date, last: dt.date, days: int = 28, factor: int = 5) -> DataFrame:
    """Zones and dates whose revenue departs sharply from the ``days`` dates before, from ``first`` to ``last``.

    Usual revenue is the lower median of those dates, dates without trips counting as 0, and usual
    deviation the lower median distance from it. A date is reported if it is further away than
    ``factor`` times that. Zones without usual revenue are left out.

    Trips are summed per zone and date first, so each zone has one row per date of the calendar to put in order.
    """
    known = trips.where(F.col("pu_location_id").isNotNull() & F.col("pickup_date").between(first, last))
    sums = known.groupBy("pu_location_id", "pickup_date").agg(F.coalesce(F.sum(C.cents("total_amount")), F.lit(0)).alias("cents"))
    calendar = sums.select("pu_location_id").distinct().select("pu_location_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    before = Window.partitionBy("pu_location_id").orderBy("pickup_date").rowsBetween(-days, -1)
    middle = (days - 1) // 2
    return (
        calendar.join(sums, ["pu_location_id", "pickup_date"], "left")
        .withColumn("cents", F.coalesce("cents", F.lit(0)))
        .withColumn("earlier", F.collect_list("cents").over(before))
        .where(F.size("earlier") == days)
        .withColumn("usual", F.get(F.array_sort("earlier"), F.lit(middle)))
        .withColumn("deviation", F.get(F.array_sort(F.transform("earlier", lambda x: F.abs(x - F.col("usual")))), F.lit(middle)))
        .where((F.col("usual") != 0) & (F.abs(F.col("cents") - F.col("usual")) > F.col("deviation") * factor))
        .select(
            F.col("pu_location_id").alias("pickup_zone"),
            "pickup_date",
            C.dollars(F.col("cents")).alias("revenue"),
            C.dollars(F.col("usual")).alias("usual_revenue"),
            C.dollars(F.col("deviation")).alias("usual_deviation"),
        )
    )
