"""Derived trip columns and the conform step to the typed trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators.cleaning import DROPOFF, PICKUP, require_duration_range
from tripmart.sources.schemas import ENRICHED_TRIP_COLUMNS, MONEY, TRIPS_TABLE_COLUMNS


def add_trip_features(df: DataFrame) -> DataFrame:
    """Add the eight derived columns in one projection."""
    return df.withColumns(
        {
            "trip_duration_minutes": C.trip_duration(PICKUP, DROPOFF),
            "pickup_hour": C.pickup_hour(PICKUP),
            "pickup_day": C.pickup_day(PICKUP),
            "pickup_date": C.pickup_date(PICKUP),
            "pickup_month": C.pickup_month(PICKUP),
            "pickup_year": C.pickup_year(PICKUP),
            "revenue_per_mile": C.revenue_per_mile("total_amount", "trip_distance"),
            "payment_type_desc": C.payment_label("payment_type"),
        }
    )


def enrich_trips(cleaned: DataFrame, charges: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned trips plus the derived columns, keeping trips of 0 to 300 minutes; ``charges`` are kept beside the declared columns."""
    return add_trip_features(cleaned).transform(require_duration_range).select(*ENRICHED_TRIP_COLUMNS, *charges)


def conform_trips(enriched: DataFrame, *, lenient: bool = False, charges: tuple[str, ...] = ()) -> DataFrame:
    """Rename, cast and order enriched trips to the 27-column typed trip table.

    Amounts become decimal(10,2), rounded half away from zero; a value too large
    for that type is an error unless ``lenient`` is set, which turns it into NULL.
    ``charges`` follow as further amounts.
    """
    out = []
    for name, sql_type, source in (*TRIPS_TABLE_COLUMNS, *((charge, MONEY, charge) for charge in charges)):
        col = F.col(source)
        if sql_type.startswith("decimal"):
            amount = col.try_cast(sql_type)
            too_large = F.raise_error(F.concat(F.lit(f"{name} cannot be represented as {sql_type}: "), col.cast("string")))
            # Raised here, because a plain cast gives NULL where the session has ANSI mode off.
            col = amount if lenient else F.when(amount.isNull() & col.isNotNull(), too_large).otherwise(amount)
        elif sql_type == "int":
            col = col.cast("int")
        out.append(col.alias(name))
    return enriched.select(*out)
