"""Row rules of the trip load and whole-row de-duplication.

A row whose tested value is NULL fails the rule, as a SQL predicate does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.schemas import RAW_TRIP_COLUMNS

MAX_PASSENGERS = 6
MAX_TRIP_MINUTES = 300

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def require_timestamps(df: DataFrame) -> DataFrame:
    """Keep rows with both pickup and drop-off times present."""
    return df.filter(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())


def require_positive_distance(df: DataFrame) -> DataFrame:
    """Keep rows with trip_distance above 0."""
    return df.filter(F.col("trip_distance") > 0)


def require_positive_fare(df: DataFrame) -> DataFrame:
    """Keep rows with fare_amount above 0; total_amount is not tested."""
    return df.filter(F.col("fare_amount") > 0)


def require_passenger_range(df: DataFrame, max_passengers: int = MAX_PASSENGERS) -> DataFrame:
    """Keep rows with 0 < passenger_count <= max_passengers."""
    n = F.col("passenger_count")
    return df.filter((n > 0) & (n <= max_passengers))


def drop_duplicate_trips(df: DataFrame, columns: tuple[str, ...] = RAW_TRIP_COLUMNS) -> DataFrame:
    """Keep one row of each group equal on ``columns`` (NULL equal to NULL).

    Spark plans this as a partial aggregate before the shuffle, so copies of a
    row are collapsed map-side and a heavily repeated row never reaches one
    task in full.
    """
    return df.dropDuplicates(list(columns))


def duration_in_range(minutes: Column, max_minutes: float = MAX_TRIP_MINUTES) -> Column:
    """Whether a duration lies strictly between 0 and ``max_minutes`` minutes."""
    return (minutes > 0) & (minutes < max_minutes)


def require_duration_range(df: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Keep trips lasting strictly between 0 and ``max_minutes`` minutes (unrounded)."""
    return df.filter(duration_in_range(F.col("trip_duration_minutes"), max_minutes))


def require_zones(df: DataFrame, pickup: str = "pu_location_id", dropoff: str = "do_location_id") -> DataFrame:
    """Keep rows with both zone codes present."""
    return df.filter(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull())


def clean_trips(raw: DataFrame, charges: tuple[str, ...] = ()) -> DataFrame:
    """The load's row rules, then one copy of each distinct surviving row.

    ``charges`` names delivered columns beyond the declared ones, which then count when rows are compared.
    """
    return (
        raw.transform(require_timestamps)
        .transform(require_positive_distance)
        .transform(require_positive_fare)
        .transform(require_passenger_range)
        .transform(drop_duplicate_trips, (*RAW_TRIP_COLUMNS, *charges))
    )


# Rejection reasons in the order the rules apply.
RULE_REASONS = ("missing_pickup", "missing_dropoff", "bad_distance", "bad_fare", "bad_passengers")
REJECTION_REASONS = RULE_REASONS + ("duplicate", "bad_duration", "kept")


def rule_reason(max_passengers: int = MAX_PASSENGERS) -> Column:
    """First row rule a raw row fails, or NULL when it passes all of them."""
    n = F.col("passenger_count")
    failed = [
        F.col(PICKUP).isNull(),
        F.col(DROPOFF).isNull(),
        F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0),
        F.col("fare_amount").isNull() | (F.col("fare_amount") <= 0),
        n.isNull() | (n <= 0) | (n > max_passengers),
    ]
    reason = F.when(failed[0], RULE_REASONS[0])
    for cond, text in zip(failed[1:], RULE_REASONS[1:]):
        reason = reason.when(cond, text)
    return reason
