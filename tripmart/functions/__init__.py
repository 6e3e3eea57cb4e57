"""Column builders used by the trip operators."""

from tripmart.functions.columns import (
    DURATION_BUCKETS,
    PAYMENT_LABELS,
    bucket_order,
    cents,
    dollars,
    duration_bucket,
    mean_dollars,
    payment_label,
    percent_share,
    pickup_date,
    pickup_day,
    pickup_hour,
    pickup_month,
    pickup_year,
    revenue_per_mile,
    to_money,
    trip_duration,
    week_start,
)

__all__ = [
    "DURATION_BUCKETS",
    "PAYMENT_LABELS",
    "bucket_order",
    "cents",
    "dollars",
    "duration_bucket",
    "mean_dollars",
    "payment_label",
    "percent_share",
    "pickup_date",
    "pickup_day",
    "pickup_hour",
    "pickup_month",
    "pickup_year",
    "revenue_per_mile",
    "to_money",
    "trip_duration",
    "week_start",
]
