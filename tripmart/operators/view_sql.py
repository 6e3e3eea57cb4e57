"""The trip reports and ride panels as Spark SQL text, for views kept in the catalog.

A stored view can only hold SQL. Each text names its table as ``{table}`` and returns
the same rows as the DataFrame function of the same name. Means divide exact decimal
sums and are rounded once.
"""

from __future__ import annotations

from tripmart.functions import columns as C


def _total(column: str) -> str:
    return f"CAST(SUM({column}) AS DOUBLE)"


def _mean(amount: str) -> str:
    return f"CAST(ROUND(SUM({amount}) / NULLIF(COUNT({amount}), 0), 2) AS DOUBLE)"


_SHARE = "CAST(ROUND(CAST(COUNT(*) * 100 AS DECIMAL(20,0)) / SUM(COUNT(*)) OVER (), 2) AS DOUBLE)"
_PAY = "CAST(driver_pay AS DECIMAL(10,2))"
_CUT = f"(CAST(base_passenger_fare AS DECIMAL(10,2)) - {_PAY})"
_DURATION_LABEL = "CASE {} ELSE '{}' END".format(
    " ".join(
        f"WHEN trip_duration_minutes BETWEEN {low} AND {high} THEN '{label}'"
        for (low, high), label in zip(C.GAPPED_BUCKET_RANGES, C.DURATION_BUCKETS)
    ),
    C.DURATION_BUCKETS[-1],
)
_DURATION_LABELS = ", ".join(f"'{label}'" for label in C.DURATION_BUCKETS)

REPORT_VIEWS = {
    "daily_revenue": f"""
        SELECT pickup_date, COUNT(*) AS total_trips, {_total('total_amount')} AS total_revenue,
            {_mean('total_amount')} AS avg_fare_per_trip, {_total('tip_amount')} AS total_tips,
            {_mean('trip_distance')} AS avg_trip_distance
        FROM {{table}} GROUP BY pickup_date ORDER BY pickup_date""",
    "peak_hour_analysis": f"""
        SELECT pickup_hour, COUNT(*) AS total_trips, {_mean('total_amount')} AS avg_fare,
            {_mean('trip_distance')} AS avg_distance, {_mean('trip_duration_minutes')} AS avg_duration_minutes,
            {_total('total_amount')} AS total_revenue
        FROM {{table}} GROUP BY pickup_hour ORDER BY pickup_hour""",
    "payment_distribution": f"""
        SELECT payment_type_desc, COUNT(*) AS total_trips, {_total('total_amount')} AS total_revenue,
            {_mean('total_amount')} AS avg_fare, {_SHARE} AS percentage_share
        FROM {{table}} GROUP BY payment_type_desc ORDER BY total_trips DESC, payment_type_desc""",
    "top_routes": f"""
        SELECT pu_location_id AS pickup_zone, do_location_id AS dropoff_zone, COUNT(*) AS total_trips,
            {_mean('total_amount')} AS avg_fare, {_total('total_amount')} AS total_revenue,
            {_mean('trip_distance')} AS avg_distance_miles
        FROM {{table}} WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        GROUP BY pu_location_id, do_location_id HAVING COUNT(*) > 100
        ORDER BY total_revenue DESC NULLS LAST, pickup_zone, dropoff_zone LIMIT 50""",
    "trip_duration_analysis": f"""
        SELECT * FROM (
            SELECT {_DURATION_LABEL} AS duration_bucket, COUNT(*) AS total_trips, {_mean('total_amount')} AS avg_fare,
                {_mean('trip_distance')} AS avg_distance, {_total('total_amount')} AS total_revenue
            FROM {{table}} GROUP BY 1)
        ORDER BY array_position(array({_DURATION_LABELS}), duration_bucket)""",
    "weekly_revenue": f"""
        SELECT TRUNC(pickup_date, 'week') AS week_start, COUNT(*) AS total_trips,
            {_total('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare,
            {_total('tip_amount')} AS total_tips
        FROM {{table}} GROUP BY 1 ORDER BY week_start""",
}

PANEL_VIEWS = {
    "rides_by_hour": """
        SELECT HOUR(pickup_datetime) AS pickup_hour, COUNT(*) AS total_trips
        FROM {table} GROUP BY 1 ORDER BY pickup_hour""",
    "rides_by_day": """
        SELECT CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS total_trips
        FROM {table} GROUP BY 1 ORDER BY pickup_date""",
    "ride_duration_breakdown": f"""
        SELECT * FROM (
            SELECT CASE WHEN trip_time < 600 THEN 'Under 10min' WHEN trip_time < 1200 THEN '10-20min'
                    WHEN trip_time <= 1800 THEN '20-30min' WHEN trip_time > 1800 THEN 'Over 30min' END AS duration_bucket,
                COUNT(*) AS total_trips, {_SHARE} AS percentage_share
            FROM {{table}} GROUP BY 1)
        ORDER BY array_position(array('Under 10min', '10-20min', '20-30min', 'Over 30min'), duration_bucket) NULLS LAST""",
    "shared_vs_solo": f"""
        SELECT CASE WHEN shared_match_flag = 'Y' THEN 'Shared' ELSE 'Solo' END AS ride_type,
            COUNT(*) AS total_trips, {_SHARE} AS percentage_share
        FROM {{table}} GROUP BY 1 ORDER BY total_trips DESC, ride_type""",
    "driver_pay_vs_platform_cut": f"""
        SELECT CAST(pickup_datetime AS DATE) AS pickup_date, {_mean(_PAY)} AS avg_driver_pay,
            {_mean(_CUT)} AS avg_platform_cut
        FROM {{table}} GROUP BY 1 ORDER BY pickup_date""",
}
