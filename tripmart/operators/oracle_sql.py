"""DuckDB statements of what the trip and ride queries return, used to test them.

Each constant is a complete DuckDB query over the raw tables registered as views
under their own names (``taxi_trips``, ``taxi_trips_next``, ``hail_rides``). They
restate the rules independently of the Spark code: means are computed in exact
integer cents and rounded half away from zero; revenue per mile is rounded on the
shortest decimal form of the double.
"""

from __future__ import annotations

_RAW_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)
_NEXT_COLUMNS = _RAW_COLUMNS.replace("passenger_count,", "CAST(passenger_count AS BIGINT) AS passenger_count,").replace(
    "RatecodeID,", "CAST(RatecodeID AS BIGINT) AS RatecodeID,"
)
_DURATION = "(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0"
_RULES = (
    "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance > 0 "
    "AND fare_amount > 0 AND passenger_count > 0 AND passenger_count <= 6"
)
_MONEY = "DECIMAL(10,2)"


def _cents(col: str) -> str:
    return f"SUM(CAST({col} * 100 AS BIGINT))"


def _sum(col: str) -> str:
    return f"{_cents(col)} / 100.0"


def _mean(col: str) -> str:
    s, n = _cents(col), f"NULLIF(COUNT({col}), 0)"
    return f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0)"


def _share(part: str, whole: str) -> str:
    return f"(((2 * {part} * 10000 + {whole}) // (2 * {whole})) / 100.0)"


RAW_ZONE_CTE = f"""raw AS (
    SELECT {_RAW_COLUMNS} FROM taxi_trips
    UNION ALL
    SELECT {_NEXT_COLUMNS} FROM taxi_trips_next
)"""

ENRICHED_CTE = f"""{RAW_ZONE_CTE},
cleaned AS (SELECT DISTINCT * FROM raw WHERE {_RULES}),
featured AS (
    SELECT *,
        {_DURATION} AS trip_duration_minutes,
        CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) AS pickup_day,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        CAST(month(tpep_pickup_datetime) AS INT) AS pickup_month,
        CAST(year(tpep_pickup_datetime) AS INT) AS pickup_year,
        CASE WHEN trip_distance > 0
             THEN CAST(round(CAST(CAST(total_amount / trip_distance AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
             ELSE 0.0 END AS revenue_per_mile,
        CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
             WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type_desc
    FROM cleaned
),
enriched AS (SELECT * FROM featured WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 300)"""

TRIPS_CTE = f"""{ENRICHED_CTE},
trips AS (
    SELECT CAST(VendorID AS INT) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date,
        pickup_hour, pickup_day, pickup_month, pickup_year, CAST(passenger_count AS INT) AS passenger_count,
        CAST(trip_distance AS {_MONEY}) AS trip_distance, PULocationID AS pu_location_id,
        DOLocationID AS do_location_id, CAST(RatecodeID AS INT) AS rate_code_id, store_and_fwd_flag,
        CAST(fare_amount AS {_MONEY}) AS fare_amount, CAST(extra AS {_MONEY}) AS extra,
        CAST(mta_tax AS {_MONEY}) AS mta_tax, CAST(tip_amount AS {_MONEY}) AS tip_amount,
        CAST(tolls_amount AS {_MONEY}) AS tolls_amount,
        CAST(improvement_surcharge AS {_MONEY}) AS improvement_surcharge,
        CAST(total_amount AS {_MONEY}) AS total_amount,
        CAST(congestion_surcharge AS {_MONEY}) AS congestion_surcharge,
        CAST(airport_fee AS {_MONEY}) AS airport_fee, CAST(payment_type AS INT) AS payment_type,
        payment_type_desc, CAST(trip_duration_minutes AS {_MONEY}) AS trip_duration_minutes,
        CAST(revenue_per_mile AS {_MONEY}) AS revenue_per_mile
    FROM enriched
)"""

_ENRICHED_COLUMNS = (
    f"{_RAW_COLUMNS}, trip_duration_minutes, pickup_hour, pickup_day, pickup_date, pickup_month, pickup_year, "
    "revenue_per_mile, payment_type_desc"
)

CLEAN_TRIPS_SQL = f"WITH {RAW_ZONE_CTE}\nSELECT DISTINCT * FROM raw WHERE {_RULES}"
ENRICH_TRIPS_SQL = f"WITH {ENRICHED_CTE}\nSELECT {_ENRICHED_COLUMNS} FROM enriched"
CONFORM_TRIPS_SQL = f"WITH {TRIPS_CTE}\nSELECT * FROM trips"

DUPLICATE_TRIP_GROUPS_SQL = f"""WITH {RAW_ZONE_CTE}
SELECT {_RAW_COLUMNS}, COUNT(*) AS copies FROM raw GROUP BY ALL HAVING COUNT(*) >= 2"""

CLEANING_REJECTIONS_SQL = f"""WITH {RAW_ZONE_CTE},
reasons AS (
    SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
                WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
                WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
                WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
                WHEN passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 6 THEN 'bad_passengers'
           END AS rule, {_DURATION} AS m, n
    FROM (SELECT {_RAW_COLUMNS}, COUNT(*) AS n FROM raw GROUP BY ALL)
),
parts AS (
    SELECT rule AS reason, n AS records FROM reasons WHERE rule IS NOT NULL
    UNION ALL SELECT 'duplicate', n - 1 FROM reasons WHERE rule IS NULL
    UNION ALL SELECT CASE WHEN m > 0 AND m < 300 THEN 'kept' ELSE 'bad_duration' END, 1 FROM reasons WHERE rule IS NULL
)
SELECT reason, CAST(SUM(records) AS BIGINT) AS records FROM parts GROUP BY reason HAVING SUM(records) > 0
ORDER BY list_position(['missing_pickup', 'missing_dropoff', 'bad_distance', 'bad_fare', 'bad_passengers',
                        'duplicate', 'bad_duration', 'kept'], reason)"""

DAILY_REVENUE_SQL = f"""WITH {TRIPS_CTE}
SELECT pickup_date, COUNT(*) AS total_trips, {_sum('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare_per_trip, {_sum('tip_amount')} AS total_tips,
    {_mean('trip_distance')} AS avg_trip_distance
FROM trips GROUP BY pickup_date ORDER BY pickup_date"""

PEAK_HOUR_ANALYSIS_SQL = f"""WITH {TRIPS_CTE}
SELECT pickup_hour, COUNT(*) AS total_trips, {_mean('total_amount')} AS avg_fare,
    {_mean('trip_distance')} AS avg_distance, {_mean('trip_duration_minutes')} AS avg_duration_minutes,
    {_sum('total_amount')} AS total_revenue
FROM trips GROUP BY pickup_hour ORDER BY pickup_hour"""

PAYMENT_DISTRIBUTION_SQL = f"""WITH {TRIPS_CTE},
g AS (SELECT payment_type_desc, COUNT(*) AS total_trips, {_sum('total_amount')} AS total_revenue,
          {_mean('total_amount')} AS avg_fare FROM trips GROUP BY payment_type_desc)
SELECT payment_type_desc, total_trips, total_revenue, avg_fare,
    {_share('total_trips', '(SELECT COUNT(*) FROM trips)')} AS percentage_share
FROM g ORDER BY total_trips DESC, payment_type_desc"""

TOP_ROUTES_SQL = f"""WITH {TRIPS_CTE}
SELECT pu_location_id AS pickup_zone, do_location_id AS dropoff_zone, COUNT(*) AS total_trips,
    {_mean('total_amount')} AS avg_fare, {_sum('total_amount')} AS total_revenue,
    {_mean('trip_distance')} AS avg_distance_miles
FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id HAVING COUNT(*) > 100
ORDER BY total_revenue DESC NULLS LAST, pickup_zone, dropoff_zone LIMIT 50"""

_BUCKET_ORDER = "list_position(['0-5 min', '6-15 min', '16-30 min', '31-60 min', '60+ min'], duration_bucket)"
_GAPPED = """CASE WHEN trip_duration_minutes BETWEEN 0 AND 5 THEN '0-5 min'
         WHEN trip_duration_minutes BETWEEN 6 AND 15 THEN '6-15 min'
         WHEN trip_duration_minutes BETWEEN 16 AND 30 THEN '16-30 min'
         WHEN trip_duration_minutes BETWEEN 31 AND 60 THEN '31-60 min' ELSE '60+ min' END"""
_CONTIGUOUS = """CASE WHEN trip_duration_minutes <= 5 THEN '0-5 min'
         WHEN trip_duration_minutes <= 15 THEN '6-15 min'
         WHEN trip_duration_minutes <= 30 THEN '16-30 min'
         WHEN trip_duration_minutes <= 60 THEN '31-60 min' ELSE '60+ min' END"""


def _duration_sql(bucket: str) -> str:
    return f"""WITH {TRIPS_CTE}
SELECT {bucket} AS duration_bucket, COUNT(*) AS total_trips, {_mean('total_amount')} AS avg_fare,
    {_mean('trip_distance')} AS avg_distance, {_sum('total_amount')} AS total_revenue
FROM trips GROUP BY 1 ORDER BY {_BUCKET_ORDER}"""


TRIP_DURATION_ANALYSIS_SQL = _duration_sql(_GAPPED)
TRIP_DURATION_ANALYSIS_CONTIGUOUS_SQL = _duration_sql(_CONTIGUOUS)

WEEKLY_REVENUE_SQL = f"""WITH {TRIPS_CTE}
SELECT CAST(date_trunc('week', pickup_date) AS DATE) AS week_start, COUNT(*) AS total_trips,
    {_sum('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare, {_sum('tip_amount')} AS total_tips
FROM trips GROUP BY 1 ORDER BY 1"""

VERIFY_LOAD_SQL = f"""WITH {TRIPS_CTE}
SELECT COUNT(*) AS total_records, MIN(pickup_date) AS earliest_trip, MAX(pickup_date) AS latest_trip,
    COUNT(DISTINCT pickup_date) AS unique_days, {_sum('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare, {_sum('trip_distance')} AS total_miles
FROM trips"""

REPORT_RECONCILIATION_SQL = f"""WITH {TRIPS_CTE},
n AS (SELECT COUNT(*) AS total_records FROM trips)
SELECT report_name, CAST(total_records AS BIGINT) AS summed_trips, CAST(total_records AS BIGINT) AS total_records,
    true AS matches
FROM (VALUES ('daily_revenue'), ('peak_hour_analysis'), ('payment_distribution'), ('trip_duration_analysis'),
             ('weekly_revenue')) AS r(report_name), n"""

TAXI_ETL_RUN_SQL = f"""WITH {ENRICHED_CTE}
SELECT (SELECT COUNT(*) FROM raw) AS raw_records, (SELECT COUNT(*) FROM enriched) AS enriched_records"""

LAKE_PARTITION_COUNTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT pickup_year, pickup_month, COUNT(*) AS trips, MIN(pickup_date) AS earliest_pickup_date,
    MAX(pickup_date) AS latest_pickup_date
FROM enriched GROUP BY ALL ORDER BY 1, 2"""

DAILY_REVENUE_FOR_DATE_SQL = f"""WITH {TRIPS_CTE}
SELECT pickup_date, COUNT(*) AS total_trips, {_sum('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare_per_trip, {_sum('tip_amount')} AS total_tips,
    {_mean('trip_distance')} AS avg_trip_distance
FROM trips WHERE pickup_date = DATE '2025-07-15' GROUP BY pickup_date"""

REGISTER_LAKE_TABLE_SQL = ENRICH_TRIPS_SQL
CLUSTER_TRIPS_SQL = CONFORM_TRIPS_SQL
COMPACT_TRIPS_SQL = CONFORM_TRIPS_SQL

TAXI_ETL_REPLACE_MONTH_SQL = f"""WITH cleaned AS (
    SELECT DISTINCT {_NEXT_COLUMNS} FROM taxi_trips_next
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance > 0
      AND fare_amount > 0 AND passenger_count > 0 AND passenger_count <= 6
),
enriched AS (SELECT * FROM cleaned WHERE {_DURATION} > 0 AND {_DURATION} < 300)
SELECT CAST(year(tpep_pickup_datetime) AS INT) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INT) AS pickup_month,
    COUNT(*) AS lake_trips, COUNT(*) AS table_trips
FROM enriched GROUP BY 1, 2 ORDER BY 1, 2"""

_TEXT_COLUMNS = {"store_and_fwd_flag": 3, "payment_type_desc": 20}
_TABLE_TYPES = (
    ("vendor_id", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("pickup_date", "date"), ("pickup_hour", "int"), ("pickup_day", "int"), ("pickup_month", "int"),
    ("pickup_year", "int"), ("passenger_count", "int"), ("trip_distance", "decimal(10,2)"),
    ("pu_location_id", "int"), ("do_location_id", "int"), ("rate_code_id", "int"),
    ("store_and_fwd_flag", "varchar(3)"), ("fare_amount", "decimal(10,2)"), ("extra", "decimal(10,2)"),
    ("mta_tax", "decimal(10,2)"), ("tip_amount", "decimal(10,2)"), ("tolls_amount", "decimal(10,2)"),
    ("improvement_surcharge", "decimal(10,2)"), ("total_amount", "decimal(10,2)"),
    ("congestion_surcharge", "decimal(10,2)"), ("airport_fee", "decimal(10,2)"), ("payment_type", "int"),
    ("payment_type_desc", "varchar(20)"), ("trip_duration_minutes", "decimal(10,2)"),
    ("revenue_per_mile", "decimal(10,2)"),
)
SCHEMA_AUDIT_SQL = f"WITH {TRIPS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS ordinal_position, '{name}' AS column_name, '{typ}' AS data_type, "
    f"CAST({_TEXT_COLUMNS.get(name, 'NULL')} AS INT) AS character_maximum_length, "
    f"CAST(COUNT(*) - COUNT({name}) AS BIGINT) AS null_count, "
    f"CAST({'MAX(length(' + name + '))' if name in _TEXT_COLUMNS else 'NULL'} AS INT) AS observed_max_length FROM trips"
    for i, (name, typ) in enumerate(_TABLE_TYPES, start=1)
)

PUBLISH_REPORT_VIEWS_SQL = f"""WITH {TRIPS_CTE}
SELECT 'vw_daily_revenue' AS view_name, COUNT(DISTINCT pickup_date) AS row_count FROM trips
UNION ALL SELECT 'vw_peak_hour_analysis', COUNT(DISTINCT pickup_hour) FROM trips
UNION ALL SELECT 'vw_payment_distribution', COUNT(DISTINCT payment_type_desc) FROM trips
UNION ALL SELECT 'vw_top_routes', LEAST(50, (SELECT COUNT(*) FROM (SELECT 1 FROM trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY pu_location_id, do_location_id HAVING COUNT(*) > 100)))
UNION ALL SELECT 'vw_trip_duration_analysis', COUNT(DISTINCT {_GAPPED}) FROM trips
UNION ALL SELECT 'vw_weekly_revenue', COUNT(DISTINCT date_trunc('week', pickup_date)) FROM trips"""

# Ride-hail panels.

_RIDE_BUCKET = """CASE WHEN trip_time < 600 THEN 'Under 10min' WHEN trip_time < 1200 THEN '10-20min'
         WHEN trip_time <= 1800 THEN '20-30min' WHEN trip_time > 1800 THEN 'Over 30min' END"""
_CUT = "(CAST(base_passenger_fare AS DECIMAL(10,2)) - CAST(driver_pay AS DECIMAL(10,2)))"
_PAY = "CAST(driver_pay AS DECIMAL(10,2))"

RIDES_BY_HOUR_SQL = """SELECT CAST(hour(pickup_datetime) AS INT) AS pickup_hour, COUNT(*) AS total_trips
FROM hail_rides GROUP BY 1 ORDER BY 1"""

RIDES_BY_DAY_SQL = """SELECT CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS total_trips
FROM hail_rides GROUP BY 1 ORDER BY 1"""

RIDE_DURATION_BREAKDOWN_SQL = f"""SELECT {_RIDE_BUCKET} AS duration_bucket, COUNT(*) AS total_trips,
    {_share('COUNT(*)', '(SELECT COUNT(*) FROM hail_rides)')} AS percentage_share
FROM hail_rides GROUP BY 1
ORDER BY coalesce(list_position(['Under 10min', '10-20min', '20-30min', 'Over 30min'], duration_bucket), 5)"""

SHARED_VS_SOLO_SQL = f"""SELECT CASE WHEN shared_match_flag = 'Y' THEN 'Shared' ELSE 'Solo' END AS ride_type,
    COUNT(*) AS total_trips, {_share('COUNT(*)', '(SELECT COUNT(*) FROM hail_rides)')} AS percentage_share
FROM hail_rides GROUP BY 1 ORDER BY total_trips DESC, ride_type"""

DRIVER_PAY_VS_PLATFORM_CUT_SQL = f"""SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
    {_mean(_PAY)} AS avg_driver_pay, {_mean(_CUT)} AS avg_platform_cut
FROM hail_rides GROUP BY 1 ORDER BY 1"""

RIDE_HEADLINES_SQL = f"""WITH hourly AS (
    SELECT hour(pickup_datetime) AS h, COUNT(*) AS n FROM hail_rides GROUP BY 1
)
SELECT (SELECT COUNT(*) FROM hail_rides) AS total_trips,
    (SELECT CAST(h AS INT) FROM hourly ORDER BY n DESC, h LIMIT 1) AS peak_hour,
    (SELECT n FROM hourly ORDER BY n DESC, h LIMIT 1) AS peak_hour_trips,
    (SELECT {_share("COUNT(*) FILTER (WHERE shared_match_flag IS DISTINCT FROM 'Y')", 'NULLIF(COUNT(*), 0)')}
     FROM hail_rides) AS solo_share,
    (SELECT {_mean(_CUT)} FROM hail_rides) AS avg_platform_cut"""

PUBLISH_RIDE_PANELS_SQL = f"""SELECT 'vw_rides_by_hour' AS view_name, COUNT(DISTINCT hour(pickup_datetime)) AS row_count FROM hail_rides
UNION ALL SELECT 'vw_rides_by_day', COUNT(DISTINCT CAST(pickup_datetime AS DATE)) FROM hail_rides
UNION ALL SELECT 'vw_ride_duration_breakdown', (SELECT COUNT(*) FROM (SELECT DISTINCT {_RIDE_BUCKET} FROM hail_rides))
UNION ALL SELECT 'vw_shared_vs_solo', COUNT(DISTINCT CASE WHEN shared_match_flag = 'Y' THEN 'Shared' ELSE 'Solo' END) FROM hail_rides
UNION ALL SELECT 'vw_driver_pay_vs_platform_cut', COUNT(DISTINCT CAST(pickup_datetime AS DATE)) FROM hail_rides"""

ZONE_DEMAND_SQL = f"""WITH {TRIPS_CTE}
SELECT pu_location_id AS pickup_zone, pickup_hour, COUNT(*) AS total_trips, {_sum('total_amount')} AS total_revenue,
    {_mean('total_amount')} AS avg_fare
FROM trips GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""

RIDES_BY_PLATFORM_SQL = f"""SELECT hvfhs_license_num, COUNT(*) AS total_trips,
    CAST(COUNT(*) FILTER (WHERE shared_match_flag = 'Y') AS BIGINT) AS shared_trips,
    {_share("COUNT(*) FILTER (WHERE shared_match_flag = 'Y')", 'COUNT(*)')} AS shared_share,
    {_mean(_PAY)} AS avg_driver_pay, {_mean(_CUT)} AS avg_platform_cut
FROM hail_rides GROUP BY 1 ORDER BY total_trips DESC, hvfhs_license_num"""

RIDES_BY_BASE_SQL = f"""SELECT upper(trim(dispatching_base_num)) AS dispatching_base, COUNT(*) AS total_trips,
    {_share('COUNT(*)', '(SELECT COUNT(*) FROM hail_rides)')} AS percentage_share
FROM hail_rides GROUP BY 1 ORDER BY total_trips DESC, dispatching_base"""

_REJECTION_ORDER = (
    "list_position(['missing_pickup', 'missing_dropoff', 'bad_distance', 'bad_fare', 'bad_passengers', "
    "'duplicate', 'bad_duration', 'kept'], reason)"
)
REJECTIONS_BY_DROP_SQL = f"""WITH raw_src AS (
    SELECT 'taxi_trips' AS source_table, {_RAW_COLUMNS} FROM taxi_trips
    UNION ALL
    SELECT 'taxi_trips_next' AS source_table, {_NEXT_COLUMNS} FROM taxi_trips_next
),
tagged AS (
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
                   WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
                   WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
                   WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
                   WHEN passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 6 THEN 'bad_passengers'
              END AS rule
    FROM raw_src
),
per AS (SELECT {_RAW_COLUMNS}, source_table, COUNT(*) AS n FROM tagged WHERE rule IS NULL GROUP BY ALL),
ranked AS (
    SELECT *, {_DURATION} AS m,
        source_table = MIN(source_table) OVER (PARTITION BY {_RAW_COLUMNS}) AS keeper
    FROM per
),
parts AS (
    SELECT source_table, rule AS reason, 1 AS records FROM tagged WHERE rule IS NOT NULL
    UNION ALL SELECT source_table, 'duplicate', n - CAST(keeper AS INT) FROM ranked
    UNION ALL SELECT source_table, CASE WHEN m > 0 AND m < 300 THEN 'kept' ELSE 'bad_duration' END, 1
              FROM ranked WHERE keeper
)
SELECT source_table, reason, CAST(SUM(records) AS BIGINT) AS records FROM parts
GROUP BY 1, 2 HAVING SUM(records) > 0 ORDER BY source_table, {_REJECTION_ORDER}"""

QUARANTINE_INVALID_TRIPS_SQL = f"""WITH raw_src AS (
    SELECT 'taxi_trips' AS source_table, {_RAW_COLUMNS} FROM taxi_trips
    UNION ALL
    SELECT 'taxi_trips_next' AS source_table, {_NEXT_COLUMNS} FROM taxi_trips_next
),
tagged AS (
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
                   WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff'
                   WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
                   WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
                   WHEN passenger_count IS NULL OR passenger_count <= 0 OR passenger_count > 6 THEN 'bad_passengers'
              END AS rule
    FROM raw_src
),
per AS (SELECT {_RAW_COLUMNS}, source_table, COUNT(*) AS n FROM tagged WHERE rule IS NULL GROUP BY ALL),
ranked AS (
    SELECT *, {_DURATION} AS m,
        source_table = MIN(source_table) OVER (PARTITION BY {_RAW_COLUMNS}) AS keeper
    FROM per
)
SELECT {_RAW_COLUMNS}, source_table, rule AS reason FROM tagged WHERE rule IS NOT NULL
UNION ALL
SELECT {_RAW_COLUMNS}, source_table, 'duplicate' FROM ranked, range(n - CAST(keeper AS BIGINT)) AS copies(i)
UNION ALL
SELECT {_RAW_COLUMNS}, source_table, 'bad_duration' FROM ranked WHERE keeper AND NOT (m > 0 AND m < 300)"""

_RIDE_SECONDS = "(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)))"

RIDES_CTE = f"""rides AS (
    SELECT DISTINCT *, {_RIDE_SECONDS} / 60.0 AS trip_duration_minutes, CAST(hour(pickup_datetime) AS INT) AS pickup_hour,
        CAST(dayofweek(pickup_datetime) + 1 AS INT) AS pickup_day, CAST(pickup_datetime AS DATE) AS pickup_date,
        CAST(month(pickup_datetime) AS INT) AS pickup_month, CAST(year(pickup_datetime) AS INT) AS pickup_year
    FROM hail_rides
    WHERE trip_miles > 0 AND base_passenger_fare > 0 AND {_RIDE_SECONDS} > 0 AND {_RIDE_SECONDS} < 18000
)"""

RIDE_LAKE_SQL = f"WITH {RIDES_CTE}\nSELECT * FROM rides"

TAXI_RIDE_HAIL_SHARE_SQL = f"""WITH {TRIPS_CTE},
{RIDES_CTE},
taxi AS (SELECT pickup_date, pu_location_id AS pickup_zone, COUNT(*) AS n FROM trips GROUP BY ALL),
hail AS (SELECT pickup_date, PULocationID AS pickup_zone, COUNT(*) AS n FROM rides GROUP BY ALL)
SELECT pickup_date, pickup_zone, coalesce(taxi.n, 0) AS taxi_trips, coalesce(hail.n, 0) AS hail_trips,
    {_share('coalesce(hail.n, 0)', '(coalesce(taxi.n, 0) + coalesce(hail.n, 0))')} AS hail_share
FROM taxi FULL JOIN hail USING (pickup_date, pickup_zone) WHERE pickup_zone IS NOT NULL"""

ZONE_TRAVEL_TIMES_SQL = f"""WITH {ENRICHED_CTE},
{RIDES_CTE},
pooled AS (
    SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, pickup_hour,
        CAST(round(trip_duration_minutes * 60) AS BIGINT) AS seconds FROM enriched
    UNION ALL
    SELECT PULocationID, DOLocationID, pickup_hour, CAST(round(trip_duration_minutes * 60) AS BIGINT) FROM rides
)
SELECT pickup_zone, dropoff_zone, pickup_hour, COUNT(*) AS trips,
    list_sort(list(seconds))[(COUNT(*) + 1) // 2] AS median_seconds,
    list_sort(list(seconds))[(COUNT(*) * 9 + 9) // 10] AS slow_seconds
FROM pooled WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL"""

_NEXT_TRIPS_CTE = TRIPS_CTE.replace(RAW_ZONE_CTE, f"raw AS (SELECT {_NEXT_COLUMNS} FROM taxi_trips_next)")

# A zone is busiest at the start of some ride, or of the hour for rides that reach into it.
RIDES_IN_PROGRESS_SQL = f"""WITH {RIDES_CTE},
whole AS (SELECT PULocationID AS zone, date_trunc('second', pickup_datetime) AS a, date_trunc('second', dropoff_datetime) AS b FROM rides),
cut AS (
    SELECT zone, h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS h FROM whole)
),
at_starts AS (
    SELECT s.zone, s.h, s.a, COUNT(*) AS n FROM (SELECT DISTINCT zone, h, a FROM cut) s
    JOIN cut c ON c.zone = s.zone AND c.h = s.h AND c.a <= s.a AND s.a < c.b GROUP BY ALL
)
SELECT h AS hour_start, zone AS pickup_zone, peak_rides, ride_seconds
FROM (SELECT zone, h, MAX(n) AS peak_rides FROM at_starts GROUP BY ALL)
JOIN (SELECT zone, h, CAST(SUM(epoch(b) - epoch(a)) AS BIGINT) AS ride_seconds FROM cut GROUP BY ALL) USING (zone, h)"""

PRIOR_RIDE_FARE_SQL = f"""WITH {TRIPS_CTE},
{RIDES_CTE},
started AS (
    SELECT PULocationID AS zone, pickup_datetime AS since, base_passenger_fare AS fare, trip_miles AS miles FROM rides
    QUALIFY row_number() OVER (PARTITION BY zone, since ORDER BY fare, miles) = 1
)
SELECT vendor_id, tpep_pickup_datetime, pu_location_id AS pickup_zone, trip_distance, fare_amount,
    since AS ride_pickup_datetime, fare AS ride_fare, miles AS ride_miles
FROM trips ASOF LEFT JOIN started ON zone = pu_location_id AND since < tpep_pickup_datetime"""

NEAR_REPEAT_TRIPS_SQL = f"""WITH {TRIPS_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM trips)
SELECT a.vendor_id, a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.pu_location_id, a.do_location_id,
    a.trip_distance, a.fare_amount, a.total_amount, COUNT(*) AS near_repeats
FROM numbered a JOIN numbered b ON a.fare_amount = b.fare_amount AND a.n <> b.n
    AND a.pu_location_id IS NOT DISTINCT FROM b.pu_location_id AND a.do_location_id IS NOT DISTINCT FROM b.do_location_id
    AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
    AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
GROUP BY a.n, 1, 2, 3, 4, 5, 6, 7, 8"""

REVENUE_SUBTOTALS_SQL = f"""WITH {TRIPS_CTE},
leveled AS (
    SELECT total_amount, zone_level, period_level, CASE zone_level WHEN 'zone' THEN pu_location_id END AS pickup_zone,
        CASE period_level WHEN 'all' THEN NULL ELSE CAST(date_trunc(period_level, pickup_date) AS DATE) END AS period_start
    FROM trips, (VALUES ('day'), ('month'), ('year'), ('all')) p(period_level), (VALUES ('zone'), ('all')) z(zone_level)
)
SELECT period_level, period_start, zone_level, pickup_zone, COUNT(*) AS total_trips,
    {_sum('total_amount')} AS total_revenue, {_mean('total_amount')} AS avg_fare
FROM leveled GROUP BY ALL"""

REVENUE_OUTLIERS_SQL = f"""WITH {TRIPS_CTE},
known AS (SELECT * FROM trips WHERE pu_location_id IS NOT NULL AND pickup_date BETWEEN '2025-07-01' AND '2025-08-31'),
daily AS (SELECT pu_location_id AS zone, pickup_date AS day, coalesce({_cents('total_amount')}, 0) AS cents FROM known GROUP BY ALL),
filled AS (
    SELECT zone, day, coalesce(cents, 0) AS cents
    FROM (SELECT zone, CAST(unnest(generate_series(DATE '2025-07-01', DATE '2025-08-31', INTERVAL 1 DAY)) AS DATE) AS day FROM (SELECT DISTINCT zone FROM daily))
    LEFT JOIN daily USING (zone, day)
),
usual AS (
    SELECT a.zone, a.day, any_value(a.cents) AS cents, quantile_disc(b.cents, 0.5) AS mid, list(b.cents) AS earlier
    FROM filled a JOIN filled b ON a.zone = b.zone AND b.day BETWEEN a.day - INTERVAL 28 DAY AND a.day - INTERVAL 1 DAY
    WHERE a.day >= '2025-07-29' GROUP BY ALL
),
spread AS (SELECT zone, day, cents, mid, quantile_disc(abs(x - mid), 0.5) AS deviation FROM (SELECT *, unnest(earlier) AS x FROM usual) GROUP BY ALL)
SELECT zone AS pickup_zone, day AS pickup_date, cents / 100.0 AS revenue, mid / 100.0 AS usual_revenue, deviation / 100.0 AS usual_deviation
FROM spread WHERE mid <> 0 AND abs(cents - mid) > 5 * deviation"""

SHAREABLE_RIDES_SQL = f"""WITH {RIDES_CTE},
solo AS (
    SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, epoch_us(pickup_datetime) AS at_us
    FROM rides WHERE shared_match_flag IS DISTINCT FROM 'Y'
),
marked AS (
    SELECT *, CASE WHEN at_us - lag(at_us) OVER w <= 300000000 THEN 0 ELSE 1 END AS begins
    FROM solo WINDOW w AS (PARTITION BY pickup_zone, dropoff_zone ORDER BY at_us)
),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY at_us) AS chain FROM marked),
chains AS (SELECT pickup_zone, dropoff_zone, chain, COUNT(*) AS n FROM numbered GROUP BY ALL)
SELECT pickup_zone, dropoff_zone, CAST(SUM(n) AS BIGINT) AS solo_rides, CAST(SUM(n // 2) AS BIGINT) AS possible_pairs
FROM chains GROUP BY ALL"""

_WITH_CHARGE = ENRICHED_CTE.replace(f"{_RAW_COLUMNS} FROM taxi_trips\n", f"{_RAW_COLUMNS}, NULL AS cbd_congestion_fee FROM taxi_trips\n")
_WITH_CHARGE = _WITH_CHARGE.replace(f"{_NEXT_COLUMNS} FROM", f"{_NEXT_COLUMNS}, cbd_congestion_fee FROM")
EXTEND_TRIP_SCHEMA_SQL = f"""WITH {_WITH_CHARGE}
SELECT pickup_date, CAST(cbd_congestion_fee AS {_MONEY}) AS cbd_congestion_fee, COUNT(*) AS lake_trips, COUNT(*) AS table_trips
FROM enriched GROUP BY 1, 2"""

REPORT_VIEWS_AFTER_RELOAD_SQL = f"""WITH {_NEXT_TRIPS_CTE},
routes AS (
    SELECT COUNT(*) AS n FROM trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY pu_location_id, do_location_id HAVING COUNT(*) > 100
    ORDER BY SUM(total_amount) DESC NULLS LAST, pu_location_id, do_location_id LIMIT 50
),
gapped AS (
    SELECT CASE WHEN trip_duration_minutes BETWEEN 0 AND 5 THEN 1 WHEN trip_duration_minutes BETWEEN 6 AND 15 THEN 2
                WHEN trip_duration_minutes BETWEEN 16 AND 30 THEN 3 WHEN trip_duration_minutes BETWEEN 31 AND 60 THEN 4
                ELSE 5 END AS bucket FROM trips
)
SELECT 'vw_top_routes' AS view_name, COUNT(*) AS row_count, CAST(coalesce(SUM(n), 0) AS BIGINT) AS total_trips FROM routes
UNION ALL SELECT 'vw_daily_revenue', COUNT(DISTINCT pickup_date), COUNT(*) FROM trips
UNION ALL SELECT 'vw_peak_hour_analysis', COUNT(DISTINCT pickup_hour), COUNT(*) FROM trips
UNION ALL SELECT 'vw_payment_distribution', COUNT(DISTINCT payment_type_desc), COUNT(*) FROM trips
UNION ALL SELECT 'vw_trip_duration_analysis', COUNT(DISTINCT bucket), COUNT(*) FROM gapped
UNION ALL SELECT 'vw_weekly_revenue', COUNT(DISTINCT date_trunc('week', pickup_date)), COUNT(*) FROM trips"""

ORACLE_SQL = {
    "quarantine_invalid_trips": QUARANTINE_INVALID_TRIPS_SQL,
    "rejections_by_drop": REJECTIONS_BY_DROP_SQL,
    "zone_demand": ZONE_DEMAND_SQL,
    "rides_by_platform": RIDES_BY_PLATFORM_SQL,
    "rides_by_base": RIDES_BY_BASE_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "enrich_trips": ENRICH_TRIPS_SQL,
    "conform_trips": CONFORM_TRIPS_SQL,
    "duplicate_trip_groups": DUPLICATE_TRIP_GROUPS_SQL,
    "cleaning_rejections": CLEANING_REJECTIONS_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "peak_hour_analysis": PEAK_HOUR_ANALYSIS_SQL,
    "payment_distribution": PAYMENT_DISTRIBUTION_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "trip_duration_analysis": TRIP_DURATION_ANALYSIS_SQL,
    "trip_duration_analysis_contiguous": TRIP_DURATION_ANALYSIS_CONTIGUOUS_SQL,
    "weekly_revenue": WEEKLY_REVENUE_SQL,
    "verify_load": VERIFY_LOAD_SQL,
    "report_reconciliation": REPORT_RECONCILIATION_SQL,
    "taxi_etl_run": TAXI_ETL_RUN_SQL,
    "lake_partition_counts": LAKE_PARTITION_COUNTS_SQL,
    "daily_revenue_for_date": DAILY_REVENUE_FOR_DATE_SQL,
    "register_lake_table": REGISTER_LAKE_TABLE_SQL,
    "cluster_trips": CLUSTER_TRIPS_SQL,
    "compact_trips": COMPACT_TRIPS_SQL,
    "taxi_etl_replace_month": TAXI_ETL_REPLACE_MONTH_SQL,
    "schema_audit": SCHEMA_AUDIT_SQL,
    "publish_report_views": PUBLISH_REPORT_VIEWS_SQL,
    "rides_by_hour": RIDES_BY_HOUR_SQL,
    "rides_by_day": RIDES_BY_DAY_SQL,
    "ride_duration_breakdown": RIDE_DURATION_BREAKDOWN_SQL,
    "shared_vs_solo": SHARED_VS_SOLO_SQL,
    "driver_pay_vs_platform_cut": DRIVER_PAY_VS_PLATFORM_CUT_SQL,
    "ride_headlines": RIDE_HEADLINES_SQL,
    "publish_ride_panels": PUBLISH_RIDE_PANELS_SQL,
    "ride_lake_run": RIDE_LAKE_SQL,
    "taxi_ride_hail_share": TAXI_RIDE_HAIL_SHARE_SQL,
    "zone_travel_times": ZONE_TRAVEL_TIMES_SQL,
    "rides_in_progress": RIDES_IN_PROGRESS_SQL,
    "prior_ride_fare": PRIOR_RIDE_FARE_SQL,
    "shareable_rides": SHAREABLE_RIDES_SQL,
    "extend_trip_schema": EXTEND_TRIP_SCHEMA_SQL,
    "revenue_subtotals": REVENUE_SUBTOTALS_SQL,
    "revenue_outliers": REVENUE_OUTLIERS_SQL,
    "near_repeat_trips": NEAR_REPEAT_TRIPS_SQL,
    "report_views_after_reload": REPORT_VIEWS_AFTER_RELOAD_SQL,
}
