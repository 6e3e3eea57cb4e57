"""Declared schemas of the raw trip feed, the typed trip table and the ride-hail feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a metered-taxi trip record as the meter vendors send them.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_TRIP_COLUMNS = tuple(RAW_TRIP_SCHEMA.fieldNames())

# The eight columns the load derives, in the order the lake stores them.
DERIVED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day", T.IntegerType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("revenue_per_mile", T.DoubleType()),
        T.StructField("payment_type_desc", T.StringType()),
    ]
)
ENRICHED_TRIP_SCHEMA = T.StructType(RAW_TRIP_SCHEMA.fields + DERIVED_TRIP_SCHEMA.fields)
ENRICHED_TRIP_COLUMNS = tuple(ENRICHED_TRIP_SCHEMA.fieldNames())

# The lake is partitioned by these two columns, year first.
LAKE_PARTITION_COLUMNS = ("pickup_year", "pickup_month")

MONEY = "decimal(10,2)"

# The typed trip table: (name, declared SQL type, source column in the enriched frame).
TRIPS_TABLE_COLUMNS = (
    ("vendor_id", "int", "VendorID"),
    ("tpep_pickup_datetime", "timestamp_ntz", "tpep_pickup_datetime"),
    ("tpep_dropoff_datetime", "timestamp_ntz", "tpep_dropoff_datetime"),
    ("pickup_date", "date", "pickup_date"),
    ("pickup_hour", "int", "pickup_hour"),
    ("pickup_day", "int", "pickup_day"),
    ("pickup_month", "int", "pickup_month"),
    ("pickup_year", "int", "pickup_year"),
    ("passenger_count", "int", "passenger_count"),
    ("trip_distance", MONEY, "trip_distance"),
    ("pu_location_id", "int", "PULocationID"),
    ("do_location_id", "int", "DOLocationID"),
    ("rate_code_id", "int", "RatecodeID"),
    ("store_and_fwd_flag", "varchar(3)", "store_and_fwd_flag"),
    ("fare_amount", MONEY, "fare_amount"),
    ("extra", MONEY, "extra"),
    ("mta_tax", MONEY, "mta_tax"),
    ("tip_amount", MONEY, "tip_amount"),
    ("tolls_amount", MONEY, "tolls_amount"),
    ("improvement_surcharge", MONEY, "improvement_surcharge"),
    ("total_amount", MONEY, "total_amount"),
    ("congestion_surcharge", MONEY, "congestion_surcharge"),
    ("airport_fee", MONEY, "airport_fee"),
    ("payment_type", "int", "payment_type"),
    ("payment_type_desc", "varchar(20)", "payment_type_desc"),
    ("trip_duration_minutes", MONEY, "trip_duration_minutes"),
    ("revenue_per_mile", MONEY, "revenue_per_mile"),
)
TRIPS_COLUMNS = tuple(name for name, _, _ in TRIPS_TABLE_COLUMNS)


def frame_type(sql_type: str) -> T.DataType:
    """Type a table column has in a DataFrame; varchar(n) is carried as string."""
    if sql_type.startswith("varchar"):
        return T.StringType()
    if sql_type.startswith("decimal"):
        precision, scale = sql_type[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return {"int": T.IntegerType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}[sql_type]


TRIPS_SCHEMA = T.StructType([T.StructField(name, frame_type(sql_type)) for name, sql_type, _ in TRIPS_TABLE_COLUMNS])

# The 24 columns of a ride-hail trip record.
RIDE_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
    ]
)
