"""Small raw trip rows made up for the tests, starting from one plain base trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.schemas import RAW_TRIP_SCHEMA

BASE_PICKUP = dt.datetime(2024, 1, 7, 18, 0, 0)  # a Sunday
BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": BASE_PICKUP,
    "tpep_dropoff_datetime": BASE_PICKUP + dt.timedelta(seconds=600),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 15.0,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
}


def trip(**changes) -> dict:
    row = dict(BASE)
    if "seconds" in changes:
        changes["tpep_dropoff_datetime"] = changes.get("tpep_pickup_datetime", BASE_PICKUP) + dt.timedelta(
            seconds=changes.pop("seconds")
        )
    row.update(changes)
    return row


def raw_frame(spark: SparkSession, rows: list[dict], partitions: int | None = None) -> DataFrame:
    df = spark.createDataFrame([tuple(r[c] for c in RAW_TRIP_SCHEMA.fieldNames()) for r in rows], RAW_TRIP_SCHEMA)
    return df.repartition(partitions) if partitions else df
