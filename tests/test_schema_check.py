"""Schema drift of raw drops: match, castable, mismatch, missing and extra columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from trips import raw_frame, trip
from tripmart.plans.workspace import new_work_folder
from tripmart.sources.raw import read_raw_zone, raw_schema_check


def test_drift_statuses(spark):
    work = new_work_folder(spark, "test-drift")
    base = raw_frame(spark, [trip(PULocationID=i) for i in range(5)])
    # Made-up drops: one with whole doubles and an added column, one with broken types.
    whole = base.withColumn("passenger_count", F.col("passenger_count").cast("double")).withColumn("cbd_fee", F.lit(0.75))
    broken = (
        base.withColumn("RatecodeID", F.col("RatecodeID") + 0.5)
        .withColumn("VendorID", F.col("VendorID").cast("string"))
        .drop("airport_fee")
        .withColumnRenamed("trip_distance", "TRIP_DISTANCE")
    )
    whole.write.parquet(f"{work}/whole")
    broken.write.parquet(f"{work}/broken")
    rows = {(r.source_table, r.column_name): r for r in raw_schema_check(spark, {"whole": f"{work}/whole", "broken": f"{work}/broken"}).collect()}
    assert rows[("whole", "passenger_count")].status == "castable"
    assert rows[("whole", "cbd_fee")].status == "extra" and rows[("whole", "cbd_fee")].declared_type is None
    assert rows[("whole", "VendorID")].status == "match"
    assert rows[("broken", "RatecodeID")].status == "mismatch"
    assert (rows[("broken", "VendorID")].found_type, rows[("broken", "VendorID")].status) == ("string", "mismatch")
    assert rows[("broken", "airport_fee")].status == "missing" and rows[("broken", "airport_fee")].found_type is None
    assert rows[("broken", "trip_distance")].status == "match"
    assert len([k for k in rows if k[0] == "whole"]) == 20 and len([k for k in rows if k[0] == "broken"]) == 19
    zone = read_raw_zone(spark, {"whole": f"{work}/whole"})
    assert zone.schema["passenger_count"].dataType.simpleString() == "bigint" and "cbd_fee" not in zone.columns
