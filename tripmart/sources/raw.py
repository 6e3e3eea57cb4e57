"""Reading the raw zone: trip drops whose column types drift between months."""

from __future__ import annotations

import functools
import os
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.schemas import RAW_TRIP_SCHEMA, RIDE_SCHEMA

Sources = Mapping[str, str] | Sequence[str] | str


def source_map(sources: Sources) -> dict[str, str]:
    """Name each raw source: a mapping is kept, a path is named after its file or folder."""
    if isinstance(sources, str):
        sources = [sources]
    if isinstance(sources, Mapping):
        return dict(sources)
    named = {}
    for path in sources:
        stem = os.path.basename(path.rstrip("/"))
        named[stem[: -len(".parquet")] if stem.endswith(".parquet") else stem] = path
    return named


def scan_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw drop with the schema stored in its files."""
    return spark.read.parquet(path)


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All drops under one folder as one frame with the declared trip schema.

    Files are grouped by the column types stored in them, since months differ there.
    Only file names reach the driver.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(folder)
        .select("path")
    )
    paths = [path for (path,) in sorted(files.collect())]
    if not paths:
        raise ValueError(f"no Parquet files under {folder!r}")
    return functools.reduce(DataFrame.unionByName, map(conform_to_schema, _of_one_schema(spark, paths)))


def _of_one_schema(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """The files as few frames, each of files whose column types agree.

    Spark reads the footers of all files in one job and fails if types disagree; the files
    are then halved. Months lie together in name order, so a few cuts are enough.
    """
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*paths)]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    middle = len(paths) // 2
    return _of_one_schema(spark, paths[:middle]) + _of_one_schema(spark, paths[middle:])


def _find(schema: T.StructType, name: str) -> T.StructField | None:
    lowered = name.lower()
    return next((f for f in schema.fields if f.name.lower() == lowered), None)


def conform_to_schema(df: DataFrame, declared: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Select the declared columns (matched case-insensitively), casting drifted types.

    A declared column missing from the drop becomes NULL; extra columns are dropped.
    """
    cols: list[Column] = []
    for field in declared.fields:
        found = _find(df.schema, field.name)
        if found is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif found.dataType == field.dataType:
            cols.append(F.col(found.name).alias(field.name))
        else:
            cols.append(F.col(found.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_zone(
    spark: SparkSession,
    sources: Sources,
    *,
    declared: T.StructType = RAW_TRIP_SCHEMA,
    source_column: str | None = None,
) -> DataFrame:
    """The raw zone as one frame with the declared trip schema.

    Each source is one drop (a file or folder of files sharing a schema). Drops are
    read separately with their own stored types, cast to the declared types and
    unioned, because Parquet cannot read a double column as bigint. With
    ``source_column`` the frame also names the drop each row came from.
    """
    frames = []
    for name, path in source_map(sources).items():
        df = conform_to_schema(scan_raw_trips(spark, path), declared)
        if source_column:
            df = df.withColumn(source_column, F.lit(name))
        frames.append(df)
    if not frames:
        raise ValueError("no raw sources given")
    return functools.reduce(DataFrame.unionByName, frames)


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Ride-hail trip files read with the declared 24-column schema."""
    return spark.read.schema(RIDE_SCHEMA).parquet(path)


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def raw_schema_check(
    spark: SparkSession, sources: Sources, declared: T.StructType = RAW_TRIP_SCHEMA
) -> DataFrame:
    """Compare each raw drop's stored columns and types with the declared schema.

    One row per (source, column) over the union of declared and found columns, with
    status 'match', 'castable' (declared bigint stored as double holding only whole
    numbers), 'extra', 'missing' or 'mismatch'. Column lists come from file footers;
    the whole-number test is one distributed aggregate per drop.
    """
    rows = []
    for name, path in source_map(sources).items():
        df = scan_raw_trips(spark, path)
        found = df.schema
        # Declared bigint stored as double: castable only if every value is whole.
        to_test = {
            f.name: g.name
            for f in declared.fields
            if (g := _find(found, f.name)) is not None
            and isinstance(f.dataType, T.LongType)
            and isinstance(g.dataType, T.DoubleType)
        }
        whole = {}
        if to_test:
            checks = [
                F.coalesce(F.min(F.col(stored) == F.floor(F.col(stored))), F.lit(True)).alias(name)
                for name, stored in to_test.items()
            ]
            whole = df.agg(*checks).first().asDict()
        for field in declared.fields:
            g = _find(found, field.name)
            if g is None:
                rows.append((name, field.name, field.dataType.simpleString(), None, "missing"))
                continue
            if g.dataType == field.dataType:
                status = "match"
            elif whole.get(field.name):
                status = "castable"
            else:
                status = "mismatch"
            rows.append((name, field.name, field.dataType.simpleString(), g.dataType.simpleString(), status))
        for g in found.fields:
            if _find(declared, g.name) is None:
                rows.append((name, g.name, None, g.dataType.simpleString(), "extra"))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)
