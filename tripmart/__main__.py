"""Command-line entry for load, report, panel, quarantine and ingest jobs.

Run as ``python -m tripmart ...`` or through spark-submit with the package shipped
to the executors (``zip -r tripmart.zip tripmart``).

Examples::

    spark-submit --py-files tripmart.zip tripmart/__main__.py load --source 2025-07=s3://raw/2025-07 --lake s3://lake --table trips
    spark-submit --py-files tripmart.zip tripmart/__main__.py report daily_revenue --table trips --output s3://reports/daily
    spark-submit --py-files tripmart.zip tripmart/__main__.py panel rides_by_hour --rides s3://raw/rides --output s3://panels/hourly
    spark-submit --py-files tripmart.zip tripmart/__main__.py quarantine --source 2025-07=s3://raw/2025-07 --output s3://quarantine/2025-07
    spark-submit --py-files tripmart.zip tripmart/__main__.py ingest --landing 2025-07=s3://landing/2025-07 --lake s3://lake --checkpoint s3://ckpt
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import quality, reports, rides
from tripmart.plans.pipeline import run_pipeline
from tripmart.sources.raw import read_raw_zone, read_rides
from tripmart.sources.tables import create_trips_table
from tripmart.streaming.ingest import ingest_trip_stream


def _pairs(values: list[str]) -> dict[str, str]:
    out = {}
    for value in values:
        name, sep, path = value.partition("=")
        if not sep or not name or not path:
            raise SystemExit(f"expected NAME=PATH, got {value!r}")
        out[name] = path
    return out


def _emit(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show(df.count(), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="raw drops to the lake and the typed table")
    load.add_argument("--source", action="append", required=True, help="NAME=PATH of one raw drop")
    load.add_argument("--lake", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--table-location")
    load.add_argument("--buckets", type=int, help="bucket the table by pickup date; not bucketed by default")

    rep = sub.add_parser("report", help="one trip report over the typed table")
    rep.add_argument("name", choices=reports.REPORT_NAMES)
    rep.add_argument("--table", required=True)
    rep.add_argument("--output")

    pan = sub.add_parser("panel", help="one ride-hail panel over the ride files")
    pan.add_argument("name", choices=rides.PANEL_NAMES + ("ride_headlines",))
    pan.add_argument("--rides", required=True)
    pan.add_argument("--output")

    qua = sub.add_parser("quarantine", help="write every dropped raw row with its reason")
    qua.add_argument("--source", action="append", required=True, help="NAME=PATH of one raw drop")
    qua.add_argument("--output", required=True)

    ing = sub.add_parser("ingest", help="stream landing folders into the lake")
    ing.add_argument("--landing", action="append", required=True, help="NAME=FOLDER of one feed")
    ing.add_argument("--lake", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--max-files-per-trigger", type=int)
    ing.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()

    if args.command == "load":
        create_trips_table(spark, args.table, location=args.table_location, buckets=args.buckets)
        run_pipeline(spark, _pairs(args.source), args.lake, args.table).show()
    elif args.command == "report":
        _emit(reports.report(spark.table(args.table), args.name), args.output)
    elif args.command == "panel":
        frame = read_rides(spark, args.rides)
        result = rides.ride_headlines(frame) if args.name == "ride_headlines" else rides.panel(frame, args.name)
        _emit(result, args.output)
    elif args.command == "quarantine":
        raw = read_raw_zone(spark, _pairs(args.source), source_column="source_table")
        quality.write_quarantine(quality.quarantine_invalid_trips(raw), args.output)
    elif args.command == "ingest":
        query = ingest_trip_stream(
            spark,
            _pairs(args.landing),
            args.lake,
            args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.continuous,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
