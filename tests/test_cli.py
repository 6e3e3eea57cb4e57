"""The command-line entry runs load, report, panel, quarantine and ingest in the current session."""

from __future__ import annotations

import os
import shutil

from tripmart.__main__ import main
from tripmart.plans import jobs
from tripmart.plans.pipeline import build_enriched
from tripmart.plans.workspace import new_work_folder, unique_name
from tripmart.sources.lake import read_lake


def test_load_then_report(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    work = new_work_folder(spark, "test-cli")
    table = unique_name("cli_trips")
    sources = [f"--source={name}={path}" for name, path in jobs.taxi_sources(zone).items()]
    assert main(["load", *sources, "--lake", f"{work}/lake", "--table", table, "--table-location", f"{work}/table"]) == 0
    assert spark.table(table).count() == jobs.enrich_trips(spark, zone).count()
    assert main(["report", "weekly_revenue", "--table", table, "--output", f"{work}/weekly"]) == 0
    assert spark.read.parquet(f"{work}/weekly").count() == jobs.weekly_revenue(spark, zone).count()
    assert main(["panel", "shared_vs_solo", "--rides", jobs.ride_files(zone), "--output", f"{work}/solo"]) == 0
    assert spark.read.parquet(f"{work}/solo").count() == 2


def test_quarantine_and_ingest(spark, data_dir):
    zone = f"{data_dir}/sf0.001"
    work = new_work_folder(spark, "test-cli-more")
    sources = [f"--source={name}={path}" for name, path in jobs.taxi_sources(zone).items()]
    assert main(["quarantine", *sources, "--output", f"{work}/quarantine"]) == 0
    kept = {r.reason: r.records for r in jobs.cleaning_rejections(spark, zone).collect()}.get("kept", 0)
    raw_rows = sum(spark.read.parquet(p).count() for p in jobs.taxi_sources(zone).values())
    assert spark.read.parquet(f"{work}/quarantine").count() == raw_rows - kept

    landing = f"{work}/landing/july".replace("file:", "")
    os.makedirs(landing)
    shutil.copyfile(jobs.taxi_sources(zone)["taxi_trips"], f"{landing}/part-0.parquet")
    args = ["ingest", f"--landing=july={landing}", "--lake", f"{work}/lake", "--checkpoint", f"{work}/ckpt"]
    assert main(args) == 0
    only_july = jobs.taxi_sources(zone, ("taxi_trips",))
    assert read_lake(spark, f"{work}/lake").count() == build_enriched(spark, only_july).count()
