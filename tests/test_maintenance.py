"""Clustering, compaction, statistics and audits of the stored typed table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmart.operators import maintenance
from tripmart.plans import jobs
from tripmart.plans.workspace import unique_name


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    work, lake, table, _ = jobs.load_zone(spark, f"{data_dir}/sf0.01")
    return work, table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cluster_keeps_rows_and_removes_the_date_shuffle(spark, loaded):
    work, table = loaded
    name = unique_name("clustered")
    out = maintenance.cluster_trips(spark.table(table), name, 4, f"{work}/{name}")
    assert _rows(out) == _rows(spark.table(table))
    plan = spark.table(name).groupBy("pickup_date").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert all(r.n_files == 1 for r in maintenance.layout_audit(spark, name).collect())


def test_compact_writes_few_sorted_non_overlapping_files(spark, loaded):
    work, table = loaded
    dest = f"{work}/{unique_name('compact')}"
    out = maintenance.compact_trips(spark, table, dest, 3)
    assert _rows(out) == _rows(spark.table(table))
    ranges = (
        out.withColumn("f", F.input_file_name())
        .withColumn("k", F.struct("pickup_date", "pickup_hour"))
        .groupBy("f").agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
        .orderBy("lo").collect()
    )
    assert 1 <= len(ranges) <= 3
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
    with pytest.raises(ValueError):
        maintenance.compact_trips(spark, table, maintenance.table_location(spark, table) + "/inside", 2)


def test_analyze_stores_statistics(spark, loaded):
    _, table = loaded
    stats = {r.column_name: r for r in maintenance.analyze_trips(spark, table).collect()}
    assert len(stats) == 27
    t = spark.table(table)
    exact = t.agg(
        F.min("total_amount").cast("string").alias("lo"), F.count_if(F.col("total_amount").isNull()).alias("n"),
        F.count_distinct("pickup_date").alias("d"),
    ).first()
    assert stats["total_amount"].min_value == exact.lo and stats["total_amount"].num_nulls == exact.n
    assert abs(stats["pickup_date"].distinct_count - exact.d) <= 0.1 * exact.d
    assert stats["store_and_fwd_flag"].min_value is None and stats["payment_type_desc"].max_value is None
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {table} total_amount").collect()}
    assert described["num_nulls"] == str(exact.n)


def test_schema_audit_laws(spark, loaded):
    _, table = loaded
    rows = maintenance.schema_audit(spark, table).collect()
    assert [r.ordinal_position for r in rows] == list(range(1, 28))
    text = {r.column_name: r for r in rows if r.character_maximum_length is not None}
    assert set(text) == {"store_and_fwd_flag", "payment_type_desc"}
    assert text["store_and_fwd_flag"].data_type == "varchar(3)"
    assert all(r.observed_max_length <= r.character_maximum_length for r in text.values())


def test_layout_audit_counts_every_row(spark, loaded):
    _, table = loaded
    audit = maintenance.layout_audit(spark, table)
    assert audit.agg(F.sum("total_trips")).first()[0] == spark.table(table).count()
    assert all(r.n_files >= 1 and 0 <= r.min_hour <= r.max_hour <= 23 for r in audit.collect())


def test_compact_a_lake_folder(spark, loaded):
    work, table = loaded
    lake = f"{work}/lake"
    dest = f"{work}/{unique_name('compact_lake')}"
    out = maintenance.compact_trips(spark, lake, dest, 2, source_is_table=False)
    assert out.count() == spark.read.parquet(lake).count()
    with pytest.raises(ValueError):
        maintenance.compact_trips(spark, lake, f"{lake}/pickup_year=2025", 2, source_is_table=False)


def test_parts_grow_with_the_stored_size(spark, tmp_path):
    for rows in (1_000, 100_000):
        spark.range(rows).write.parquet(str(tmp_path / str(rows)))
    few, many = (maintenance.parts_for_size(spark, str(tmp_path / str(n)), part_bytes=20_000) for n in (1_000, 100_000))
    assert few < many
    assert maintenance.parts_for_size(spark, str(tmp_path / "100000")) == 1


def test_compaction_bounds_what_one_task_sorts(spark, tmp_path):
    with open(tmp_path / "stored", "wb") as stored:
        stored.truncate(200 << 20)  # a made-up file of holes, which takes no disk space
    assert maintenance.files_for_compaction(spark, str(tmp_path)) == 4
