"""Whole jobs over the input tables: reference SQL, invariants and plan shape."""

import glob
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from isobar import workspace
from isobar.plans import (
    files,
    observations,
    pairs,
    quality,
    temperature_index,
    yearly_max,
)
from isobar.sources import tables

DUCK_TYPES = {"DATE": "date", "INTEGER": "int", "BIGINT": "bigint", "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "BLOB": "binary"}


def run_sql(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [DUCK_TYPES.get(str(t), str(t)) for t in rel.types], rel.fetchall()


def bag(rows):
    def norm(v):
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        return round(v, 9) if isinstance(v, float) else v

    return Counter(tuple(norm(v) for v in row) for row in rows)


def test_hottest_reading_equals_yearly_maximum(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    a = sorted(map(tuple, yearly_max.max_temperature_by_year(spark, tables_dir).collect()))
    b = sorted(map(tuple, yearly_max.hottest_reading_per_year(spark, tables_dir).collect()))
    assert a == b


def test_refresh_twice_equals_once_and_leaves_nothing_old(spark, data_dir, out_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, yearly_max.refresh_yearly_max(spark, tables_dir, out_dir).collect()))
    second = sorted(map(tuple, yearly_max.refresh_yearly_max(spark, tables_dir, out_dir).collect()))
    assert first == second
    assert len(workspace.list_files(spark, out_dir)) == 1


def test_merge_replay_changes_nothing(spark, data_dir, out_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    lines = tables.observation_lines(spark, tables_dir)
    late = F.col("received_at") >= F.lit("2020-01-01").cast("timestamp_ntz")
    yearly_max.yearly_max(lines.where(~late)).write.parquet(out_dir)
    yearly_max.upsert_increment(spark, out_dir, lines.where(late))
    once = sorted(map(tuple, spark.read.parquet(out_dir).collect()))
    yearly_max.upsert_increment(spark, out_dir, lines.where(late))
    assert sorted(map(tuple, spark.read.parquet(out_dir).collect())) == once
    assert once == sorted(map(tuple, yearly_max.yearly_max(lines).collect()))


def test_index_layout_and_pruned_lookup(spark, data_dir, out_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    valid = temperature_index.valid_lines(spark, tables_dir).select("temperature", "value")
    temperature_index.write_index(valid, out_dir, 4)
    assert temperature_index.index_buckets(spark, out_dir) == 4
    folders = {p.split("/bucket=")[1].split("/")[0] for p, _ in workspace.list_files(spark, out_dir)}
    assert folders <= {"0", "1", "2", "3"}
    files = spark.read.parquet(out_dir).withColumn("f", F.input_file_name())
    for part in files.select("f").distinct().collect():
        temps = [r.temperature for r in spark.read.parquet(part.f).collect()]
        assert temps == sorted(temps)
    hits = temperature_index.lookup(spark, out_dir, -11)
    brute = valid.where("temperature = -11").count()
    assert hits.count() == brute > 0
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "= 1)" in plan
    assert temperature_index.lookup(spark, out_dir, 777).count() == 0
    with pytest.raises(Exception):
        temperature_index.write_index(valid, out_dir, 4)


def test_scan_in_key_order(spark, data_dir):
    scanned = temperature_index.scan_indexed_dataset(spark, os.path.join(data_dir, "sf0.001")).orderBy("position").collect()
    assert [r.position for r in scanned] == list(range(1, len(scanned) + 1))
    assert [r.temperature for r in scanned] == sorted(r.temperature for r in scanned)


def test_total_order_files_and_positions(spark, data_dir):
    rows = temperature_index.sort_by_temperature_total_order(spark, os.path.join(data_dir, "sf0.001"), files=4).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r.file_index, []).append(r)
    previous_max = None
    for f in sorted(per_file):
        ordered = sorted(per_file[f], key=lambda r: r.position)
        assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))
        temps = [r.temperature for r in ordered]
        assert temps == sorted(temps)
        assert previous_max is None or previous_max <= temps[0]
        previous_max = temps[-1]


def test_bucket_sort_positions(spark, data_dir):
    rows = temperature_index.sort_by_temperature_in_buckets(spark, os.path.join(data_dir, "sf0.001"), buckets=4).collect()
    for b in range(4):
        ordered = sorted((r for r in rows if r.bucket == b), key=lambda r: r.position)
        assert [r.temperature for r in ordered] == sorted(r.temperature for r in ordered)
        assert all((r.temperature & 0x7FFFFFFF) % 4 == b for r in ordered)


@pytest.mark.parametrize("sort", [temperature_index.sort_by_temperature_in_buckets, temperature_index.sort_by_temperature_total_order])
def test_each_sorted_file_is_shared_by_several_tasks(spark, data_dir, monkeypatch, sort):
    monkeypatch.setattr(temperature_index, "_SORTED_BYTES", 4_000, raising=False)
    sorted_rows = sort(spark, os.path.join(data_dir, "sf0.001"), 4)
    file = sorted_rows.columns[0]
    rows = sorted_rows.withColumn("task", F.spark_partition_id()).collect()
    for f in range(4):
        own = sorted((r for r in rows if r[file] == f), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert [r.temperature for r in own] == sorted(r.temperature for r in own)
        assert len({r.task for r in own}) > 1


def test_lines_ordered_by_offset(spark, data_dir):
    rows = observations.lines_ordered_by_offset(spark, os.path.join(data_dir, "sf0.001")).orderBy("position").collect()
    assert [r.line_offset for r in rows] == sorted(r.line_offset for r in rows)
    assert len(rows) == tables.observation_lines(spark, os.path.join(data_dir, "sf0.001")).count()


def folder_files(spark, path):
    return [file for file, _ in workspace.list_files(spark, path) if "/part-" in file]


def test_secondary_sort_pairs_laws(spark, data_dir):
    rows = pairs.secondary_sort_pairs(spark, os.path.join(data_dir, "sf0.01"), partitions=4).collect()
    owner = {}
    for r in rows:
        assert owner.setdefault(r.first, r.partition) == r.partition
    for p in range(4):
        ordered = sorted((r for r in rows if r.partition == p), key=lambda r: r.position)
        keys = [(r.first, -r.second) for r in ordered]
        assert keys == sorted(keys)


def test_index_spreads_a_hot_key_over_files(spark, out_dir):
    # Made-up keyed lines: a third of them share temperature 5.
    rows = [(5 if i % 3 == 0 else (i % 41) - 20, f"line-{i:06d}") for i in range(30000)]
    keyed = spark.createDataFrame(rows, "temperature int, value string").repartition(8)
    # Keep the 8 range partitions apart: merging tiny ones would hide the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        temperature_index.write_index(keyed, out_dir, 4)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_files = (
        spark.read.parquet(out_dir).where("temperature = 5").select(F.input_file_name().alias("f")).distinct().count()
    )
    assert hot_files >= 2
    assert temperature_index.lookup(spark, out_dir, 5).count() == sum(1 for t, _ in rows if t == 5)


def test_suspect_counter_is_reported(spark, data_dir, out_dir, caplog):
    import logging

    tables_dir = os.path.join(data_dir, "sf0.001")
    valid = temperature_index.valid_lines(spark, tables_dir)
    with caplog.at_level(logging.INFO, logger="isobar"):
        _, over_20 = observations.flag_suspect_lines(valid, out_dir)
    assert over_20 == valid.where("temperature > 200").count()
    assert any("OVER_20" in r.message for r in caplog.records)
    assert spark.read.text(out_dir).count() == over_20


def test_validation_tables_hold_every_row_once(spark, data_dir, out_dir):
    tables_dir = os.path.join(data_dir, "odd")
    lines = tables.observation_lines(spark, tables_dir)
    observations.quarantine_malformed(lines, out_dir)
    clean = observations.read_clean(spark, out_dir)
    quarantine = observations.read_quarantine(spark, out_dir)
    assert clean.count() + quarantine.count() == lines.count()
    assert clean.where("temperature IS NULL OR year IS NULL").count() == 0
    assert clean.columns[:3] == ["source_file", "line_offset", "station_id"]


def test_command_line_runs_a_job(spark, data_dir, out_dir, capsys):
    from isobar.__main__ import jobs, main

    assert {"max_temperature_by_year", "lookup_probe_temperatures", "recompress_text_files"} <= set(jobs())
    assert main(["max_temperature_by_year", os.path.join(data_dir, "sf0.001"), "--output", out_dir]) == 0
    assert spark.read.parquet(out_dir).count() == 75
    main(["list"])
    assert "status_counts" in capsys.readouterr().out.split()
