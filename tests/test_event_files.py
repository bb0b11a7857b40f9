"""Event files that differ, are damaged or are missing, and the day batches of
a machine that is not on UTC. All events here are made up for the tests."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlytics.plans import incremental, reports, staging
from adlytics.sources import landing


def write(folder, name, contexts, **options):
    rows = pa.table({"event_name": ["TagLoaded"] * len(contexts), "event_context": contexts})
    pq.write_table(rows, Path(folder) / name, **options)


def test_fields_are_matched_by_name_in_every_file(spark, scratch_dir):
    write(scratch_dir, "a.parquet", [{"pvid": "1"}])
    write(scratch_dir, "b.parquet", [{"url": "u", "pvid": "2", "domain": "d"}])
    views = staging.tagloads(landing.read_events(spark, scratch_dir))
    assert {(r.pvid, r.domain, r.url) for r in views.collect()} == {("1", None, None), ("2", "d", "u")}


def test_damaged_file_is_set_aside_whole_and_spaces_in_names_count(spark, scratch_dir):
    contexts = [{"pvid": str(i), "url": f"{i:064d}"} for i in range(400)]
    write(scratch_dir, "batch 1+2.parquet", contexts)
    write(scratch_dir, "damaged.parquet", contexts, row_group_size=100, compression="none", use_dictionary=False)
    damaged = Path(scratch_dir) / "damaged.parquet"
    group = pq.ParquetFile(damaged).metadata.row_group(2)
    content = bytearray(damaged.read_bytes())
    for i in range(group.num_columns):
        start = group.column(i).data_page_offset
        content[start:start + 12] = b"\xff" * 12
    damaged.write_bytes(content)
    table, report = landing.land_all(spark, scratch_dir, f"{scratch_dir}/landed")
    assert table.count() == 400
    assert {tuple(r) for r in report.collect()} == {("batch 1+2.parquet", 400, "loaded"), ("damaged.parquet", 0, "skipped")}
    with pytest.raises(Exception):
        landing.read_events(spark, scratch_dir).agg(F.max("event_context.url")).collect()


def test_empty_folder_reaches_nobody(spark, scratch_dir):
    events = landing.read_events(spark, scratch_dir)
    assert reports.advertised_reach(staging.impressions(events)).first()[0] == 0


def test_day_batches_do_not_depend_on_the_machines_time_zone():
    program = """
from pyspark.sql import SparkSession, functions as F
from adlytics import configure
from adlytics.plans.incremental import batch_rows, ingest_batches
spark = configure(SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate())
hours = spark.range(72).select(F.struct(F.timestamp_seconds(F.lit(1772400000) + F.col("id") * 3600).alias("ingested_at")).alias("event_context"))
print("ROWS", sum(batch_rows(hours, batch).count() for batch, _ in ingest_batches(hours)))
"""
    root = str(Path(incremental.__file__).parents[2])
    done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True,
                          env=os.environ | {"TZ": "Australia/Sydney", "PYTHONPATH": root})
    assert "ROWS 72" in done.stdout, done.stderr[-2000:]


def test_reports_by_publisher_product_and_day(spark):
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    publisher = "publisher_id string"
    rates = reports.fill_rate_by_publisher(frame([("p",), ("p",), ("p",), (None,)], publisher), frame([("p",), ("p",), ("q",), (None,)], publisher))
    assert sorted(map(str, (tuple(r) for r in rates.collect()))) == sorted(map(str, [("p", 3, 2, 1.5), ("q", 0, 1, 0.0), (None, 1, 0, 0.0), (None, 0, 1, 0.0)]))
    clicked = frame([("a",), ("a",), ("b",), (None,)], "product_id string")
    shown = frame([("a", "1"), ("a", "1"), ("a", "2"), ("a", "3"), ("a", "4"), ("c", None)], "product_id string, eid string")
    assert {tuple(r) for r in reports.click_through_rate_by_product(clicked, shown).collect()} == {("a", 2, 4, 0.5), ("b", 1, 0, 0.0), ("c", 0, 0, 0.0)}
    seen = frame([("x", "d1", "2026-03-02 23:59:59"), ("x", "d1", "2026-03-02 00:00:00"), ("x", "d1", "2026-03-03 00:00:00"), ("x", None, "2026-03-03 01:00:00"), ("x", "d2", None)], "brand_id string, did string, at string")
    daily = reports.daily_reach_by_brand(seen.withColumn("event_created_at", F.col("at").cast("timestamp")))
    assert {(r.brand_id, str(r.event_day), r.reach) for r in daily.collect()} == {("x", "2026-03-02", 1), ("x", "2026-03-03", 1)}


def test_copies_of_an_event_are_counted(spark, scratch_dir):
    write(scratch_dir, "a.parquet", [{"pvid": "1"}, {"pvid": "1"}, {"pvid": None}, None])
    found = staging.distinct_events(landing.read_events(spark, scratch_dir))
    assert {(r.event_context, r.copies) for r in found.collect()} == {(None, 1), ("{}", 1), ('{"pvid":"1"}', 2)}
