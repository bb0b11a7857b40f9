"""Delivered event files load whole or not at all, whatever types their fields have."""

from __future__ import annotations

import base64
import datetime as dt
import io
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adlytics import jobs
from adlytics.sources import deliveries
from tests.conftest import data_dir

NOON = dt.datetime(2025, 3, 1, 12, 0, 0, 250000, tzinfo=dt.timezone.utc)


def write(path, time, price, index, extra=None):
    """A made-up event file with two rows: one event, and one without payload."""
    data = {"click_id": "c1", "product_price": price, "mounts": [{"mount_index": index, "image_id": "i"}, None]}
    rows = [{"event_name": "Mounts", "event_created_at": time, "event_data": data, "event_context": {"did": "d", "ingested_at": time}},
            {"event_name": None, "event_created_at": None, "event_data": None, "event_context": {"did": None, "ingested_at": None}}]
    pq.write_table(pa.Table.from_pylist([row | (extra or {}) for row in rows]), path)


def loaded(events):
    found = events.select("file_name", "event_name", "event_created_at", "event_data.click_id", "event_data.product_price",
                          "event_data.mounts", "event_data.products", "event_context.did", "event_context.ingested_at").collect()
    return {name: sorted((tuple(row)[1:] for row in found if row.file_name == name), key=repr) for name in {row.file_name for row in found}}


def test_files_of_different_types_load_alike_and_damaged_ones_not_at_all(spark, scratch_dir):
    folder, table = f"{scratch_dir}/in", f"{scratch_dir}/table"
    os.makedirs(f"{folder}/sub.parquet")
    write(f"{folder}/plain.parquet", NOON, Decimal("19.990000000"), 3)
    write(f"{folder}/text times.parquet", "2025-03-01T14:00:00.250000+02:00", 19.99, 3)
    write(f"{folder}/no+offset.parquet", "2025-03-01T12:00:00.250000999", 19.99, 3, {"region": "eu"})
    write(f"{folder}/.hidden.parquet", NOON, 1.0, 1)
    write(f"{folder}/other.PARQUET", NOON, 1.0, 1)
    write(f"{folder}/bad time.parquet", "yesterday", 1.0, 1)
    content = open(f"{folder}/plain.parquet", "rb").read()
    # Deliberately corrupted for the test: cut short, and with its first pages overwritten.
    open(f"{folder}/cut.parquet", "wb").write(content[:-20])
    open(f"{folder}/torn.parquet", "wb").write(content[:4] + b"\xff" * 400 + content[404:])
    events = deliveries.load_deliveries(deliveries.delivered_files(spark, folder), table)
    found = loaded(events)
    assert set(found) == {"plain.parquet", "text times.parquet", "no+offset.parquet"}
    assert found["plain.parquet"] == found["text times.parquet"] == found["no+offset.parquet"]
    assert len(found["plain.parquet"]) == 2
    price = events.where("event_data.product_price = 19.99").count()
    assert price == 3
    report = {row.file_name: (row.status, row.rows) for row in deliveries.delivery_report(spark, table).collect()}
    assert report == {name: ("loaded", 2) for name in found} | {
        name: ("skipped", 0) for name in ("bad time.parquet", "cut.parquet", "torn.parquet")}

    write(f"{folder}/cut.parquet", NOON, 19.99, 3)
    again = deliveries.load_deliveries(deliveries.delivered_files(spark, folder), table)
    assert loaded(again) == found | {"cut.parquet": found["plain.parquet"]}
    assert {row.status for row in deliveries.delivery_report(spark, table).where("file_name = 'cut.parquet'").collect()} == {"loaded"}


def test_leading_underscores(spark, scratch_dir):
    write(f"{scratch_dir}/_file.parquet", NOON, 1.0, 1)
    with pytest.raises(ValueError, match="_file.parquet"):
        deliveries.delivered_files(spark, scratch_dir)
    files = spark.createDataFrame([("_file.parquet", open(f"{scratch_dir}/_file.parquet", "rb").read())], "file_name string, content binary")
    assert deliveries.load_deliveries(files, f"{scratch_dir}/table").count() == 2


def test_no_files(spark, scratch_dir):
    nothing = deliveries.delivered_files(spark, f"{scratch_dir}/missing")
    assert deliveries.load_deliveries(nothing, f"{scratch_dir}/table").count() == 0


def test_the_number_of_jobs_does_not_follow_the_number_of_files(spark, scratch_dir):
    counts = []
    for n_files in (2, 40):
        folder = f"{scratch_dir}/{n_files}"
        os.makedirs(folder)
        for i in range(n_files):
            write(f"{folder}/{i}.parquet", NOON, 1.0, i)
        files = deliveries.delivered_files(spark, folder)
        spark.sparkContext.setJobGroup(f"load {n_files}", "loads made-up files")
        deliveries.load_deliveries(files, f"{folder}-table")
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load {n_files}")))
    assert counts[0] == counts[1] > 0


def test_given_deliveries(spark):
    """All given files that can be read are loaded with all their rows, in the form of landed events."""
    root = f"{data_dir()}/sf0.001"
    events = jobs.load_event_deliveries(spark, root)
    assert events.columns == ["file_name", "event_name", "event_created_at", "event_data", "event_context"]
    expected = {}
    for row in pq.read_table(f"{root}/event_files.parquet").to_pylist():
        name = row["file_name"]
        if name.endswith(".parquet") and "/" not in name and not name.startswith("."):
            try:
                expected[name] = len(pq.read_table(io.BytesIO(base64.b64decode(row["content"]))))
            except (pa.ArrowException, OSError):
                continue
    found = {row.file_name: row["count"] for row in events.groupBy("file_name").count().collect()}
    assert found == {name: rows for name, rows in expected.items() if rows}
