"""The impression fact appended in daily slices: days not yet written are written
together, a day that changes replaces its own slice only, and the fact always
equals a rebuild."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adlytics import schemas
from adlytics.plans import incremental, staging
from adlytics.sources import store


def _shown(day, *products, name="ProductImpressions"):
    """An event received on this day of May, or at an unknown time, made up for the test."""
    received = day and dt.datetime(2025, 5, day, 12)
    listed = [product and (product, "b1", None, "A name", None, None) for product in products]
    return name, None, ("i1", *[None] * 7, None, listed), (received, "e1", "pub1", "a.example", "/a", "d1", "ua", None)


def _rows(df):
    return Counter(tuple(r) for r in df.select(*schemas.IMPRESSIONS_COLUMNS).collect())


def _append(spark, table, events):
    """Append the events and compare the stored fact with a rebuild."""
    frame = spark.createDataFrame(events, schemas.EVENT)
    stored = incremental.append_impression_batches(spark, frame, table)
    assert stored.columns == schemas.IMPRESSIONS_COLUMNS
    assert _rows(stored) == _rows(staging.impressions(frame))


def _versions(spark, table):
    return {version: [name for name in store.list_names(spark, f"{table}/{version}") if name.startswith("batch=")]
            for version in store.list_names(spark, table) if version.startswith("v=")}


DAYS = [_shown(1, "p1", "p1"), _shown(1, "p1", "p1"), _shown(2, None, "p2"), _shown(3), _shown(4, "p4", name="Other"),
        _shown(None, "p5")]


def test_all_days_not_yet_written_are_written_in_one_pass(spark, scratch_dir):
    table = f"{scratch_dir}/slices"
    first = {"v=1": ["batch=2025-05-01", "batch=2025-05-02", "batch=none"]}
    for _ in range(2):
        _append(spark, table, DAYS)
        assert _versions(spark, table) == first
    _append(spark, table, [*DAYS, _shown(2, "p6"), _shown(5, "p7")])
    assert _versions(spark, table) == first | {"v=2": ["batch=2025-05-02", "batch=2025-05-05"]}


def test_more_days_than_files_open_at_once(spark, scratch_dir):
    before = spark.conf.get(incremental.OPEN_FILES)
    days = [_shown(day, f"p{day}", "p0") for day in range(1, 32)]
    _append(spark, f"{scratch_dir}/slices-month", days * 2)
    assert spark.conf.get(incremental.OPEN_FILES) == before


def test_a_day_that_loses_its_impressions_has_an_empty_slice(spark, scratch_dir):
    table = f"{scratch_dir}/slices-emptied"
    _append(spark, table, DAYS)
    _append(spark, table, [*DAYS[2:], _shown(1)])
    _append(spark, table, [_shown(1), _shown(2), _shown(2)])


def test_a_stopped_run_is_taken_up_again(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/slices-stopped"
    marked, mark_done = [], incremental._mark_done

    def stop_at_the_second(*batch):
        marked.append(batch)
        if len(marked) == 2:
            raise KeyboardInterrupt
        mark_done(*batch)

    with monkeypatch.context() as stopping, pytest.raises(KeyboardInterrupt):
        stopping.setattr(incremental, "_mark_done", stop_at_the_second)
        _append(spark, table, DAYS)
    _append(spark, table, DAYS)
    assert _versions(spark, table)["v=2"] == ["batch=2025-05-02", "batch=none"]


def test_slices_in_the_folder_of_the_table_itself_are_kept(spark, scratch_dir):
    table = f"{scratch_dir}/slices-unversioned"
    day = spark.createDataFrame(DAYS[:2], schemas.EVENT)
    staging.impressions(day).write.parquet(f"{table}/batch=2025-05-01")
    store.write_marker(spark, f"{table}/_batches/2025-05-01/rows=2")
    _append(spark, table, DAYS)
    assert _versions(spark, table) == {"v=1": ["batch=2025-05-02", "batch=none"]}
    _append(spark, table, [*DAYS, _shown(1, "p8")])
