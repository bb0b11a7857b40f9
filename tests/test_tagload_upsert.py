"""The day-partitioned page-view upsert: each merge rewrites only the days it
touches, a pvid seen earlier moves to its earlier day, and the stored fact
always equals a rebuild from all events merged so far."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adlytics import schemas
from adlytics.plans import incremental, staging
from adlytics.sources import store


def _t(day, hour=0):
    return dt.datetime(2025, 5, day, hour)


def _tagload(eid, time, pvid, url="/a"):
    return ("TagLoaded", time, None, (None, eid, "pub1", "a.example", url, "d1", "ua", pvid))


def _rows(df):
    return Counter(tuple(r) for r in df.select(*schemas.TAGLOADS_COLUMNS).collect())


def _versions_days(spark, table):
    days = []
    for number in store.committed_versions(spark, table):
        days.append(store.list_names(spark, f"{table}/v={number}/replaced"))
    return days


def test_upsert_rewrites_only_touched_days(spark, scratch_dir):
    table = f"{scratch_dir}/upsert-tagloads"
    # Made-up page views for the test.
    first = [_tagload("e1", _t(1), "p1"), _tagload("e2", _t(2), "p2"),
             _tagload("e3", _t(3), "p3"), _tagload("e4", None, "p4")]
    second = [
        _tagload("e5", _t(1, 5), "p1", "/later"),    # later than the stored row: no change
        _tagload("e6", _t(1, 2), "p3", "/earlier"),  # earlier: p3 moves from day 3 to day 1
        _tagload("e7", _t(4), "p5"),                 # new pvid on a new day
    ]
    incremental.upsert_tagloads(spark, spark.createDataFrame(first, schemas.EVENT), table)
    incremental.upsert_tagloads(spark, spark.createDataFrame(second, schemas.EVENT), table)

    assert _versions_days(spark, table) == [
        ["2025-05-01", "2025-05-02", "2025-05-03", "none"],
        ["2025-05-01", "2025-05-03", "2025-05-04"],
    ]
    stored = incremental.stored_tagloads(spark, table)
    everything = spark.createDataFrame(first + second, schemas.EVENT)
    assert _rows(stored) == _rows(staging.tagloads(everything))
    assert sorted(stored.where("pvid = 'p3'").select("url").collect()) == [("/earlier",)]

    # Emptied day 3 stays empty; a rerun of the second batch changes nothing.
    incremental.upsert_tagloads(spark, spark.createDataFrame(second, schemas.EVENT), table)
    assert _rows(incremental.stored_tagloads(spark, table)) == _rows(staging.tagloads(everything))
    assert "2025-05-03" not in store.partition_folders(spark, table, incremental.LOAD_DAY)


def test_empty_table_reads_as_empty_fact(spark, scratch_dir):
    table = f"{scratch_dir}/upsert-none"
    incremental.upsert_tagloads(spark, spark.createDataFrame([], schemas.EVENT), table)
    stored = incremental.stored_tagloads(spark, table)
    assert stored.columns == schemas.TAGLOADS_COLUMNS
    assert stored.count() == 0


def test_finding_the_current_days_does_not_look_through_old_versions(spark, scratch_dir, monkeypatch):
    table, listed, list_names = f"{scratch_dir}/upsert-many", [], store.list_names
    monkeypatch.setattr(store, "list_names", lambda spark, path: listed.append(path) or list_names(spark, path))
    looks = []
    for day in range(1, 5):
        page_view = [_tagload("e", _t(day), f"p{day}")]  # made up for the test
        incremental.upsert_tagloads(spark, spark.createDataFrame(page_view, schemas.EVENT), table)
        listed.clear()
        assert len(store.partition_folders(spark, table, incremental.LOAD_DAY)) == day
        looks.append(len(listed))
    assert looks == [1, 1, 1, 1]


def test_days_are_found_in_tables_without_a_list_of_them(spark, scratch_dir):
    table = f"{scratch_dir}/upsert-unlisted"
    for rows in ([_tagload("e1", _t(2), "p1"), _tagload("e2", _t(3), "p2")], [_tagload("e3", _t(1), "p1")]):
        incremental.upsert_tagloads(spark, spark.createDataFrame(rows, schemas.EVENT), table)
    expected = store.partition_folders(spark, table, incremental.LOAD_DAY)
    assert sorted(expected) == ["2025-05-01", "2025-05-03"]
    for number in (1, 2):
        store.write_marker(spark, f"{table}/v={number}/_COMMITTED")
    assert store.partition_folders(spark, table, incremental.LOAD_DAY) == expected


def _received(day, *event):
    """A page view that was received on this day of May, or at an unknown time."""
    name, time, data, context = _tagload(*event)
    return name, time, data, (day and _t(day, 12), *context[1:])


def test_all_days_not_yet_merged_are_merged_at_once(spark, scratch_dir):
    table = f"{scratch_dir}/daily-tagloads"
    # Made-up page views for the test: repeated, without an id, without a time, and not page views.
    events = [
        _received(1, "e1", _t(1), "p1"), _received(1, "e1", _t(1), "p1"), _received(1, "e2", _t(1), None),
        _received(2, "e3", _t(2), "p2", "/later"), _received(3, "e4", _t(1, 3), "p2", "/earlier"),
        _received(3, "e5", _t(3), "p1", "/later"), _received(None, "e6", None, "p3"),
        _received(None, "e7", _t(2), "p4"), ("Other", *_received(5, "e8", _t(5), "p5")[1:]),
    ]
    for late, versions in (([], 1), ([], 1), ([_received(2, "e9", _t(1), "p4", "/late")], 2)):
        events += late
        frame = spark.createDataFrame(events, schemas.EVENT)
        merged = incremental.merge_tagloads_daily(spark, frame, table)
        assert _rows(merged) == _rows(staging.tagloads(frame))
        assert len(store.committed_versions(spark, table)) == versions


def test_days_without_page_views_merge_to_an_empty_fact(spark, scratch_dir):
    table = f"{scratch_dir}/daily-none"
    others = [("Other", *_received(day, "e1", _t(1), "p1")[1:]) for day in (1, 2)]  # made up for the test
    merged = incremental.merge_tagloads_daily(spark, spark.createDataFrame(others, schemas.EVENT), table)
    assert merged.columns == schemas.TAGLOADS_COLUMNS
    assert merged.count() == 0


def test_a_stopped_merge_is_taken_up_again(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/daily-stopped"
    page_views = [_received(day, f"e{day}", _t(day), f"p{day}") for day in (1, 2, 3)]  # made up for the test
    events = spark.createDataFrame(page_views, schemas.EVENT)
    marked, mark_done = [], incremental._mark_done

    def stop_at_the_second(*batch):
        marked.append(batch)
        if len(marked) == 2:
            raise KeyboardInterrupt
        mark_done(*batch)

    with monkeypatch.context() as stopping, pytest.raises(KeyboardInterrupt):
        stopping.setattr(incremental, "_mark_done", stop_at_the_second)
        incremental.merge_tagloads_daily(spark, events, table)
    merged = incremental.merge_tagloads_daily(spark, events, table)
    assert _rows(merged) == _rows(staging.tagloads(events))
    assert _versions_days(spark, table)[1] == ["2025-05-02", "2025-05-03"]


def test_page_views_of_new_days_are_reduced_only_once(spark, scratch_dir, monkeypatch):
    table, reduced, first_tagloads = f"{scratch_dir}/upsert-new-days", [], incremental.first_tagloads
    monkeypatch.setattr(incremental, "first_tagloads", lambda rows: reduced.append(rows) or first_tagloads(rows))
    everything = []
    # Made-up page views for the test: a first load, a new day, and a repeated page view.
    for times, rows in ((1, [_tagload("e1", _t(1), "p1"), _tagload("e2", _t(1, 2), "p1"), _tagload("e3", None, "p2")]),
                        (1, [_tagload("e4", _t(2), "p3"), _tagload("e4", _t(2), "p3")]),
                        (2, [_tagload("e5", _t(3), "p1", "/later")])):
        everything += rows
        reduced.clear()
        incremental.upsert_tagloads(spark, spark.createDataFrame(rows, schemas.EVENT), table)
        assert len(reduced) == times
        assert _rows(incremental.stored_tagloads(spark, table)) == _rows(
            staging.tagloads(spark.createDataFrame(everything, schemas.EVENT)))
