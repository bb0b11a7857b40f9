"""Events stored by type and day: nothing is lost, loads may repeat, and reports read only their slices."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.functions.json import to_json_text
from adlytics.plans import reports, staging
from adlytics.sources import event_slices as slices
from adlytics.sources.landing import read_events
from tests.conftest import data_dir
from tests.helpers import rows_of_spark

SHOWN = ("event_type", "event_day", "rows", "first_event_at", "last_event_at")


def event(name, created, received, click="c"):
    """A made-up event of which only the name, the times and the click id matter."""
    at = lambda day: None if day is None else dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
    data = {field.name: None for field in schemas.EVENT_DATA.fields} | {"click_id": click}
    context = {field.name: None for field in schemas.EVENT_CONTEXT.fields} | {"ingested_at": at(received)}
    return name, at(created), data, context


def frame(spark, *events):
    return spark.createDataFrame(list(events), schemas.EVENT)


def contents(events):
    row = F.struct(*[field.name for field in schemas.EVENT.fields])
    return rows_of_spark(events.select(to_json_text(row, keep_nulls=True)))


def everything(spark, table):
    return contents(slices._read(spark, table, slices.list_slices(spark, table).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_by_day_of_ingestion_store_all_events_once(spark, scratch_dir, folder):
    events = read_events(spark, f"{data_dir()}/{folder}/ad_events.parquet")
    whole = slices.store_events(events, f"{scratch_dir}/whole").select(*SHOWN)
    received = F.to_date("event_context.ingested_at")
    middle = events.agg(F.percentile_approx(received.cast("timestamp").cast("long"), 0.5)).first()[0]
    early = F.coalesce(received.cast("timestamp").cast("long") < middle, F.lit(False))
    for part in (events.where(early), events.where(~early), events.where(early)):
        parts = slices.store_events(part, f"{scratch_dir}/parts")
    assert rows_of_spark(parts.select(*SHOWN)) == rows_of_spark(whole)
    assert everything(spark, f"{scratch_dir}/parts") == everything(spark, f"{scratch_dir}/whole") == contents(events)


def test_odd_names_and_missing_times_have_slices_of_their_own(spark, scratch_dir):
    names = [None, "", "-", "null", "Click", "click ", "CLICK", "a/b=c%20", "é" * 300]
    stored = slices.store_events(frame(spark, *(event(name, None, None) for name in names)), scratch_dir)
    found = {row.event_type: (row.rows, row.event_day, row.first_event_at) for row in stored.collect()}
    assert found == {name and name.lower(): (2 if name in ("Click", "CLICK") else 1, None, None) for name in names}
    for name in names[1:]:
        assert slices.read_events_of(spark, scratch_dir, name.lower()).count() == found[name.lower()][0]


def test_a_load_changes_only_its_slices_and_keeps_their_files_few(spark, scratch_dir):
    slices.store_events(frame(spark, event("click", 1, 1), event("view", 1, 1), event("click", 2, 2)), scratch_dir)
    before = {(row.event_type, row.event_day.day): row.load for row in slices.list_slices(spark, scratch_dir).collect()}
    for day in range(3, 7):
        slices.store_events(frame(spark, event("click", 1, day), event("click", 1, day)), scratch_dir)
    after = {(row.event_type, row.event_day.day): row for row in slices.list_slices(spark, scratch_dir).collect()}
    assert {key for key in before if after[key].load != before[key]} == {("click", 1)}
    assert after["click", 1].rows == 9
    late = slices.read_events_of(spark, scratch_dir, "click", dt.date(2025, 3, 1), dt.date(2025, 3, 1))
    assert late.count() == 9 and len(late.inputFiles()) == 1


def test_a_day_loaded_again_replaces_what_it_brought(spark, scratch_dir):
    slices.store_events(frame(spark, event("click", 1, 1), event("click", 2, 2, "old"), event("view", 2, 2)), scratch_dir)
    slices.store_events(frame(spark, event("click", 1, 2, "new")), scratch_dir)
    left = slices.list_slices(spark, scratch_dir).select("event_type", F.day("event_day"), "rows")
    assert [tuple(row) for row in left.collect()] == [("click", 1, 2)]


def test_nothing_stored_and_empty_loads(spark, scratch_dir):
    assert slices.read_final_days(spark, scratch_dir, "click").count() == 0
    assert slices.store_events(frame(spark), scratch_dir).count() == 0
    slices.store_events(frame(spark, event("click", 1, 1)), scratch_dir)
    assert slices.store_events(frame(spark), scratch_dir).count() == 1


def test_final_week_report_reads_seven_days_of_clicks(spark, scratch_dir):
    events = read_events(spark, f"{data_dir()}/sf0.001/ad_events.parquet")
    slices.store_events(events, scratch_dir)
    week = slices.read_final_days(spark, scratch_dir, "productclick")
    report = reports.top_clicked_products_final_week(staging.clicks(week))
    opened = {re.search(r"type_key=(\w+)/day_key=([\d-]+)/", path).groups() for path in report.inputFiles()}
    latest = staging.clicks(events).agg(F.to_date(F.max("event_created_at"))).first()[0]
    assert opened <= {("productclick", str(latest - dt.timedelta(days))) for days in range(7)}
    assert rows_of_spark(report) == rows_of_spark(reports.top_clicked_products_final_week(staging.clicks(events)))
