"""Slices of streamed state: merged as they add up, and each batch counted once."""

from __future__ import annotations

from collections import Counter

import pytest

from adlytics import schemas
from adlytics.plans import staging
from adlytics.streaming import events as streams


def _batch(spark, number):
    rows = [("a", 1), (None, number), (f"c{number % 7}", 2)]
    return spark.createDataFrame(rows, "click_id string, c long").coalesce(1)


def _totals(spark, table):
    found = Counter()
    for row in streams.partial_state(spark, table, "click_id_counts", _batch(spark, 0)).collect():
        found[row.click_id] += row.c
    return found


def test_few_slices_are_read_after_many_batches(spark, scratch_dir):
    expected, most = Counter(), 0
    for number in range(112):
        streams.store_slice(_batch(spark, number), scratch_dir, "click_id_counts", number)
        expected.update({"a": 1, None: number, f"c{number % 7}": 2})
        most = max(most, len(streams.slices_in_force(spark, scratch_dir, "click_id_counts")))
        if number in (8, 9, 99, 100, 111):
            assert _totals(spark, scratch_dir) == expected
    assert most == 18
    assert len(streams.slices_in_force(spark, scratch_dir, "click_id_counts")) == 4
    # The last batch again, as after a stop.
    streams.store_slice(_batch(spark, 111), scratch_dir, "click_id_counts", 111)
    assert _totals(spark, scratch_dir) == expected


def test_a_missing_slice_is_not_merged_over(spark, scratch_dir):
    for number in [*range(3), *range(4, 12)]:
        streams.store_slice(_batch(spark, number), scratch_dir, "click_id_counts", number)
    assert len(streams.slices_in_force(spark, scratch_dir, "click_id_counts")) == 11
    assert _totals(spark, scratch_dir)["a"] == 11


def test_devices_are_merged_as_a_set(spark, scratch_dir):
    for number in range(10):
        devices = spark.createDataFrame([("d1",), (f"e{number // 5}",)], "did string").coalesce(1)
        streams.store_slice(devices, scratch_dir, "devices", number)
    state = streams.partial_state(spark, scratch_dir, "devices", spark.createDataFrame([], "did string"))
    assert sorted(row.did for row in state.collect()) == ["d1", "e0", "e1"]


def _event(name, **payload):
    """An event made up for the test."""
    data = tuple(payload.get(f.name) for f in schemas.EVENT_DATA)
    return (name, None, data, (None, "e1", "pub1", "a.example", "/a", "d1", "ua", "p1"))


def _products(*brands):
    return [brand and (None, brand, None, "name", None, None) for brand in brands]


def test_only_the_named_fields_are_kept_and_read(spark, scratch_dir):
    rows = [_event("ProductImpressions", products=_products("b1", None)), _event("x", products=[]), ("y", None, None, None)]
    spark.createDataFrame(rows, schemas.EVENT).write.parquet(f"{scratch_dir}/events")
    events = spark.read.schema(schemas.EVENT).parquet(f"{scratch_dir}/events")
    kept = staging.only_fields(events, {"event_name", "event_data.products.brand_id", "event_context.did"})
    assert kept.schema.simpleString() == schemas.EVENT.simpleString()
    found = {row.event_name: row for row in kept.collect()}
    assert [tuple(p) for p in found["ProductImpressions"].event_data.products] == [
        (None, "b1", None, None, None, None), (None,) * 6]
    assert found["x"].event_data.products == [] and found["y"].event_data.products is None
    assert found["x"].event_context.did == "d1" and found["x"].event_context.url is None
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_name:string,event_data:struct<products:array<struct<brand_id:string>>>,event_context" in plan


@pytest.mark.parametrize("report", [
    streams.stream_advertised_reach,
    streams.stream_duplicate_click_ids,
    streams.stream_fill_rate,
    streams.stream_tagloads,
    streams.stream_top_articles,
    lambda *places: streams.stream_top_clicked(*places, None),
])
def test_streamed_events_are_not_cached_whole(spark, scratch_dir, monkeypatch, report):
    cached, kind = [], type(spark.range(0))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda self, *level: cached.append(self.columns) or persist(self, *level))
    rows = [_event("TagLoaded"), _event("ProductClick", click_id="c1", brand_id="b1"), _event("ProductClick", click_id="c1"),
            _event("ProductImpressions", products=_products("b1"))]
    spark.createDataFrame(rows, schemas.EVENT).write.parquet(f"{scratch_dir}/events")
    report(spark, f"{scratch_dir}/events", f"{scratch_dir}/table").collect()
    assert not [columns for columns in cached if "event_data" in columns]
