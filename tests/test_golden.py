"""A small hand-worked case: 19 made-up events and three campaign versions,
with every expected result worked out by hand. It pins down NULL order, the
ingest-time fallback, case-insensitive names, day boundaries, distinct-event
scoring and NULL keys that group but do not join."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adlytics import schemas
from adlytics.plans import attribution, quality, reports, staging

A, B = "a.example", "b.example"


def _t(month, day, hour=0, minute=0, second=0):
    return dt.datetime(2025, month, day, hour, minute, second)


def _product(pid, brand, name=None):
    return (pid, brand, f"https://shop.example/{pid}", name, None, None)


def _event(eid, name, time, domain, url, did, pvid, ingested=None, **payload):
    data = None
    if payload:
        data = (
            None, payload.get("click"), payload.get("pid"), payload.get("brand"), None,
            payload.get("pname"), None, None, payload.get("mounts"), payload.get("products"),
        )
    context = (ingested, eid, "pub1", domain, url, did, "ua", pvid)
    return (name, time, data, context)


# Made-up events for the test.
EVENTS = [
    _event("e1", "TagLoaded", _t(5, 10, 10), A, "/x", "d1", "pv1"),
    _event("e2", "TagLoaded", _t(5, 10, 10, 5), A, "/y", "d1", "pv1"),
    _event("e3", "TagLoaded", None, A, "/x", "d2", "pv2", ingested=_t(5, 10, 11)),
    _event("e4", "TagLoaded", _t(5, 10, 12), A, None, "d3", "pv3"),
    _event("e5", "TAGLOADED", _t(5, 10, 13), A, "/z", "d3", "pv4"),
    _event("e6", "TagLoaded", _t(5, 10, 14), A, "/z", "d3", None),
    _event("e7", "TagLoaded", _t(5, 10, 15), None, "/n", "d4", "pv5"),
    _event("e8", "Mounts", _t(5, 10, 10, 1), A, "/x", "d1", "pv1",
           mounts=[("i1", 0), ("i2", 1)]),
    _event("e9", "Mounts", _t(5, 10, 10, 2), B, "/m", "d5", "pv6", mounts=[("i3", 0)]),
    _event("e10", "Mounts", _t(5, 10, 15, 1), None, "/n", "d4", "pv5", mounts=[("i4", 0)]),
    _event("e11", "ProductImpressions", _t(5, 12, 23, 59, 59), A, "/x", "d1", "pv1",
           products=[_product("p2", "b1"), _product("p2", "b1"), _product("p1", "b1")]),
    _event("e12", "ProductImpressions", _t(5, 13), A, "/x", "d2", "pv2",
           products=[_product("p2", "b1")]),
    _event("e13", "ProductImpressions", _t(5, 9, 9), A, "/x", None, "pv7",
           products=[_product("p3", "b2")]),
    _event("e14", "ProductImpressions", _t(5, 13, 9), A, "/x", "d9", "pv8", products=[]),
    _event("e15", "ProductClick", _t(5, 20, 8), A, "/x", "d1", "pv1",
           pid="p1", brand="b1", pname="Lamp", click="c1"),
    _event("e16", "ProductClick", _t(5, 14), A, "/x", "d1", "pv1",
           pid="p1", brand="b1", pname="Lamp", click="c2"),
    _event("e17", "ProductClick", _t(5, 13, 23, 59, 59), A, "/x", "d1", "pv1",
           pid="p2", brand="b1", pname="Rug"),
    _event("e18", "ProductClick", _t(5, 15, 12), A, "/x", "d1", "pv1",
           pid="p1", brand="b1", pname="Lamp v2"),
    _event("e19", "Heartbeat", _t(5, 30), A, "/x", "d1", "pv9"),
]

OPEN_END = dt.date(9999, 12, 31)
# Made-up campaign versions for the test.
CAMPAIGNS = [
    (1, "Alpha", "b1", "CPC", 0.5, None, None, "Co", "co.example",
     dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 5, 12), False),
    (1, "Alpha", "b1", "CPC", 0.5, None, None, "Co", "co.example",
     dt.date(2025, 4, 1), dt.date(2025, 5, 13), OPEN_END, True),
    (2, "Beta", "b2", "CPM", None, 2.0, None, "Co", "co.example",
     dt.date(2025, 4, 1), dt.date(2025, 5, 10), OPEN_END, True),
]


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, schemas.EVENT)


@pytest.fixture
def campaigns(spark):
    return spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGN_SEED)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_sizes(events):
    assert staging.tagloads(events).count() == 5
    assert staging.mounts(events).count() == 4
    assert staging.impressions(events).count() == 5
    assert staging.clicks(events).count() == 4


def test_top_articles(events):
    tagloads = staging.tagloads(events)
    assert _rows(reports.top_articles_by_domain(tagloads)) == Counter(
        [(A, "/x", 2), (A, "/z", 1), (A, None, 1), (None, "/n", 1)])
    assert _rows(reports.top_articles_by_domain(tagloads, k=2)) == Counter(
        [(A, "/x", 2), (A, "/z", 1), (None, "/n", 1)])


def test_top_clicked_products_of_the_final_week(events):
    clicks = staging.clicks(events)
    assert _rows(reports.top_clicked_products_final_week(clicks)) == Counter(
        [("b1", "p1", "Lamp", 2), ("b1", "p1", "Lamp v2", 1)])
    bounds = reports.click_final_week_bounds(clicks).first()
    assert (bounds["min_day"], bounds["max_day"]) == (dt.date(2025, 5, 14), dt.date(2025, 5, 20))


def test_top_product_per_campaign_counts_distinct_events(events, campaigns):
    top = attribution.top_product_per_campaign(staging.impressions(events), campaigns)
    assert _rows(top) == Counter([
        (1, "Alpha", dt.date(2025, 5, 1), "b1", "p1", 1),
        (1, "Alpha", dt.date(2025, 5, 13), "b1", "p2", 1),
    ])


def test_fill_rate_keeps_both_null_domain_rows(events):
    fill = reports.fill_rate_by_domain(staging.mounts(events), staging.tagloads(events))
    assert _rows(fill) == Counter(
        [(A, 2, 4, 0.5), (B, 1, 0, 0.0), (None, 1, 0, 0.0), (None, 0, 1, 0.0)])


def test_advertised_reach(events):
    assert reports.advertised_reach(staging.impressions(events)).first()[0] == 2


def test_duplicate_click_ids_group_nulls(events):
    clicks = staging.clicks(events)
    assert _rows(quality.duplicate_click_ids(clicks)) == Counter([(None, 2)])
    assert quality.C.repeated_values(clicks, ["click_id"]).count() == 0
