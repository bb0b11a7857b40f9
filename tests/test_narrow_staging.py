"""The narrow staging builders give the same rows as the full facts they
stand in for, on edge rows and on the table copy with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.plans import reports, staging
from adlytics.sources import landing
from tests.conftest import data_dir
from tests.helpers import diff, rows_of_spark


def _edge_events(spark):
    """Made-up events for the test: lists that are NULL, empty, hold a NULL
    element or repeat a product, and names in odd case."""
    t = dt.datetime(2026, 3, 2, 10, 0)
    ctx = (None, "e1", "p", "a.com", "/x", "d1", "ua", "pv1")
    product = ("p1", "b1", "u", "n", None, "i")
    rows = [
        ("ProductImpressions", t, (None,) * 8 + (None, [product, None, product]), ctx),
        ("productimpressions", None, (None,) * 8 + (None, []), ctx),
        ("PRODUCTIMPRESSIONS", t, (None,) * 8 + (None, None), None),
        ("ProductImpressions", t, None, ctx),
        ("Mounts", t, (None,) * 8 + ([("i1", 1), None], None), ctx),
        ("mounts", t, (None,) * 8 + ([], None), ctx),
        ("Mounts", t, (None,) * 8 + (None, None), ctx),
        ("Mounts", t, (None,) * 8 + ([("i2", 2)], None), None),
    ]
    return spark.createDataFrame(rows, schemas.EVENT)


def _sources(spark):
    yield _edge_events(spark)
    yield landing.read_events(spark, f"{data_dir()}/odd/ad_events.parquet")


@pytest.mark.parametrize("source", [0, 1])
def test_impression_keys_match_the_impression_fact(spark, source):
    events = list(_sources(spark))[source]
    fields, ctx = ("product_id", "brand_id"), ("eid", "did")
    full = staging.impressions(events).select("event_created_at", *ctx, "image_id", *fields)
    narrow = staging.impression_keys(events, fields, ctx, ("image_id",))
    assert narrow.columns == full.columns
    got, want = rows_of_spark(narrow), rows_of_spark(full)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("source", [0, 1])
def test_mount_sizes_sum_to_mount_fact_counts(spark, source):
    events = list(_sources(spark))[source]
    want = rows_of_spark(reports.domain_counts(staging.mounts(events), "mounts"))
    got = rows_of_spark(reports.domain_mount_totals(staging.mount_sizes(events)))
    assert got == want, diff(got, want)


def test_tagload_prefix_carry_picks_the_same_values(spark):
    events = landing.read_events(spark, f"{data_dir()}/odd/ad_events.parquet")
    full = staging.tagloads(events).select("pvid", "domain", "url", "tagload_at")
    narrow = staging.tagloads(events, carry=2)
    got, want = rows_of_spark(narrow), rows_of_spark(full)
    assert got == want, diff(got, want)
    assert narrow.where(F.col("pvid").isNull()).count() == 0
