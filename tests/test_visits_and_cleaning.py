"""Visits at the edge of a pause, joins by period against a brute-force version, and what cleaning sets aside."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from adlytics import jobs, schemas
from adlytics.operators.joins import interval_join_by_period
from adlytics.plans import cleaning, quality, visits
from adlytics.plans.attribution import frequency_by_campaign
from adlytics.sources import tables
from tests.conftest import data_dir

NOON = dt.datetime(2026, 3, 2, 12)


def _event(name, minutes, eid, pvid="p", did="d"):
    at = None if minutes is None else NOON + dt.timedelta(minutes=minutes)
    return (name, at, None, (None, eid, "pub", "a.example", "/a", did, "ua", pvid))


def test_a_pause_of_exactly_the_limit_continues_a_visit(spark):
    # Made-up events: two chains of 30-minute steps, cut by one microsecond more.
    late = 60 + 30 + 1e-6 / 60
    events = [_event("TagLoaded", 0, "1"), _event("ProductClick", 30, "2", "q"), _event("ProductClick", 30, "2", "q"),
              _event("Heartbeat", 60, None, None), _event(None, late, "4"), _event("TagLoaded", None, "5"),
              _event("TagLoaded", 1, "6", did=None)]
    found = visits.group_into_visits(spark.createDataFrame(events, schemas.EVENT)).orderBy("started_at").collect()
    assert [tuple(row)[3:] for row in found] == [(2, 1, 2, 1), (1, 1, 1, 0)]
    assert [row.ended_at - row.started_at for row in found] == [dt.timedelta(hours=1), dt.timedelta(0)]


def test_no_events_no_visits(spark):
    assert visits.group_into_visits(spark.createDataFrame([], schemas.EVENT)).count() == 0


def _day(number):
    return None if number is None else dt.date(2026, 1, 1) + dt.timedelta(number)


def test_join_by_period_equals_comparing_all(spark):
    dice = random.Random(5)
    days = [None, *range(-3, 90)]
    facts = [(n, dice.choice(["a", "a", "a", "b", None]), _day(dice.choice(days))) for n in range(300)]
    versions = [(n, dice.choice(["a", "b", "c", None]), _day(dice.choice(days)), _day(dice.choice(days))) for n in range(60)]
    versions += [(60, "a", dt.date(1900, 1, 1), dt.date(9999, 12, 31)), (61, "b", _day(80), dt.date(9999, 12, 31))]
    left = spark.createDataFrame(facts, "fact int, brand string, day date")
    right = spark.createDataFrame(versions, "version int, brand string, since date, until date")
    expected = sorted((f, v) for f, brand, day in facts for v, own, since, until in versions
                      if None not in (brand, day, since, until) and brand == own and since <= day <= until)
    for period_days in (1, 7, 1000):
        joined = interval_join_by_period(left, right, "brand", "day", "since", "until", period_days)
        assert sorted(map(tuple, joined.select("fact", "version").collect())) == expected
    assert interval_join_by_period(left.limit(0), right, "brand", "day", "since", "until").count() == 0


def test_period_is_part_of_the_join_key(spark):
    shown = spark.createDataFrame([], "event_created_at timestamp, brand_id string, did string, eid string")
    campaigns = tables.read_campaigns(spark, f"{data_dir()}/sf0.001/campaign_versions.parquet")
    plan = frequency_by_campaign(shown, campaigns)._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "brand_id" in join and "_period" in join


def test_clean_tables_pass_all_checks_and_stay_the_same(spark):
    root = f"{data_dir()}/odd"
    brands = tables.read_brands(spark, f"{root}/brands.parquet")
    products, campaigns = jobs.clean_product_catalogue(spark, root), jobs.clean_campaign_history(spark, root)
    clean = {"products": products, "campaigns": campaigns, "brands": brands}
    report = quality.quality_report(spark, clean, {"products", "campaigns"}).collect()
    assert len(report) > 10 and not [row for row in report if row.status == "error"]
    for table, check in ((products, cleaning.check_products), (campaigns, cleaning.check_campaigns)):
        assert table.count() > 0
        assert cleaning.set_aside(check(table, brands)).count() == 0


def test_rows_set_aside_name_every_check(spark):
    row = ("1", "b", "s", "Name", "https://a.example/1", None, 2.0, None, dt.date(2026, 1, 1))
    # Made-up faults: a second price for the same product, and a row that breaks several rules.
    rows = [row, row, (*row[:6], 3.0, *row[7:]), ("2", "x", None, " ", "ftp://a", None, 0.0, None, row[8]),
            ("3", "b", "t", *row[3:])]
    products = spark.createDataFrame(rows, tables.read_products(spark, f"{data_dir()}/odd/products.parquet").schema)
    checked = cleaning.check_products(products, spark.createDataFrame([("b", "Brand")], "id string, name string"))
    found = {(r.id, r.price): r.broken for r in checked.collect()}
    shared = ["product_unique_id", "product_unique_sku"]
    assert found == {
        ("1", 2.0): shared, ("1", 3.0): shared, ("3", 2.0): [],
        ("2", 0.0): ["product_required_fields", "product_brand_exists", "product_prices", "product_blank_text", "product_urls"]}
    assert cleaning.passing(checked).select(F.col("id")).collect() == [("3",)]
