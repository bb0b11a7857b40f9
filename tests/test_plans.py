"""Laws of the report plans and the shape of their physical plans.

Replaying every event (each row twice) must leave page views, campaign
attribution and reach unchanged and double click and mount counts. No plan
may evaluate Python row by row or pair rows by a cartesian product.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlytics.plans import attribution, quality, reports, staging
from adlytics.sources import event_lines, landing, tables
from tests.conftest import data_dir
from tests.helpers import diff, rows_of_spark

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _inputs(spark, folder="odd"):
    root = f"{data_dir()}/{folder}"
    events = landing.read_events(spark, f"{root}/ad_events.parquet")
    campaigns = tables.read_campaigns(spark, f"{root}/campaign_versions.parquet")
    products = tables.read_products(spark, f"{root}/products.parquet")
    return events, campaigns, products


def _same(a, b):
    got, want = rows_of_spark(a), rows_of_spark(b)
    assert got == want, diff(got, want)


def test_replayed_events_change_no_distinct_measure(spark):
    events, campaigns, _ = _inputs(spark)
    replayed = events.unionByName(events)
    _same(reports.top_articles_by_domain(staging.tagloads(replayed)),
          reports.top_articles_by_domain(staging.tagloads(events)))
    _same(attribution.top_product_per_campaign(staging.impressions(replayed), campaigns),
          attribution.top_product_per_campaign(staging.impressions(events), campaigns))
    _same(reports.advertised_reach(staging.impressions(replayed)),
          reports.advertised_reach(staging.impressions(events)))


def test_replayed_events_double_clicks_and_mounts(spark):
    events, _, _ = _inputs(spark)
    replayed = events.unionByName(events)
    once = reports.final_week_product_clicks(staging.clicks(events))
    doubled = once.withColumn("clicks", (F.col("clicks") * 2).cast("long"))
    _same(reports.final_week_product_clicks(staging.clicks(replayed)), doubled)
    fill_once = reports.fill_rate_by_domain(staging.mounts(events), staging.tagloads(events))
    fill_twice = reports.fill_rate_by_domain(staging.mounts(replayed), staging.tagloads(replayed))
    # NULL domains do not join, so a NULL domain may have two rows; compare
    # (domain, mounts, page views) as a multiset.
    want = Counter((r["domain"], 2 * r["mounts"], r["tagloads"]) for r in fill_once.collect())
    got = Counter((r["domain"], r["mounts"], r["tagloads"]) for r in fill_twice.collect())
    assert got == want


def _plans(spark):
    events, campaigns, products = _inputs(spark, "sf0.001")
    lines = spark.read.parquet(f"{data_dir()}/sf0.001/event_lines.parquet")
    checks = {
        "event_base": staging.event_base(events),
        "tagloads": staging.tagloads(events),
        "impressions": staging.impressions(events),
        "clicks": staging.clicks(events),
        "products": products,
        "campaigns": campaigns,
        "brands": tables.read_brands(spark, f"{data_dir()}/sf0.001/brands.parquet"),
    }
    return {
        "tagloads": staging.tagloads(events),
        "page_views_from_any_event": staging.page_views_from_any_event(events),
        "mounts": staging.mounts(events),
        "impressions": staging.impressions(events),
        "clicks": staging.clicks(events),
        "documents": staging.event_documents(events),
        "parsed_lines": event_lines.parse_lines(lines.select("source_file", "line")),
        "top_articles": reports.top_articles_by_domain(staging.tagloads(events)),
        "top_clicked": reports.top_clicked_products_final_week(staging.clicks(events), products),
        "fill_rate": reports.fill_rate_by_domain(staging.mounts(events), staging.tagloads(events)),
        "reach": reports.reach_by_brand(staging.impressions(events)),
        "attribution": attribution.attribute_impressions(staging.impressions(events), campaigns),
        "top_product": attribution.top_product_per_campaign(staging.impressions(events), campaigns),
        "campaign_reach": attribution.reach_by_campaign_version(staging.impressions(events),
                                                                campaigns),
        "quality_report": quality.quality_report(spark, checks),
    }


@pytest.mark.parametrize("name", sorted(
    ["tagloads", "page_views_from_any_event", "mounts", "impressions", "clicks", "documents",
     "parsed_lines", "top_articles", "top_clicked", "fill_rate", "reach", "attribution",
     "top_product", "campaign_reach", "quality_report"]))
def test_plan_has_no_python_rows_or_cartesian_product(spark, name):
    plan = _plans(spark)[name]._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan]
