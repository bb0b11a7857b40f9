"""Queries without a SQL statement, checked against brute-force versions,
their exact counterparts or their own laws."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlytics import jobs
from adlytics.plans import quality
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_contiguity_matches_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    versions = spark.read.parquet(f"{root}/campaign_versions.parquet").select(
        "id", "valid_from", "valid_to").collect()
    by_id = defaultdict(list)
    for v in versions:
        by_id[v["id"]].append(v)
    # Ids with two versions starting the same day have an open order; leave them out.
    open_ids = {i for i, vs in by_id.items()
                if len({v["valid_from"] for v in vs}) < len(vs)}
    want = set()
    for i, vs in by_id.items():
        if i in open_ids:
            continue
        ordered = sorted(vs, key=lambda v: (v["valid_from"] is None, v["valid_from"] or dt.date.min))
        for before, after in zip(ordered, ordered[1:]):
            prev_end = before["valid_to"]
            if prev_end is None:
                continue
            start = after["valid_from"]
            # A NULL start cannot be compared and passes.
            if start is not None and (start - prev_end).days != 1:
                want.add((i, start, prev_end))
    got = {tuple(r) for r in jobs.check_campaign_history_contiguous(spark, root).collect()
           if r["id"] not in open_ids}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_reach_is_within_five_percent(spark, folder):
    root = f"{data_dir()}/{folder}"
    exact = jobs.advertised_reach(spark, root).first()[0]
    approx = jobs.approx_advertised_reach(spark, root).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    exact_by_brand = {r["brand_id"]: r["reach"] for r in jobs.reach_by_brand(spark, root).collect()}
    approx_by_brand = {r["brand_id"]: r["reach"]
                       for r in jobs.approx_reach_by_brand(spark, root).collect()}
    assert set(approx_by_brand) == set(exact_by_brand)
    for brand, value in exact_by_brand.items():
        assert abs(approx_by_brand[brand] - value) <= 0.05 * value


def test_event_base_keeps_every_row_and_falls_back_to_ingest_time(spark):
    root = f"{data_dir()}/odd"
    raw = spark.read.parquet(f"{root}/ad_events.parquet")
    base = jobs.stage_event_base(spark, root)
    assert base.count() == raw.count()
    untimed_raw = raw.where(F.col("event_created_at").isNull()
                            & F.col("event_context.ingested_at").isNull()).count()
    assert base.where(F.col("event_created_at").isNull()).count() == untimed_raw
    for row in base.where(F.col("event_context").isNotNull()).limit(300).collect():
        context = json.loads(row["event_context"])
        assert context.get("pvid") == row["pvid"] and context.get("did") == row["did"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimensions_keep_every_seed_row_with_declared_types(spark, folder):
    root = f"{data_dir()}/{folder}"
    for job, seed in ((jobs.build_product_dimension, "products"),
                      (jobs.build_campaign_dimension, "campaign_versions")):
        dim = job(spark, root)
        source = spark.read.parquet(f"{root}/{seed}.parquet")
        assert dim.count() == source.count()
        assert dim.exceptAll(source.select(*dim.columns)).count() == 0
    campaign_types = dict(jobs.build_campaign_dimension(spark, root).dtypes)
    assert campaign_types["valid_to"] == "date" and campaign_types["id"] == "bigint"
    assert jobs.check_seed_column_types(spark, root).count() == 0


def test_quality_report_counts_what_each_check_returns(spark):
    root = f"{data_dir()}/odd"
    report = {r["check"]: r for r in jobs.quality_report(spark, root).collect()}
    declared = quality.declared_checks(spark)
    assert set(report) == {c.name for c in declared}
    for check in declared:
        row = report[check.name]
        query = getattr(jobs, check.name, None) or getattr(jobs, f"check_{check.name}")
        assert row["failures"] == query(spark, root).count(), check.name
        assert row["severity"] == check.severity
        assert row["status"] == ("pass" if row["failures"] == 0 else check.severity)


def test_full_build_logs_tables_checks_and_skips_after_errors(spark):
    root = f"{data_dir()}/odd"
    log = jobs.full_build(spark, root).collect()
    steps = {r["step"]: r for r in log}
    assert steps["raw_events"]["status"] == "built"
    assert steps["raw_events"]["rows"] == spark.read.parquet(f"{root}/ad_events.parquet").count()
    errors = {r["step"] for r in log if r["kind"] == "check" and r["status"] == "error"}
    assert errors, "the odd-rows copy breaks error-level checks"
    assert steps["top_articles_by_domain"]["status"] == "skipped"
    assert [r["step_no"] for r in log] == list(range(1, len(log) + 1))
