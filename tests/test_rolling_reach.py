"""Reach over periods, estimated from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlytics import jobs
from adlytics.plans import rolling_reach, staging
from adlytics.sources.landing import read_events
from tests.conftest import data_dir


def impressions(spark, folder):
    events = read_events(spark, f"{data_dir()}/{folder}/ad_events.parquet")
    return staging.impression_keys(events, ("brand_id",), ("did",))


def devices_by_day(shown):
    found = defaultdict(lambda: defaultdict(set))
    for row in shown.select("brand_id", F.to_date("event_created_at").alias("day"), "did").distinct().collect():
        if row.day is not None:
            found[row.brand_id][row.day].add(row.did)
    return found


def close(estimate, devices):
    exact = len(devices - {None})
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_equal_exact_counts(spark, folder):
    exact = devices_by_day(impressions(spark, folder))
    latest = max(day for days in exact.values() for day in days)
    wanted = defaultdict(set)
    for brand, days in exact.items():
        for day, devices in days.items():
            for length in (7, 28):
                for ahead in range(length):
                    if day + dt.timedelta(ahead) <= latest:
                        wanted[brand, day + dt.timedelta(ahead), length] |= devices
    found = jobs.rolling_reach_by_brand(spark, f"{data_dir()}/{folder}").collect()
    assert len(found) == len(wanted)
    assert all(close(row.reach, wanted[row.brand_id, row.last_day, row.days]) for row in found)


def test_later_events_change_only_their_days(spark, scratch_dir):
    shown = impressions(spark, "sf0.001")
    busiest = shown.agg(F.mode(F.to_date("event_created_at"))).first()[0]
    late = F.coalesce((F.to_date("event_created_at") == busiest) & (F.crc32("did") % 2 == 0), F.lit(False))
    rolling_reach.store_daily_devices(shown.where(~late), scratch_dir)
    before = {row.event_day: row.file for row in _files(spark, scratch_dir)}
    rolling_reach.store_daily_devices(shown.where(late), scratch_dir)
    summaries = rolling_reach.store_daily_devices(shown.where(late), scratch_dir)
    after = {row.event_day: row.file for row in _files(spark, scratch_dir)}
    assert {day for day in before if before[day] != after[day]} == {busiest}
    exact = devices_by_day(shown)
    first, last = busiest - dt.timedelta(2), busiest
    for row in rolling_reach.reach_between(summaries, first, last).collect():
        assert close(row.reach, set().union(*(ids for day, ids in exact[row.brand_id].items() if first <= day <= last)))


def _files(spark, table):
    return rolling_reach._stored_days(spark, table).groupBy("event_day").agg(
        F.min("_metadata.file_path").alias("file")).collect()


def test_no_impressions(spark, scratch_dir):
    none = impressions(spark, "sf0.001").limit(0)
    assert rolling_reach.rolling_reach(rolling_reach.store_daily_devices(none, scratch_dir)).count() == 0
