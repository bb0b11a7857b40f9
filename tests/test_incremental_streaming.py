"""Streamed and incrementally maintained tables equal a full rebuild over
the same events, after input that arrives in several batches, and a rerun
with nothing new changes nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from adlytics import jobs
from tests.conftest import data_dir
from tests.helpers import diff, rows_of_spark

# Streamed or incremental query -> the batch query it must end up equal to.
PAIRS = [
    ("stream_mounts_fact", "build_mounts_fact"),
    ("stream_impressions_fact", "build_impressions_fact"),
    ("stream_clicks_fact", "build_clicks_fact"),
    ("stream_tagloads_fact", "build_tagloads_fact"),
    ("stream_fill_rate_by_domain", "fill_rate_by_domain"),
    ("stream_top_articles_by_domain", "top_articles_by_domain"),
    ("stream_top_clicked_products_final_week", "top_clicked_products_final_week"),
    ("stream_advertised_reach", "advertised_reach"),
    ("stream_duplicate_click_ids", "duplicate_click_ids"),
    ("merge_tagloads_incremental", "build_tagloads_fact"),
    ("append_impression_batches", "build_impressions_fact"),
]


def _arriving_folder(scratch: str):
    """A table folder whose events folder receives the odd-rows copy in two
    arrivals; returns the folder and a function that adds the second one."""
    events = pq.read_table(f"{data_dir()}/odd/ad_events.parquet")
    root = f"{scratch}/tables"
    folder = f"{root}/ad_events.parquet"
    os.makedirs(folder)
    for name in ("products", "campaign_versions", "brands"):
        pq.write_table(pq.read_table(f"{data_dir()}/odd/{name}.parquet"), f"{root}/{name}.parquet")
    third = events.num_rows // 3
    pq.write_table(events.slice(0, third), f"{folder}/a.parquet")
    pq.write_table(events.slice(third, third), f"{folder}/b.parquet")

    def arrive():
        pq.write_table(events.slice(2 * third), f"{folder}/c.parquet")

    return root, arrive


@pytest.mark.parametrize("maintained,rebuilt", PAIRS, ids=[p[0] for p in PAIRS])
def test_maintained_table_equals_full_rebuild(spark, scratch_dir, maintained, rebuilt):
    root, arrive = _arriving_folder(scratch_dir)
    run = getattr(jobs, maintained)
    run(spark, root).collect()
    arrive()
    first = rows_of_spark(run(spark, root))
    want = rows_of_spark(getattr(jobs, rebuilt)(spark, root))
    assert first == want, diff(first, want)
    again = rows_of_spark(run(spark, root))
    assert again == want, diff(again, want)
