"""Parsing of raw JSON event lines: typed values, quarantine rules, and the
law that every line is either parsed or set aside, never both."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest

from adlytics import jobs
from adlytics.sources import event_lines
from tests.conftest import data_dir

# Made-up collector lines for the test, one per rule and a few that must parse.
GOOD = [
    '{"event_name":"TagLoaded","event_created_at":"2026-03-02T07:06:28.287597-05:00",'
    '"event_data":null,"event_context":{"pvid":"p1","did":"d1","ingested_at":"2026-03-02T12:06:29Z"}}',
    '{"event_name":"Mounts","event_created_at":"2026-03-02 22:06:30+10","event_data":'
    '{"mounts":[{"image_id":"i1","mount_index":"2"},null,{"image_id":"i2","mount_index":3}]},'
    '"event_context":{"pvid":"p1","extra":1}}',
    '{"event_name":"ProductImpressions","event_name":"ProductClick","event_created_at":"2026-03-02T01:00:00",'
    '"event_data":{"product_id":"x","product_price":"12.123456789"},"event_context":null}',
    '{"event_name":"ProductImpressions","event_data":{"image_id":"i9","products":'
    '[{"product_id":"a","product_price":46.41},null,{"product_id":"b","product_price":"7"}]},'
    '"event_context":{"eid":"e1","did":"d\\u00e9"}}',
    '{"event_name":"ProductImpressions","event_data":{"products":null},"event_context":{}}',
]
BAD = {
    '{"event_name":"TagLoaded"': event_lines.NOT_AN_OBJECT,
    '[1,2,3]': event_lines.NOT_AN_OBJECT,
    '{"event_name":"x","event_created_at":"02/03/2026 10:00"}': event_lines.BAD_TIME,
    '{"event_name":"x","event_context":{"ingested_at":"yesterday"}}': event_lines.BAD_TIME,
    '{"event_name":"Mounts","event_data":{"mounts":[{"mount_index":1.5}]}}': event_lines.BAD_MOUNT_INDEX,
    '{"event_name":"ProductClick","event_data":{"product_price":"abc"}}': event_lines.BAD_PRICE,
    '{"event_name":"ProductImpressions","event_data":{"products":[{"product_price":"abc"}]}}':
        event_lines.BAD_PRICE,
    '{"event_name":"ProductImpressions","event_data":{"products":{"product_id":"a"}}}':
        event_lines.NOT_AN_ARRAY,
}


def _lines(spark):
    rows = [("f1.jsonl", line) for line in GOOD] + [("f2.jsonl", line) for line in BAD]
    return spark.createDataFrame(rows, "source_file string, line string")


def test_good_lines_parse_to_typed_values(spark):
    parsed = event_lines.parse_lines(_lines(spark))
    good = {r["line"]: r for r in parsed.where("reason IS NULL").collect()}
    assert set(good) == set(GOOD)

    first = good[GOOD[0]]
    assert first["event_created_at"] == dt.datetime(2026, 3, 2, 12, 6, 28, 287597)
    assert first["event_data"] is None
    assert first["event_context"]["ingested_at"] == dt.datetime(2026, 3, 2, 12, 6, 29)

    mounts = good[GOOD[1]]
    assert mounts["event_created_at"] == dt.datetime(2026, 3, 2, 12, 6, 30)
    elements = mounts["event_data"]["mounts"]
    assert elements[0]["mount_index"] == 2 and elements[1] is None and elements[2]["mount_index"] == 3
    assert mounts["event_context"]["did"] is None

    click = good[GOOD[2]]
    assert click["event_name"] == "ProductClick"
    assert click["event_data"]["product_price"] == decimal.Decimal("12.123456789")
    assert click["event_context"] is None

    shown = good[GOOD[3]]
    products = shown["event_data"]["products"]
    assert [p and p["product_id"] for p in products] == ["a", None, "b"]
    assert products[0]["product_price"] == decimal.Decimal("46.41")
    assert shown["event_context"]["did"] == "dé"

    assert good[GOOD[4]]["event_data"]["products"] is None


def test_bad_lines_are_set_aside_with_their_first_broken_rule(spark):
    rejects = {r["line"]: r["reason"] for r in
               event_lines.rejected_lines(event_lines.parse_lines(_lines(spark))).collect()}
    assert rejects == BAD


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_is_parsed_or_rejected_once(spark, folder):
    root = f"{data_dir()}/{folder}"
    total = spark.read.parquet(f"{root}/event_lines.parquet").count()
    parsed = jobs.parse_event_lines(spark, root).count()
    rejected = jobs.event_line_rejects(spark, root).count()
    assert parsed + rejected == total
    if folder == "odd":
        # The copy with odd rows holds truncated lines that must be set aside.
        assert rejected > 0


def test_parsed_text_columns_are_json_objects(spark):
    root = f"{data_dir()}/sf0.001"
    for row in jobs.parse_event_lines(spark, root).limit(200).collect():
        for column in ("event_data", "event_context"):
            if row[column] is not None:
                assert isinstance(json.loads(row[column]), dict)


def test_both_feeds_add_the_parsed_lines(spark):
    root = f"{data_dir()}/sf0.001"
    files_only = jobs.build_impressions_fact(spark, root).count()
    both = jobs.impressions_fact_both_feeds(spark, root).count()
    assert both > files_only
    pvids = jobs.tagloads_fact_both_feeds(spark, root)
    assert pvids.count() == pvids.select("pvid").distinct().count()
