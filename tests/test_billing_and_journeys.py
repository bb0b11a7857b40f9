"""Campaign bills, page-view steps, credited clicks, CSV records and named reports."""

from __future__ import annotations

import csv
import io
from collections import Counter, defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from adlytics import jobs, schemas
from adlytics.plans import staging
from adlytics.sources import landing, tables
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _events(spark, root):
    return landing.read_events(spark, f"{root}/ad_events.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_bills_match_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    events = _events(spark, root)
    seen = {"impressions": staging.impressions(events).select("event_created_at", "eid", "brand_id").collect(),
            "clicks": staging.click_keys(events).collect()}
    want = Counter()
    for v in spark.read.parquet(f"{root}/campaign_versions.parquet").collect():
        n = {kind: len({r.eid for r in rows if r.eid and r.brand_id and r.brand_id == v.brand_id and r.event_created_at
                        and v.valid_from and v.valid_to and v.valid_from <= r.event_created_at.date() <= v.valid_to})
             for kind, rows in seen.items()}
        charge = None
        if v.product_type == "CPC" and v.cpc_rate is not None:
            charge = round(n["clicks"] * v.cpc_rate, 6)
        if v.product_type == "CPM" and v.cpm_rate is not None:
            charge = round(n["impressions"] / 1000 * v.cpm_rate, 6)
        want[v.id, v.valid_from, v.valid_to, v.product_type, n["impressions"], n["clicks"], charge] += 1
    got = Counter((*r[:6], None if r.charge is None else round(r.charge, 6)) for r in jobs.bill_campaigns(spark, root).collect())
    assert got == want and sum(key[4] for key in got) > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_view_steps_match_the_facts(spark, folder):
    root = f"{data_dir()}/{folder}"
    events = _events(spark, root)
    mounts = Counter(r.pvid for r in staging.mounts(events).collect())
    shown, clicks = defaultdict(list), defaultdict(list)
    for r in staging.impressions(events).collect():
        shown[r.pvid].append(r)
    for r in staging.clicks(events).collect():
        clicks[r.pvid].append(r)
    first = lambda rows: min((r.event_created_at for r in rows if r.event_created_at), default=None)
    want = {r.pvid: (r.tagload_at, mounts[r.pvid], len({x.eid for x in shown[r.pvid] if x.eid}), len(clicks[r.pvid]),
                     first(shown[r.pvid]), first(clicks[r.pvid])) for r in staging.tagloads(events).collect()}
    got = jobs.trace_page_views(spark, root).collect()
    assert len(got) == len(want) and {r.pvid: tuple(r[3:]) for r in got} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_credited_clicks_match_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    events = _events(spark, root)
    shown = defaultdict(list)
    for r in staging.impressions(events).where("event_created_at IS NOT NULL").collect():
        shown[r.did, r.product_id].append(r)
    want = Counter()
    for c in staging.clicks(events).collect():
        fits = []
        if c.did is not None and c.product_id is not None and c.event_created_at is not None:
            fits = [r for r in shown[c.did, c.product_id] if r.event_created_at <= c.event_created_at]
        at = max((r.event_created_at for r in fits), default=None)
        eid = min((r.eid for r in fits if r.event_created_at == at and r.eid is not None), default=None)
        want[c.click_id, c.did, c.product_id, c.event_created_at, at, eid] += 1
    assert Counter(map(tuple, jobs.credit_clicks_to_impressions(spark, root).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_records_match_a_plain_csv_reader(spark, folder):
    root = f"{data_dir()}/{folder}"
    lines = spark.read.parquet(f"{root}/seed_lines.parquet").collect()
    for job, place, numbers in ((jobs.load_product_csv, "seeds/dim_product/", ("price", "sale_price")),
                                (jobs.load_campaign_csv, "seeds/dim_campaign/", ("cpc_rate", "cpm_rate", "cpa_percentage"))):
        got = job(spark, root)
        want = Counter()
        for line in lines:
            if line.source_file.startswith(place) and not line.record.startswith("id,"):
                cells = next(csv.reader(io.StringIO(line.record, newline="")))
                want[tuple(None if x == "" else float(x) if name in numbers else x for name, x in zip(got.columns, cells))] += 1
        plain = lambda name, x: x if x is None or name in numbers else str(x).upper() if isinstance(x, bool) else str(x)
        assert Counter(tuple(plain(n, x) for n, x in zip(got.columns, row)) for row in got.collect()) == want


# Made-up records: a line break in quotes, then faults that must stop the load.
GOOD = 'p1,b1,"s""1"," a,\r\nb ","",u,1.5,,2026-01-02'


def test_csv_records_keep_text_and_refuse_faults(spark):
    def load(*records):
        lines = spark.createDataFrame([("seeds/dim_product/1.csv", r) for r in records], "source_file string, record string")
        return tables.parse_seed_records(lines, "seeds/dim_product/", schemas.PRODUCT_SEED).collect()

    header = ",".join(schemas.PRODUCT_SEED.fieldNames())
    assert [tuple(r)[:8] for r in load(header, GOOD)] == [("p1", "b1", 's"1', " a,\r\nb ", None, "u", 1.5, None)]
    for fault in ("id,name", GOOD + ",more", "p1,b1", GOOD.replace("1.5", "cheap"), GOOD.replace("-01-02", "-13-02")):
        with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED|unexpected header"):
            load(header, fault)


def test_reports_can_be_selected_in_order(spark):
    root = f"{data_dir()}/odd"
    listed = {r.relation: r.rows for r in jobs.publish_reports(spark, root).collect()}
    assert len(listed) == 5
    for name, rows in listed.items():
        assert len(spark.sql(f"SELECT * FROM {name}").collect()) == rows
    last = lambda text: (text is None, (text or "").encode())
    keys = [(last(r.domain), -r.tagloads, last(r.url)) for r in spark.table("top_articles_by_domain").collect()]
    assert keys == sorted(keys)
