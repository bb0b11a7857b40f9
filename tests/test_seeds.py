"""Seeds read from headed CSV: declared types, empty cells as NULL,
booleans in any case, the open-end date kept, and a load that fails on a
value that does not fit its type."""

from __future__ import annotations

import datetime as dt

import pytest

from adlytics import schemas
from adlytics.sources import tables

HEADER = ("id,name,brand_id,product_type,cpc_rate,cpm_rate,cpa_percentage,"
          "company_name,company_domain,created_at,valid_from,valid_to,current_record")
# Made-up campaign versions for the test.
ROWS = [
    "7,Spring,b1,CPC,0.5,,,Acme,acme.example,2026-01-01,2026-01-01,2026-02-28,FALSE",
    "7,Spring,b1,CPC,0.6,,,Acme,acme.example,2026-01-01,2026-03-01,9999-12-31,true",
    "8,,b2,cpm,,2.25,,,,2026-01-05,2026-01-05,2026-01-05,True",
]


def _write(folder: str, lines: list[str]) -> str:
    path = f"{folder}/campaign_versions.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_campaign_seed_loads_with_declared_types(spark, scratch_dir):
    df = tables.read_campaigns(spark, _write(scratch_dir, ROWS))
    assert df.schema == schemas.CAMPAIGN_SEED
    rows = sorted(df.collect(), key=lambda r: (r["id"], r["valid_from"]))
    assert [r["current_record"] for r in rows] == [False, True, True]
    assert rows[1]["valid_to"] == dt.date(9999, 12, 31)
    assert rows[2]["name"] is None and rows[2]["company_name"] is None
    assert rows[2]["product_type"] == "cpm" and rows[2]["cpm_rate"] == 2.25
    assert rows[0]["cpm_rate"] is None and rows[0]["cpc_rate"] == 0.5


def test_campaign_seed_fails_on_a_value_that_does_not_fit(spark, scratch_dir):
    bad = ROWS + ["nine,Bad,b3,CPA,,,0.1,Co,co.example,2026-01-01,2026-01-01,2026-01-31,false"]
    df = tables.read_campaigns(spark, _write(scratch_dir, bad))
    with pytest.raises(Exception):
        df.write.format("noop").mode("overwrite").save()
