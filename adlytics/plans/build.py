"""The full build: land the event files, rebuild every fact, dimension and
report table, and run the declared checks before the tables they guard are published.

Order follows dependencies: raw events, then the checks on what is to be
published, then facts and dimensions, then reports. When an error-level check
fails, the build stops there: the failing relation and the tables that depend on
it are not published and keep their previous version. Warn-level checks only report.

Every stored table is published as a new version, so readers never see a
half-written table, and the build returns its log as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adlytics.plans import attribution, quality, reports, staging
from adlytics.sources import landing, store

# Relations each report reads; a failed error check on one of them skips it.
REPORT_INPUTS = {
    "top_articles_by_domain": ("tagloads",),
    "top_clicked_products_final_week": ("clicks", "products"),
    "top_product_per_campaign": ("impressions", "campaigns"),
    "fill_rate_by_domain": ("mounts", "tagloads"),
    "advertised_reach": ("impressions",),
}

# Relations whose failure stops everything built on the events.
EVENT_RELATIONS = ("event_base",)


@dataclass
class Step:
    name: str
    kind: str
    status: str
    rows: int


def _reports(t: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    return {
        "top_articles_by_domain": lambda: reports.top_articles_by_domain(t["tagloads"]),
        "top_clicked_products_final_week":
            lambda: reports.top_clicked_products_final_week(t["clicks"], t["products"]),
        "top_product_per_campaign":
            lambda: attribution.top_product_per_campaign(t["impressions"], t["campaigns"]),
        "fill_rate_by_domain": lambda: reports.fill_rate_by_domain(t["mounts"], t["tagloads"]),
        "advertised_reach": lambda: reports.advertised_reach(t["impressions"]),
    }


def full_build(spark: SparkSession, events_folder: str, products: DataFrame,
               campaigns: DataFrame, brands: DataFrame, root: str) -> DataFrame:
    """Run the build; return one log row per step (name, kind, status, rows).

    kind is `table` or `check`; a table's rows is its row count, a check's
    its number of violations. status is `built`, `skipped`, `pass`, `warn`
    or `error`.
    """
    log: list[Step] = []
    raw, _ = landing.land_all(spark, events_folder, f"{root}/raw_events")
    log.append(Step("raw_events", "table", "built", raw.count()))

    events = landing.read_event_files(
        spark, landing.whole_files(spark, landing.list_event_files(spark, events_folder)))
    built = {
        "event_base": staging.event_base(events),
        "tagloads": staging.tagloads(events),
        "mounts": staging.mounts(events),
        "impressions": staging.impressions(events),
        "clicks": staging.clicks(events),
        "products": products,
        "campaigns": campaigns,
        "brands": brands,
    }
    # All checks run as one job of independent counting stages; only one
    # status row per declared check comes back to the driver.
    failed: set[str] = set()
    for row in quality.quality_report(spark, built).collect():
        if row["status"] == "error":
            failed.add(row["relation"])
        log.append(Step(row["check"], "check", row["status"], row["failures"]))

    if "seeds" in failed:
        failed |= {"products", "campaigns"}
    event_failed = bool(failed & set(EVENT_RELATIONS))
    tables = dict(built)
    for name in ("tagloads", "mounts", "impressions", "clicks", "products", "campaigns"):
        if name in failed or event_failed and name not in ("products", "campaigns"):
            log.append(Step(name, "table", "skipped", 0))
            continue
        tables[name] = store.publish_and_read(built[name], f"{root}/{name}")
        log.append(Step(name, "table", "built", tables[name].count()))

    for name, build in _reports(tables).items():
        blocked = event_failed or bool(failed & set(REPORT_INPUTS[name]))
        if blocked:
            log.append(Step(name, "table", "skipped", 0))
            continue
        out = store.publish_and_read(build(), f"{root}/{name}")
        log.append(Step(name, "table", "built", out.count()))

    rows = [(n, s.name, s.kind, s.status, s.rows) for n, s in enumerate(log, 1)]
    return spark.createDataFrame(
        rows, "step_no int, step string, kind string, status string, rows bigint")
