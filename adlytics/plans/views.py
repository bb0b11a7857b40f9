"""Named views for SQL access: the input tables and the relations built on
them, registered as temporary views without storing anything.

A view is only a name for a lazy plan, so a SQL query over several views is
planned as a whole by Catalyst (filters and column selection still reach the
Parquet scan) and nothing is computed until the query runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.plans import staging
from adlytics.sources import landing, tables


#: In which order users see the rows of each report.
REPORT_ORDER = {
    "top_articles_by_domain": ("domain", "-tagloads", "url"),
    "top_clicked_products_final_week": ("brand_id", "-clicks", "product_id"),
    "top_product_per_campaign": ("campaign_id",),
    "fill_rate_by_domain": ("domain",),
    "advertised_reach": (),
}


def publish_reports(stored: dict[str, DataFrame]) -> DataFrame:
    """Name stored reports for `spark.sql` and return (relation, rows) for each.

    Selecting from a report reads its stored rows, in the order of
    `REPORT_ORDER` with NULLs last.
    """
    sizes = []
    for name, report in stored.items():
        order = [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_last(c) for c in REPORT_ORDER[name]]
        publish_view(report.orderBy(*order) if order else report, name)
        sizes.append(report.agg(F.lit(name).alias("relation"), F.count("*").alias("rows")))
    return reduce(DataFrame.union, sizes)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name `df` for `spark.sql` in this session; returns it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the inputs under `root` and the staged relations as views.

    Input views carry their table names (`ad_events`, `products`,
    `campaign_versions`, `brands`); the event relations are `stg_events_base`,
    `f_tagloads`, `f_mounts`, `f_impressions` and `f_clicks`, and the seeds
    `dim_products` and `dim_campaigns`. Returns the names registered.
    """
    root = root.rstrip("/")
    events = landing.read_events(spark, f"{root}/ad_events.parquet")
    products = tables.read_products(spark, f"{root}/products.parquet")
    campaigns = tables.read_campaigns(spark, f"{root}/campaign_versions.parquet")
    views = {
        "ad_events": events,
        "products": products,
        "campaign_versions": campaigns,
        "brands": tables.read_brands(spark, f"{root}/brands.parquet"),
        "stg_events_base": staging.event_base(events),
        "f_tagloads": staging.tagloads(events),
        "f_mounts": staging.mounts(events),
        "f_impressions": staging.impressions(events),
        "f_clicks": staging.clicks(events),
        "dim_products": products,
        "dim_campaigns": campaigns,
    }
    for name, df in views.items():
        publish_view(df, name)
    return list(views)
