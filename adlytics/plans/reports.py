"""The headline reports: top articles, top clicked products in the final
week, fill rate and audience reach. Each takes facts and returns a DataFrame;
every one aggregates before it ranks so skewed domains and brands shrink to
one row per group before any window sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.functions.events import event_day, safe_ratio
from adlytics.operators.ranking import top_k_per_group

# Relative standard deviation asked of the HyperLogLog++ sketch. At 1% a 5%
# error is five standard errors away; the sketch is 2^14 registers (about
# 13 KB) per group, whatever the number of devices.
REACH_RSD = 0.01


def article_tagload_counts(tagloads: DataFrame) -> DataFrame:
    """Page views per (domain, url), values as given, NULLs as groups."""
    return tagloads.groupBy("domain", "url").agg(F.count(F.lit(1)).alias("tagloads"))


def top_articles_by_domain(tagloads: DataFrame, k: int = 5) -> DataFrame:
    """Per domain, the k URLs with most page views; ties to the smaller URL."""
    counts = article_tagload_counts(tagloads)
    top = top_k_per_group(counts, ["domain"],
                          [F.desc("tagloads"), F.asc_nulls_last("url")], k)
    return top.select("domain", "url", "tagloads")


def daily_product_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, brand, product, product name); timeless clicks
    are left out. The compact state the final-week reports are built from."""
    day = F.to_date("event_created_at")
    return (clicks.where(F.col("event_created_at").isNotNull())
            .groupBy(day.alias("day"), "brand_id", "product_id", "product_name")
            .agg(F.count(F.lit(1)).alias("clicks")))


def click_final_week_bounds(clicks: DataFrame, days: int = 7) -> DataFrame:
    """One row: the UTC day of the latest click and the day `days - 1` before."""
    latest = clicks.agg(F.max("event_created_at").alias("_latest"))
    max_day = F.to_date("_latest")
    return latest.select(F.date_sub(max_day, days - 1).alias("min_day"),
                         max_day.alias("max_day"))


def final_week_from_daily(daily: DataFrame, days: int = 7) -> DataFrame:
    """Clicks per (brand, product, product name) over the final window.

    The latest day is a scalar subquery, computed once, so the window test
    is a plain filter on each row rather than a join to a bounds table.
    """
    max_day = daily.agg(F.max("day")).scalar()
    in_window = daily.where(F.col("day").between(F.date_sub(max_day, days - 1), max_day))
    return (in_window.groupBy("brand_id", "product_id", "product_name")
            .agg(F.sum("clicks").cast("long").alias("clicks")))


def final_week_product_clicks(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Clicks per (brand, product, product name) in the final `days` days.

    Clicks are first reduced to daily counts (a partial aggregate before the
    shuffle), so the window test and the final sum see one row per group and
    day instead of one per click.
    """
    return final_week_from_daily(daily_product_clicks(clicks), days)


def top_clicked_from_daily(daily: DataFrame, products: DataFrame | None = None,
                           days: int = 7, k: int = 3) -> DataFrame:
    counts = final_week_from_daily(daily, days)
    top = top_k_per_group(counts, ["brand_id"],
                          [F.desc("clicks"), F.asc_nulls_last("product_id")], k)
    if products is not None:
        ids = products.select(F.col("id").alias("_pid"))
        top = top.join(ids, top["product_id"] == ids["_pid"], "left").drop("_pid")
    return top.select("brand_id", "product_id", "product_name", "clicks")


def top_clicked_products_final_week(clicks: DataFrame, products: DataFrame | None = None,
                                    days: int = 7, k: int = 3) -> DataFrame:
    """Per brand, the k most-clicked products of the final week; ties to the
    smaller product id. With a catalogue, each kept row appears once per
    catalogue row of its product id (once if there is none)."""
    return top_clicked_from_daily(daily_product_clicks(clicks), products, days, k)


def domain_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("domain").agg(F.count(F.lit(1)).alias(name))


def domain_mount_totals(sizes: DataFrame) -> DataFrame:
    """(domain, mounts) from per-event mount list sizes."""
    return sizes.groupBy("domain").agg(F.sum("mounts").cast("long").alias("mounts"))


def fill_rate_from_counts(mount_counts: DataFrame, tagload_counts: DataFrame) -> DataFrame:
    """Full join of per-domain counts (domain, mounts) and (domain, tagloads).

    NULL domains never match, so a NULL-domain row can appear from each side.
    """
    m, t = mount_counts, tagload_counts
    joined = m.join(t, m["domain"] == t["domain"], "full")
    mounts_n = F.coalesce(m["mounts"], F.lit(0)).cast("long")
    tagloads_n = F.coalesce(t["tagloads"], F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(m["domain"], t["domain"]).alias("domain"),
        mounts_n.alias("mounts"),
        tagloads_n.alias("tagloads"),
        safe_ratio(mounts_n, tagloads_n).alias("fill_rate"),
    )


def fill_rate_by_domain(mounts: DataFrame, tagloads: DataFrame) -> DataFrame:
    """Mount rows per page view for each domain, matched on domain as given."""
    return fill_rate_from_counts(domain_counts(mounts, "mounts"),
                                 domain_counts(tagloads, "tagloads"))


def fill_rate_by_publisher(mounts: DataFrame, tagloads: DataFrame) -> DataFrame:
    """Mount rows per page view for each publisher, matched on its id as given."""
    by_publisher = [df.select(F.col("publisher_id").alias("domain")) for df in (mounts, tagloads)]
    return fill_rate_by_domain(*by_publisher).withColumnRenamed("domain", "publisher_id")


def click_through_rate_by_product(clicks: DataFrame, shown: DataFrame) -> DataFrame:
    """Click rows per distinct event that showed the product.

    Products seen on one side only count 0 on the other; rows without a
    product are left out.
    """
    c = (clicks.where(F.col("product_id").isNotNull()).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("clicks")))
    s = (shown.where(F.col("product_id").isNotNull()).groupBy("product_id")
         .agg(F.count_distinct("eid").alias("impressions")))
    return c.join(s, "product_id", "full").select(
        "product_id", F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
        safe_ratio(F.col("clicks"), F.col("impressions")).alias("click_through_rate"))


def daily_reach_by_brand(impressions: DataFrame) -> DataFrame:
    """Distinct devices per brand and UTC day of the event; rows without a time are left out."""
    dated = impressions.withColumn("event_day", event_day(F.col("event_created_at")))
    return (dated.where(F.col("event_day").isNotNull()).groupBy("brand_id", "event_day")
            .agg(F.count_distinct("did").alias("reach")))


def advertised_reach(impressions: DataFrame) -> DataFrame:
    """One row: distinct non-NULL devices among impression rows."""
    return impressions.agg(F.count_distinct("did").alias("unique_users_advertised_to"))


def reach_by_brand(impressions: DataFrame) -> DataFrame:
    """Distinct devices per brand named on the impression, NULL brand a group."""
    return impressions.groupBy("brand_id").agg(F.count_distinct("did").alias("reach"))


def approx_advertised_reach(impressions: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of advertised reach: one pass, fixed-size state."""
    return impressions.agg(
        F.approx_count_distinct("did", rsd).cast("double").alias("unique_users_advertised_to"))


def approx_reach_by_brand(impressions: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """HyperLogLog++ estimate of reach per brand; brands themselves are exact."""
    return impressions.groupBy("brand_id").agg(
        F.approx_count_distinct("did", rsd).cast("double").alias("reach"))
