"""What campaign versions owe for the events that happened while they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.operators.joins import interval_join

_RANGE = ["brand_id", "valid_from", "valid_to"]


def bill_campaigns(impressions: DataFrame, clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per campaign version with its billed events and its charge.

    `impressions` and `clicks` carry event_created_at, eid and brand_id.
    Events count once per eid, so resent ones are not billed again. CPC
    versions owe their rate per click, CPM versions per thousand impressions;
    the charge of other billing models is NULL. Versions of one brand with the
    same dates share one count.
    """
    billed = (impressions.select("brand_id", "eid", "event_created_at", F.lit(False).alias("clicked"))
              .unionByName(clicks.select("brand_id", "eid", "event_created_at", F.lit(True).alias("clicked")))
              .where("eid IS NOT NULL"))
    ranges = campaigns.select(F.col("brand_id").alias("version_brand"), "valid_from", "valid_to").distinct()
    matched = interval_join(billed, ranges, "brand_id", "version_brand",
                            F.to_date("event_created_at"), "valid_from", "valid_to")
    per_kind = matched.groupBy(*_RANGE, "clicked").agg(F.count_distinct("eid").alias("n"))
    counts = per_kind.groupBy(*_RANGE).agg(
        F.sum(F.when(~F.col("clicked"), F.col("n"))).alias("impressions"),
        F.sum(F.when(F.col("clicked"), F.col("n"))).alias("clicks"))
    versions = campaigns.join(counts, _RANGE, "left").fillna(0, ["impressions", "clicks"])
    charge = (F.when(F.col("product_type") == "CPC", F.col("clicks") * F.col("cpc_rate"))
              .when(F.col("product_type") == "CPM", F.col("impressions") / 1000 * F.col("cpm_rate")))
    return versions.select(F.col("id").alias("campaign_id"), "valid_from", "valid_to", "product_type",
                           "impressions", "clicks", charge.alias("charge"))
