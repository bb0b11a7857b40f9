"""Attribution of impressions to the campaign versions valid on their day.

A campaign version promotes one brand over a closed date range. An impression
matches every version of its brand whose range holds the impression's UTC
day; overlapping versions each get it and `current_record` plays no part.
Measures that only need distinct events or devices are reduced to distinct
(brand, day, ...) keys before the join, so the join's input shrinks to what
the measure can see and hot brands fan out over far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.operators.joins import interval_join, interval_join_by_period
from adlytics.operators.ranking import top_k_per_group

_DAY = "event_day"


def _versions(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("id").alias("campaign_id"),
        F.col("name").alias("campaign_name"),
        F.col("brand_id").alias("_version_brand"),
        "valid_from",
        "valid_to",
    )


def _match(keys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """keys must carry brand_id and event_day."""
    return interval_join(keys, _versions(campaigns), "brand_id", "_version_brand",
                         F.col(_DAY), "valid_from", "valid_to")


def _with_day(impressions: DataFrame) -> DataFrame:
    return impressions.withColumn(_DAY, F.to_date("event_created_at"))


def attribute_impressions(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per (impression row, matching campaign version) pair."""
    matched = _match(_with_day(impressions), campaigns)
    return matched.select("campaign_id", "valid_from", "valid_to", _DAY,
                          "eid", "did", "pvid", "product_id", "brand_id")


def campaign_product_impressions(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct impression events per (version, product) while it was valid."""
    keys = (_with_day(impressions)
            .select("brand_id", "product_id", _DAY, "eid")
            .where(F.col("brand_id").isNotNull() & F.col(_DAY).isNotNull())
            .distinct())
    matched = _match(keys, campaigns)
    return (matched
            .groupBy("campaign_id", "campaign_name", "valid_from", "brand_id", "product_id")
            .agg(F.count_distinct("eid").alias("impressions")))


def top_product_per_campaign(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per (campaign id, valid_from), the product in most distinct impression
    events; ties to the smaller product id, NULL last."""
    scored = campaign_product_impressions(impressions, campaigns)
    best = top_k_per_group(scored, ["campaign_id", "valid_from"],
                           [F.desc("impressions"), F.asc_nulls_last("product_id")], 1)
    return best.select("campaign_id", "campaign_name", "valid_from", "brand_id",
                       "product_id", "impressions")


def reach_by_campaign_version(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct devices shown the brand's products while the version was valid."""
    keys = (_with_day(impressions)
            .select("brand_id", _DAY, "did")
            .where(F.col("brand_id").isNotNull() & F.col(_DAY).isNotNull())
            .distinct())
    matched = _match(keys, campaigns)
    return (matched.groupBy("campaign_id", "valid_from")
            .agg(F.count_distinct("did").alias("reach")))


def frequency_by_campaign(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """How many devices saw a campaign version's brand exactly, and at least, so many times.

    An exposure is one impression event of a device, however many products it
    showed and however often it was sent. Devices are counted per number of
    exposures before they are ordered, so the window sees one row per number.
    """
    shown = _with_day(impressions).select("brand_id", _DAY, "did", "eid").dropna()
    versions = campaigns.select(F.col("id").alias("campaign_id"), "brand_id", "valid_from", "valid_to")
    matched = interval_join_by_period(shown, versions, "brand_id", _DAY, "valid_from", "valid_to")
    version = ["campaign_id", "valid_from"]
    exposures = (matched.select(*version, "did", "eid").distinct()
                 .groupBy(*version, "did").agg(F.count(F.lit(1)).alias("exposures")))
    devices = exposures.groupBy(*version, "exposures").agg(F.count(F.lit(1)).alias("devices"))
    most_first = Window.partitionBy(*version).orderBy(F.desc("exposures"))
    return devices.withColumn("devices_or_more", F.sum("devices").over(most_first))
