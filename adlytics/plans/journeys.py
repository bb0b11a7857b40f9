"""How page views lead to products shown and clicked, and which showing earned a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.events import (
    MOUNTS, PRODUCT_CLICK, PRODUCT_IMPRESSIONS, context, event_time, name_is, payload,
)
from adlytics.plans import staging


def trace_page_views(events: DataFrame) -> DataFrame:
    """Each page view with its ad units, distinct impression events and clicks.

    Resent impressions count once, resent mounts and clicks each time. The
    later steps are one aggregate by page view, taken in a single scan.
    """
    shown = name_is(PRODUCT_IMPRESSIONS) & (F.size(payload("products")) > 0)
    steps = events.where(name_is(MOUNTS, PRODUCT_IMPRESSIONS, PRODUCT_CLICK) & context("pvid").isNotNull()).select(
        context("pvid").alias("pvid"),
        F.when(name_is(MOUNTS) & (F.size(payload("mounts")) > 0), F.size(payload("mounts"))).alias("mounts"),
        F.when(shown, context("eid")).alias("shown_eid"),
        F.when(shown, event_time()).alias("shown_at"),
        name_is(PRODUCT_CLICK).alias("clicked"),
        F.when(name_is(PRODUCT_CLICK), event_time()).alias("clicked_at"))
    totals = steps.groupBy("pvid").agg(
        F.sum("mounts").alias("mounts"),
        F.count_distinct("shown_eid").alias("impressions"),
        F.count_if("clicked").alias("clicks"),
        F.min("shown_at").alias("first_impression_at"),
        F.min("clicked_at").alias("first_click_at"))
    views = staging.tagloads(events, carry=3).select("pvid", "domain", "publisher_id", "tagload_at")
    return views.join(totals, "pvid", "left").fillna(0, ["mounts", "impressions", "clicks"])


def credit_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each click with the last time its device had been shown the product.

    `impressions` carries event_created_at, did, eid and product_id. A showing
    at the very time of the click counts; among several at one time the
    smallest eid gets the credit.

    Clicks look first within their own hour, then at the last showing of an
    earlier hour. So a busy device and product is split by hour, and only one
    row for each of its hours comes together.
    """
    key = ["did", "product_id"]
    complete = F.col("did").isNotNull() & F.col("product_id").isNotNull() & F.col("at").isNotNull()
    clicked = clicks.select("click_id", *key, F.col("event_created_at").alias("at"))
    shown = impressions.select(*key, F.col("event_created_at").alias("at"), "eid").where(complete)
    shown = shown.groupBy(*key, "at").agg(F.min("eid").alias("eid"))
    none = F.lit(None).cast("struct<at: timestamp, eid: string>")
    rows = (shown.select(*key, "at", F.struct("at", "eid").alias("showing"), F.lit(False).alias("is_click"),
                         F.lit(None).cast("string").alias("click_id"))
            .unionByName(clicked.where(complete).select(*key, "at", none.alias("showing"),
                                                        F.lit(True).alias("is_click"), "click_id"))
            .withColumn("hour", F.date_trunc("hour", "at")))
    hours = rows.groupBy(*key, "hour").agg(F.max("showing").alias("latest"))
    before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*key, "hour", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    within = (Window.partitionBy(*key, "hour").orderBy("at", "is_click")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (rows.withColumn("same_hour", F.last("showing", ignorenulls=True).over(within)).where("is_click")
             .join(hours, [*key, "hour"]).withColumn("credit", F.coalesce("same_hour", "earlier")))
    columns = ["click_id", *key, F.col("at").alias("clicked_at")]
    return found.select(*columns, F.col("credit.at").alias("impression_at"), F.col("credit.eid").alias("impression_eid")).union(
        clicked.where(~complete).select(*columns, F.lit(None).cast("timestamp"), F.lit(None).cast("string")))
