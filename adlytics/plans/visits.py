"""Visits: a device's events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.events import PRODUCT_CLICK, context, event_time, name_is

#: Longest pause within a visit.
PAUSE_MINUTES = 30


def group_into_visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: did, started_at, ended_at and the visit's distinct
    page views, domains, events and clicks.

    Events without a device or a time belong to no visit. Time is cut into
    slots as long as the pause, so events in one slot always share a visit and
    only each slot's first and last time decide where visits begin. A device
    with very many events thus orders a few slots a day, never its events.
    """
    pause = pause_minutes * 60 * 1_000_000
    rows = events.select(
        context("did").alias("did"), event_time().alias("at"), context("pvid").alias("pvid"),
        context("domain").alias("domain"), context("eid").alias("eid"),
        F.when(name_is(PRODUCT_CLICK), context("eid")).alias("click"),
    ).where("did IS NOT NULL AND at IS NOT NULL").withColumn("slot", F.floor(F.unix_micros("at") / F.lit(pause)))
    slots = rows.groupBy("did", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("did").orderBy("slot")
    before = F.lag("last").over(in_order)
    opens = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > pause)
    slots = slots.withColumn("opened", F.when(opens, F.col("first"))).select(
        "did", "slot", F.last("opened", ignorenulls=True).over(in_order).alias("started_at"))
    return rows.join(slots, ["did", "slot"]).groupBy("did", "started_at").agg(
        F.max("at").alias("ended_at"), F.count_distinct("pvid").alias("page_views"),
        F.count_distinct("domain").alias("domains"), F.count_distinct("eid").alias("events"),
        F.count_distinct("click").alias("clicks"))
