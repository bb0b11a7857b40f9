"""Reach over any period, from stored summaries of each brand's devices per day.

A summary is a HyperLogLog sketch of at most 16 KB. Sketches merge without counting
a device twice, so the reach of any range of days follows from its days' sketches
without reading events, and events that arrive late or again are merged into the
summaries of their days alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.events import event_day
from adlytics.sources import store

#: Logarithm of the registers of a sketch. At 14 the standard error is 0.8%.
SKETCH_SIZE = 14
SUMMARY = "brand_id string, event_day date, devices binary"


def _stored_days(spark: SparkSession, table: str, days: set[str] | None = None) -> DataFrame:
    folders = store.partition_folders(spark, table, "day_key")
    return store.read_partitions(spark, [path for day, path in folders.items() if days is None or day in days], SUMMARY)


def store_daily_devices(shown: DataFrame, table: str) -> DataFrame:
    """Merge impressions (event_created_at, brand_id, did) into the stored summaries; return all of them.

    Only the days of these impressions are read and written. Impressions without a time are left out.
    """
    spark = shown.sparkSession
    dated = shown.withColumn("event_day", event_day(F.col("event_created_at"))).where("event_day IS NOT NULL")
    days = {row.day for row in dated.select(F.col("event_day").cast("string").alias("day")).distinct().collect()}
    if days:
        new = dated.groupBy("brand_id", "event_day").agg(F.hll_sketch_agg("did", F.lit(SKETCH_SIZE)).alias("devices"))
        merged = new.unionByName(_stored_days(spark, table, days)).groupBy("brand_id", "event_day").agg(
            F.hll_union_agg("devices").alias("devices"))
        keyed = merged.withColumn("day_key", F.col("event_day").cast("string")).hint("rebalance", "day_key")
        store.publish_partitions(keyed, table, "day_key", sorted(days))
    return _stored_days(spark, table)


def reach_between(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct devices of each brand (brand_id, reach) in a closed range of days."""
    return (summaries.where(F.col("event_day").between(F.lit(first_day), F.lit(last_day))).groupBy("brand_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("reach")))


def rolling_reach(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated distinct devices of each brand in the periods that end on each day.

    One row (brand_id, last_day, days, reach) for each period with an
    impression of the brand, up to the latest day of all brands.
    """
    latest = summaries.agg(F.max("event_day")).scalar()
    periods = summaries.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
    ends = F.sequence("event_day", F.least(F.date_add("event_day", F.col("days") - 1), latest))
    periods = periods.withColumn("last_day", F.explode(ends))
    return periods.groupBy("brand_id", "last_day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("reach"))
