"""Events stored by type and day, so that reports read only the slices they need.

A slice holds the events of one type (event name in lower case) and one UTC day.
Its files lie in `data/load=<id>/type_key=<type>/day_key=<day>`; a small table,
`slices`, lists the folder in force for each slice. A load writes the slices it
changes to a new folder and then publishes a new list, so a load that stops midway
changes nothing, and all other slices stay as they are.

A load brings everything that was received on its days of ingestion and replaces
what was stored of those days. Loading a day again therefore changes nothing, and
repeated events within a load are kept. As a slice is always written whole, its
number of files depends on its size, not on how many loads added to it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.functions.events import event_day, event_time
from adlytics.sources import store

SLICE = ("load string, type_key string, day_key string, event_type string, event_day date, rows bigint, "
         "first_event_at timestamp, last_event_at timestamp, received array<string>")
_KEYS = ["type_key", "day_key"]
_FIELDS = [field.name for field in schemas.EVENT.fields]


def _type_key(event_type: Column) -> Column:
    """Folder name of an event type: the type itself if it is plain, else its digest."""
    return (F.when(event_type.isNull(), "-")
            .when(event_type.rlike("^[a-z0-9_]{1,100}$"), event_type)
            .otherwise(F.concat(F.lit("-"), F.sha2(event_type, 256))))


def _day_key(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit("unknown"))


def _keyed(events: DataFrame) -> DataFrame:
    return events.select(*_FIELDS, _type_key(F.lower("event_name")).alias("type_key"),
                         _day_key(event_day(event_time())).alias("day_key"),
                         _day_key(event_day(F.col("event_context.ingested_at"))).alias("received"))


def list_slices(spark: SparkSession, table: str) -> DataFrame:
    """The slices in force, one row each."""
    listed = store.read_latest(spark, f"{table}/slices", SLICE)
    return spark.createDataFrame([], SLICE) if listed is None else listed


def _read(spark: SparkSession, table: str, slices: list[Row]) -> DataFrame:
    folders = [f"{table}/data/load={s.load}/type_key={s.type_key}/day_key={s.day_key}" for s in slices]
    return store.read_partitions(spark, folders, schemas.EVENT)


def store_events(events: DataFrame, table: str) -> DataFrame:
    """Store events in their slices and return the list of all slices.

    `events` are all that were received on their days of ingestion; events
    without an ingestion time count as one such day. One load runs at a time.
    """
    spark = events.sparkSession
    new = _keyed(events)
    found = new.select(*_KEYS, "received").distinct().collect()
    loaded, touched = {row.received for row in found}, {(row.type_key, row.day_key) for row in found}
    before = list_slices(spark, table).collect()
    changed = [s for s in before if (s.type_key, s.day_key) in touched or loaded.intersection(s.received)]
    partly = [s for s in changed if not loaded.issuperset(s.received)]
    rows = new
    if partly:
        rows = new.unionByName(_keyed(_read(spark, table, partly)).where(~F.col("received").isin(list(loaded))))
    load = uuid.uuid4().hex
    folder = f"{table}/data/load={load}"
    # Rebalancing brings a slice's rows together and splits slices that are too large for one task.
    rows.drop("received").hint("rebalance", *_KEYS).write.partitionBy(*_KEYS).parquet(folder)
    written = _keyed(spark.read.schema(schemas.EVENT).parquet(folder))
    described = written.groupBy(*_KEYS).agg(
        F.first(F.lower("event_name")).alias("event_type"), F.first(event_day(event_time())).alias("event_day"),
        F.count(F.lit(1)).alias("rows"), F.min(event_time()).alias("first_event_at"),
        F.max(event_time()).alias("last_event_at"), F.collect_set("received").alias("received"))
    same = spark.createDataFrame([s for s in before if s not in changed], SLICE)
    listed = same.unionByName(described.withColumn("load", F.lit(load)))
    store.publish(listed.coalesce(1), f"{table}/slices")
    return list_slices(spark, table)


def read_events_of(spark: SparkSession, table: str, event_type: str, first_day: dt.date | None = None,
                   last_day: dt.date | None = None) -> DataFrame:
    """Stored events of one type, of all days or of those in a closed range; no other slice is opened.

    A range leaves out events without a time. The result has the columns of
    raw events, so facts are built from it as from the event files.
    """
    wanted = F.col("event_type") == event_type
    if first_day is not None:
        wanted &= F.col("event_day") >= F.lit(first_day)
    if last_day is not None:
        wanted &= F.col("event_day") <= F.lit(last_day)
    return _read(spark, table, list_slices(spark, table).where(wanted).collect())


def read_final_days(spark: SparkSession, table: str, event_type: str, days: int = 7) -> DataFrame:
    """Stored events of one type of its latest day and the `days` - 1 before."""
    latest = list_slices(spark, table).where(F.col("event_type") == event_type).agg(F.max("event_day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schemas.EVENT)
    return read_events_of(spark, table, event_type, latest - dt.timedelta(days - 1), latest)
