"""Daily incremental maintenance of the stored facts.

Events are taken in batches by the UTC day they were ingested; rows with no
ingestion time form one last batch. Progress is a marker per batch and row
count in the table's folder, written only after the batch's output is
committed, so a stopped run resumes at the first batch without a marker, a
day that has gained rows since it was merged (the current day, or late
files) is merged again, and a batch run twice changes nothing.

* Page views are upserted: the batches' earliest event per pvid replaces the
  stored row only when it is earlier (a grouped minimum over the stored rows
  and the batches, which is idempotent and does not depend on how the events
  are divided). All batches not yet merged are therefore upserted together, so
  that the stored fact is looked through once, not once per day. The fact is
  stored by load day and a merge rewrites only the days it touches.
* Impressions are appended as one replaceable slice per batch. The slices of all
  batches not yet written are written in one pass over the events. A batch's
  marker names the version folder that holds its slice, so that rerunning a batch
  replaces exactly its own slice, and a stopped run leaves the slices in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from adlytics import schemas
from adlytics.functions.events import event_day, event_time
from adlytics.operators.ranking import first_row_per_key
from adlytics.plans import staging
from adlytics.sources import store

NO_INGEST_DAY = "none"
BATCH = "batch"
_CARRY = ["domain", "url", "publisher_id", "did", "ua"]
_TAGLOADS_SCHEMA = StructType([
    StructField(c, TimestampType() if c == "tagload_at" else StringType())
    for c in schemas.TAGLOADS_COLUMNS
])


def ingest_day(events: DataFrame):
    return F.to_date(F.col("event_context.ingested_at"))


def ingest_batches(events: DataFrame) -> list[tuple[str, int]]:
    """(batch name, rows) in merge order: ISO days ascending, then `none` if
    any row lacks an ingestion time. One small aggregate; a row per day
    reaches the driver, never event rows."""
    days = (events.groupBy(ingest_day(events).alias("d")).count()
            .orderBy(F.asc_nulls_last("d")).collect())
    batches = [(r["d"].isoformat(), r["count"]) for r in days if r["d"] is not None]
    batches += [(NO_INGEST_DAY, r["count"]) for r in days if r["d"] is None]
    return batches


def batch_name() -> Column:
    """Batch of an event: its UTC day of ingestion as ISO text, or `none`."""
    return F.coalesce(F.to_date("event_context.ingested_at").cast("string"), F.lit(NO_INGEST_DAY))


def batch_rows(events: DataFrame, *batches: str) -> DataFrame:
    """The events of these batches. Their days are first tested as a half-open
    range of ingestion times (the session time zone is UTC), which the Parquet
    scan can check against row-group statistics instead of reading every row;
    the days in it that are not asked for go after."""
    days = [batch for batch in batches if batch != NO_INGEST_DAY]
    asked = _ingested_between(min(days), max(days)) if days else F.lit(False)
    if NO_INGEST_DAY in batches:
        asked |= F.col("event_context.ingested_at").isNull()
    return events.where(asked).where(batch_name().isin(*batches))


def _ingested_between(first: str, last: str) -> Column:
    ingested = F.col("event_context.ingested_at")
    # Text, not a Python time: that would be taken in the time zone of this machine.
    next_day = dt.date.fromisoformat(last) + dt.timedelta(days=1)
    start, end = (F.lit(day).cast("timestamp") for day in (first, next_day.isoformat()))
    return (ingested >= start) & (ingested < end)


def _marker(table: str, batch: str, rows: int) -> str:
    return f"{table}/_batches/{batch}/rows={rows}"


def _done(spark: SparkSession, table: str, batch: str, rows: int) -> bool:
    return store.path_exists(spark, _marker(table, batch, rows))


def _mark_done(spark: SparkSession, table: str, batch: str, rows: int, text: str = "") -> None:
    store.write_marker(spark, _marker(table, batch, rows), text)


# --- page views: upsert -----------------------------------------------------

LOAD_DAY = "load_day"
NO_LOAD_TIME = "none"


def load_day(ts: Column) -> Column:
    """Partition value of a page view: its UTC load day as ISO text, or
    `none` when it has no load time."""
    return F.coalesce(event_day(ts).cast("string"), F.lit(NO_LOAD_TIME))


def tagload_rows(events: DataFrame) -> DataFrame:
    """A row of the page-view fact for every page-view event, repeated pvids included."""
    return staging.tagload_events(events).select(*_tagload_columns())


def _tagload_columns() -> list[Column]:
    return [(event_time() if c == "tagload_at" else F.col(f"event_context.{c}")).alias(c)
            for c in schemas.TAGLOADS_COLUMNS]


def first_tagloads(rows: DataFrame) -> DataFrame:
    """Each pvid's earliest row among rows of the page-view fact."""
    timed = rows.select("pvid", F.col("tagload_at").alias("_t"), *_CARRY)
    picked = first_row_per_key(timed, ["pvid"], F.col("_t"), _CARRY, "tagload_at")
    return picked.select(*schemas.TAGLOADS_COLUMNS)


def upsert_tagloads(spark: SparkSession, events: DataFrame, table: str) -> None:
    """Merge the page views among `events` into the stored page-view fact."""
    upsert_tagload_rows(spark, tagload_rows(events), table)


def upsert_tagload_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Merge rows of the page-view fact into the stored one.

    The fact is stored by load day, and a merge rewrites only the days that
    hold a pvid of the batch or receive one of its rows. The batch's pvids are
    looked up in the days that receive none (a semi join that reads two
    columns), then the touched days and the batch are reduced to one
    earliest row per pvid and written as a new version of just those days.
    Rerunning a batch yields the same rows. A pvid moved to an earlier day
    leaves its old day, which is rewritten without it.
    """
    new = first_tagloads(rows).withColumn(LOAD_DAY, load_day(F.col("tagload_at")))
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = store.partition_folders(spark, table, LOAD_DAY)
        touched = {r[LOAD_DAY] for r in new.select(LOAD_DAY).distinct().collect()}
        others = [folder for day, folder in stored.items() if day not in touched]
        if touched and others:
            # Hashes are small enough to send to every task. Two pvids with the same
            # hash only have one more day rewritten as it is.
            pvid = F.xxhash64("pvid").alias("pvid")
            hit = (store.read_partitions(spark, others, _TAGLOADS_SCHEMA).select(pvid, "tagload_at")
                   .join(new.select(pvid), "pvid", "left_semi")
                   .select(load_day(F.col("tagload_at")).alias(LOAD_DAY)).distinct())
            touched |= {r[LOAD_DAY] for r in hit.collect()}
        if not touched:
            return
        merged = new.drop(LOAD_DAY)
        if held := [stored[d] for d in sorted(touched) if d in stored]:
            old = store.read_partitions(spark, held, _TAGLOADS_SCHEMA)
            merged = first_tagloads(old.unionByName(merged))
        # Rows of a day together, so that a day has few files; Spark splits large days.
        by_day = merged.withColumn(LOAD_DAY, load_day(F.col("tagload_at"))).hint("rebalance", LOAD_DAY)
        store.publish_partitions(by_day, table, LOAD_DAY, sorted(touched))
    finally:
        new.unpersist()


def stored_tagloads(spark: SparkSession, table: str) -> DataFrame:
    """The page-view fact as stored by `upsert_tagloads` (empty if none)."""
    folders = store.partition_folders(spark, table, LOAD_DAY)
    return store.read_partitions(spark, list(folders.values()), _TAGLOADS_SCHEMA).select(
        *schemas.TAGLOADS_COLUMNS)


def store_by_batch(events: DataFrame, batches: list[str], table: str) -> str:
    """Store the page-view rows of these batches as one folder per batch; returns their parent."""
    rows = staging.tagload_events(batch_rows(events, *batches))
    rows = rows.select(*_tagload_columns(), batch_name().alias(BATCH)).hint("rebalance", BATCH)
    return store.publish(rows, table, [BATCH])


def merge_tagloads_daily(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Merge every day's events that are not yet merged into the stored
    page-view fact; returns the stored fact."""
    pending = [(batch, rows) for batch, rows in ingest_batches(events)
               if not _done(spark, table, batch, rows)]
    if pending:
        incoming = store_by_batch(events, [batch for batch, _ in pending], f"{table}/_incoming")
        try:
            upsert_tagload_rows(spark, store.read_partitions(spark, [incoming], _TAGLOADS_SCHEMA), table)
        finally:
            store.remove(spark, incoming)
        for batch, rows in pending:
            _mark_done(spark, table, batch, rows)
    return stored_tagloads(spark, table)


# --- impressions: replaceable daily slices ------------------------------------

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def append_impression_batch(events: DataFrame, table: str, *batches: str) -> str:
    """Write the impression rows of these batches in one pass, a slice for
    each; returns the new version folder that holds the slices."""
    # One batch, as in a daily run, is written as it is read, without a shuffle.
    single = len(batches) == 1
    name = F.lit(batches[0]) if single else batch_name()
    rows = staging.impressions(batch_rows(events, *batches).withColumn(BATCH, name), [BATCH])
    if not single:
        # Rows of a slice together, so that it has few files; Spark splits large slices.
        rows = rows.hint("rebalance", BATCH)
    # A task then has few slices and can write them side by side. By default it
    # would first sort all its rows by slice in memory.
    conf = events.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "20")
    try:
        return store.publish(rows, table, [BATCH])
    finally:
        conf.set(OPEN_FILES, before)


def _slice(spark: SparkSession, table: str, batch: str, rows: int) -> str:
    """Folder of a written batch; it is missing if the batch has no impressions.
    Where the marker names no version, the slice lies in the table's own folder."""
    version = store.read_marker(spark, _marker(table, batch, rows))
    return f"{table}/{version}/{BATCH}={batch}" if version else f"{table}/{BATCH}={batch}"


def append_impression_batches(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """Append the impressions of every day that is not yet written; returns
    the stored fact (the slices of all days)."""
    batches = ingest_batches(events)
    pending = [(batch, rows) for batch, rows in batches if not _done(spark, table, batch, rows)]
    if pending:
        written = append_impression_batch(events, table, *[batch for batch, _ in pending])
        for batch, rows in pending:
            _mark_done(spark, table, batch, rows, written.rpartition("/")[2])
    slices = [_slice(spark, table, batch, rows) for batch, rows in batches]
    slices = [folder for folder in slices if store.path_exists(spark, folder)]
    if not slices:
        return staging.impressions(events.limit(0))
    return spark.read.parquet(*slices).select(*schemas.IMPRESSIONS_COLUMNS)
