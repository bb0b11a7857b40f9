"""Structured Streaming over the events folder.

Event files are read as a file stream in the event schema. Two patterns keep
stored tables current:

* Append facts (mounts, impressions, clicks) go straight to a Parquet file
  sink. The sink's commit log and the checkpoint make each input file count
  exactly once, across restarts.
* Upserts and reports run in `foreachBatch`. Every batch writes its output
  to a path named by the batch id, replacing any earlier attempt of the same
  batch, so the at-least-once replay of a batch after a failure changes
  nothing. Reports are then recomputed from the compact state that the
  batches have written (page-view fact, per-batch partial counts).

`run_available` processes everything present and stops (the availableNow
trigger); the same queries run continuously with another trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.plans import incremental, reports, staging
from adlytics.sources import store

# Files per micro-batch: small enough that one batch's partial state fits a
# task, large enough to amortize the per-batch commit.
MAX_FILES_PER_TRIGGER = 64


def event_stream(spark: SparkSession, folder: str,
                 max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Events of the `.parquet` files directly in `folder`, as a stream.

    A path naming a single file streams just that file.
    """
    fs, hpath = store.filesystem(spark, folder)
    pattern = "*.parquet"
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, pattern = str(hpath.getParent()), str(hpath.getName())
    return (spark.readStream.schema(schemas.EVENT)
            .option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", pattern)
            .parquet(folder))


def run_available(writer) -> None:
    """Start a configured DataStreamWriter on all available input, wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- append facts --------------------------------------------------------------

def append_fact(stream: DataFrame, build: Callable[[DataFrame], DataFrame],
                table: str) -> None:
    """Append the fact rows built from each batch to `table/data`."""
    writer = (build(stream).writeStream.format("parquet")
              .option("checkpointLocation", f"{table}/_checkpoint")
              .option("path", f"{table}/data")
              .outputMode("append"))
    run_available(writer)


def read_appended(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The appended fact; the sink's log hides files of unfinished batches."""
    return spark.read.parquet(f"{table}/data").select(*columns)


def stream_fact(spark: SparkSession, folder: str, build, table: str,
                columns: list[str]) -> DataFrame:
    append_fact(event_stream(spark, folder), build, table)
    return read_appended(spark, table, columns)


# --- upserted page views and batch-sliced state ----------------------------------

#: So many slices of state in a row are merged into one, and so many merged ones again.
SLICES_MERGED = 10


def _slice_path(table: str, name: str, first: int, batches: int = 1) -> str:
    """Folder of the state of `batches` batches from `first` on."""
    of_several = f"of={batches}/" if batches > 1 else ""
    return f"{table}/state/{name}/{of_several}batch={first}"


def slices_in_force(spark: SparkSession, table: str, name: str) -> list[str]:
    """Folders that together hold the state of every batch once, merged ones first choice.

    Their number grows with the logarithm of the number of batches.
    """
    tiers, batches = [], 1
    while names := store.list_names(spark, _slice_path(table, name, 0, batches).rpartition("/")[0]):
        tiers.insert(0, (batches, {int(n[6:]) for n in names if n.startswith("batch=")}))
        batches *= SLICES_MERGED
    chosen, place = [], 0
    for first in sorted(tiers[-1][1]) if tiers else []:
        for batches, firsts in tiers if first >= place else []:
            path = _slice_path(table, name, first, batches)
            if first in firsts and store.path_exists(spark, f"{path}/_SUCCESS"):
                chosen.append(path)
                place = first + batches
                break
    return chosen


def _slices(spark: SparkSession, table: str, name: str) -> DataFrame | None:
    chosen = slices_in_force(spark, table, name)
    return spark.read.parquet(*chosen) if chosen else None


def store_slice(state: DataFrame, table: str, name: str, batch_id: int) -> None:
    """Store a batch's partial state; merge the last slices whenever a row of them is full.

    A replayed batch writes the same slices again.
    """
    spark = state.sparkSession
    state.write.mode("overwrite").parquet(_slice_path(table, name, batch_id))
    batches = SLICES_MERGED
    while (batch_id + 1) % batches == 0:
        first, step = batch_id + 1 - batches, batches // SLICES_MERGED
        parts = [_slice_path(table, name, start, step) for start in range(first, batch_id + 1, step)]
        parts = [part for part in parts if store.path_exists(spark, f"{part}/_SUCCESS")]
        if len(parts) == SLICES_MERGED:
            merged = _merged(spark.read.schema(state.schema).parquet(*parts), TOTALS[name])
            merged.write.mode("overwrite").parquet(_slice_path(table, name, first, batches))
        batches *= SLICES_MERGED


def _merged(state: DataFrame, total: str | None) -> DataFrame:
    """Rows with equal keys as one, their `total` added up."""
    if total is None:
        return state.distinct()
    keys = [column for column in state.columns if column != total]
    return state.groupBy(*keys).agg(F.sum(total).cast("long").alias(total)).select(*state.columns)


# Per-batch partial state: name -> builder from a batch of raw events.
def _mount_counts(events: DataFrame) -> DataFrame:
    return reports.domain_mount_totals(staging.mount_sizes(events))


def _daily_clicks(events: DataFrame) -> DataFrame:
    return reports.daily_product_clicks(staging.clicks(events))


def _devices(events: DataFrame) -> DataFrame:
    shown = staging.impression_keys(events, ("brand_id",), ("did",))
    return shown.where(F.col("did").isNotNull()).select("did").distinct()


def _click_id_counts(events: DataFrame) -> DataFrame:
    return (staging.clicks(events).groupBy("click_id")
            .agg(F.count(F.lit(1)).alias("c")))


PARTIALS = {
    "mount_counts": _mount_counts,
    "daily_clicks": _daily_clicks,
    "devices": _devices,
    "click_id_counts": _click_id_counts,
}


# The event fields that each state, and the page-view fact, is made of.
_TIME = ("event_created_at", "event_context.ingested_at")
FIELDS = {
    "mount_counts": ("event_data.mounts.mount_index", "event_context.domain"),
    "daily_clicks": (*_TIME, *(f"event_data.{c}" for c in ("brand_id", "product_id", "product_name"))),
    "devices": ("event_data.products.brand_id", "event_context.did"),
    "click_id_counts": ("event_data.click_id",),
}
TAGLOAD_FIELDS = (*_TIME, "event_context.pvid", *(f"event_context.{c}" for c in staging.TAGLOAD_CARRY))


# The column of each state that adds up over batches; the devices are a set.
TOTALS = {"mount_counts": "mounts", "daily_clicks": "clicks", "devices": None, "click_id_counts": "c"}


def maintain_state(spark: SparkSession, folder: str, table: str,
                   partials: tuple[str, ...] = (), tagloads: bool = False,
                   publish: Callable[[], DataFrame] | None = None) -> None:
    """Keep the page-view fact (if asked) and per-batch partial states
    current under `table` as the events folder grows. `publish` renews the
    report that rests on them after each batch; a replayed batch renews it again.

    Only the fields in use are streamed. A batch is not cached: cached events take
    many times the room of their files, and reading these few fields again is cheap.
    """
    fields = {"event_name", *(TAGLOAD_FIELDS if tagloads else ()),
              *(field for name in partials for field in FIELDS[name])}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        for name in partials:
            store_slice(PARTIALS[name](batch), table, name, batch_id)
        if tagloads:
            # Merging is idempotent, so a replayed batch may merge again.
            incremental.upsert_tagloads(spark, batch, f"{table}/tagloads")
        if publish:
            publish()

    writer = (staging.only_fields(event_stream(spark, folder), fields).writeStream
              .option("checkpointLocation", f"{table}/_checkpoint")
              .foreachBatch(each_batch))
    run_available(writer)


def stored_tagloads(spark: SparkSession, table: str) -> DataFrame:
    return incremental.stored_tagloads(spark, f"{table}/tagloads")


def partial_state(spark: SparkSession, table: str, name: str,
                  empty: DataFrame) -> DataFrame:
    found = _slices(spark, table, name)
    return empty if found is None else found.select(*empty.columns)


def _empty_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.EVENT)


def publish_report(report: DataFrame, table: str) -> DataFrame:
    """Store the recomputed report as the result table's next version."""
    return store.publish_and_read(report, f"{table}/result")


# --- streamed reports -------------------------------------------------------------

def stream_tagloads(spark: SparkSession, folder: str, table: str) -> DataFrame:
    maintain_state(spark, folder, table, tagloads=True)
    return stored_tagloads(spark, table)


def _kept_current(spark: SparkSession, folder: str, table: str, report: Callable[[], DataFrame],
                  partials: tuple[str, ...] = (), tagloads: bool = False) -> DataFrame:
    """Publish the report after each batch, and once more for a run without new events."""
    publish = lambda: publish_report(report(), table)
    maintain_state(spark, folder, table, partials, tagloads, publish)
    return publish()


def stream_fill_rate(spark: SparkSession, folder: str, table: str) -> DataFrame:
    def report() -> DataFrame:
        mounts = (partial_state(spark, table, "mount_counts", _mount_counts(_empty_events(spark)))
                  .groupBy("domain").agg(F.sum("mounts").cast("long").alias("mounts")))
        tagloads = reports.domain_counts(stored_tagloads(spark, table), "tagloads")
        return reports.fill_rate_from_counts(mounts, tagloads)

    return _kept_current(spark, folder, table, report, ("mount_counts",), tagloads=True)


def stream_top_articles(spark: SparkSession, folder: str, table: str, k: int = 5) -> DataFrame:
    report = lambda: reports.top_articles_by_domain(stored_tagloads(spark, table), k)
    return _kept_current(spark, folder, table, report, tagloads=True)


def stream_top_clicked(spark: SparkSession, folder: str, table: str,
                       products: DataFrame | None, days: int = 7, k: int = 3) -> DataFrame:
    def report() -> DataFrame:
        daily = partial_state(spark, table, "daily_clicks", _daily_clicks(_empty_events(spark)))
        return reports.top_clicked_from_daily(daily, products, days, k)

    return _kept_current(spark, folder, table, report, ("daily_clicks",))


def stream_advertised_reach(spark: SparkSession, folder: str, table: str) -> DataFrame:
    report = lambda: reports.advertised_reach(
        partial_state(spark, table, "devices", _devices(_empty_events(spark))))
    return _kept_current(spark, folder, table, report, ("devices",))


def stream_duplicate_click_ids(spark: SparkSession, folder: str, table: str) -> DataFrame:
    def report() -> DataFrame:
        counts = partial_state(spark, table, "click_id_counts", _click_id_counts(_empty_events(spark)))
        totals = counts.groupBy("click_id").agg(F.sum("c").cast("long").alias("c"))
        return totals.where(F.col("c") > 1)

    return _kept_current(spark, folder, table, report, ("click_id_counts",))
