"""Landing of event files as the raw event table.

The events folder holds Parquet files whose schemas may differ. They are
read with the declared event schema, so fields are matched by name and a
field a file lacks is NULL. Unreadable files are skipped with a warning and
reported; the rest load. Two ways to land:

* `land_all`: read every file and publish the raw table as a new version,
  so a stopped run leaves the previous version in force.
* `land_new`: remember the files landed so far in a manifest and append only
  the rows of files not landed yet. A run writes its rows first and commits
  its manifest entry last, so a stopped run lands no file partly.

The raw table keeps payload and context as JSON object text, one row per
input row, nothing deduplicated.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from adlytics import schemas
from adlytics.functions.json import to_json_text
from adlytics.sources import store
from adlytics.sources.tables import conform_frame

log = logging.getLogger(__name__)

EVENT_FILE_SUFFIX = ".parquet"
RAW_COLUMNS = ["event_name", "event_created_at", "event_data", "event_context"]
_FILE = "source_file_name"


def list_event_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the `.parquet` files directly in `folder` (not in subfolders).

    A path naming a single file lists that file. Only names are read here;
    the listing is one call to the file system.
    """
    fs, hpath = store.filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        path = status.getPath()
        if status.isFile() and str(path.getName()).endswith(EVENT_FILE_SUFFIX):
            found.append(str(path))
    return sorted(found)


def _file_name() -> Column:
    """Base name of a row's file as listed; Spark gives it percent-encoded."""
    name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(name).alias(_FILE)


def _read_as_events(spark: SparkSession, paths: list[str], skip_damaged: bool) -> DataFrame:
    df = (spark.read.schema(schemas.EVENT)
          .option("ignoreCorruptFiles", str(skip_damaged).lower())
          .parquet(*paths))
    return df.select(*[f.name for f in schemas.EVENT.fields], _file_name())


def _footer_schema(spark: SparkSession, path: str):
    """The schema a file declares, or None when its footer cannot be read."""
    try:
        return spark.read.parquet(path).schema
    except Exception as err:
        log.warning("skipping unreadable event file %s: %s", path, err)
        return None


def _fits(source: DataType, target: DataType) -> bool:
    """Whether data of type `source` reads correctly as `target`: struct
    fields matched by name (missing or extra fields are fine), every shared
    leaf of the same type."""
    if isinstance(target, StructType):
        if not isinstance(source, StructType):
            return False
        have = {f.name: f.dataType for f in source.fields}
        return all(_fits(have[f.name], f.dataType) for f in target.fields if f.name in have)
    if isinstance(target, ArrayType):
        return isinstance(source, ArrayType) and _fits(source.elementType, target.elementType)
    return source == target


def _merged_footers(spark: SparkSession, paths: list[str]) -> StructType | None:
    """The union of the files' footer schemas, read by Spark in parallel;
    None when two files give one field different types."""
    try:
        return (spark.read.option("mergeSchema", "true").option("ignoreCorruptFiles", "true")
                .parquet(*paths).schema)
    except Exception:
        return None


def read_event_files(spark: SparkSession, paths: list[str], skip_damaged: bool = False) -> DataFrame:
    """Rows of the given event files in the event schema, with the base name
    of the file each row came from. An unreadable file is an error, or with
    `skip_damaged` yields no rows from where it is damaged.

    Files are read together with the event schema when their footers agree
    with it (fields matched by name, a field a file lacks is NULL). A file
    whose field types differ (say a price written as a double) would be
    given up by that read, so when the footers disagree each file's own
    schema is read, files are grouped by schema, and every group that does
    not fit is read with its own schema and converted field by field.
    """
    if not paths:
        return spark.createDataFrame([], schemas.EVENT).withColumn(_FILE, F.lit(None).cast("string"))
    merged = _merged_footers(spark, paths)
    if merged is not None and _fits(merged, schemas.EVENT):
        return _read_as_events(spark, paths, skip_damaged)
    fitting: list[str] = []
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for path in paths:
        schema = _footer_schema(spark, path)
        if schema is None or _fits(schema, schemas.EVENT):
            fitting.append(path)
        else:
            groups.setdefault(schema.json(), (schema, []))[1].append(path)
    parts = [_read_as_events(spark, fitting, skip_damaged)] if fitting else []
    for schema, group in groups.values():
        own = (spark.read.schema(schema).option("ignoreCorruptFiles", str(skip_damaged).lower())
               .parquet(*group))
        parts.append(conform_frame(own, schemas.EVENT, _file_name()))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events of every file in a folder (or of one file), matched by name."""
    return read_event_files(spark, list_event_files(spark, folder)).drop(_FILE)


def whole_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The files of which every row can be read.

    Spark skips a damaged file from the damage on and keeps the rows before
    it. So that no file lands partly, the rows that can be decoded are counted
    against those the file declares. This reads the files once more.
    """
    readable = [path for path in paths if _footer_schema(spark, path) is not None]
    if not readable:
        return []
    columns = [f.name for f in schemas.EVENT.fields]
    decoded = (read_event_files(spark, readable, skip_damaged=True)
               .select(_FILE, F.xxhash64(*columns).alias("digest"))
               .groupBy(_FILE).agg(F.count("digest").alias("rows"), F.max("digest").alias("digest")))
    declared = (spark.read.schema(schemas.EVENT).parquet(*readable)
                .groupBy(_file_name()).agg(F.count(F.lit(1)).alias("declared")))
    # The digest is asked for because Spark decodes only what a result needs.
    damaged = {row[_FILE] for row in declared.join(decoded, _FILE, "left")
               .where(~F.col("rows").eqNullSafe(F.col("declared"))).select(_FILE, "digest").collect()}
    for name in sorted(damaged):
        log.warning("skipping damaged event file %s", name)
    return [path for path in readable if path.rsplit("/", 1)[-1] not in damaged]


def to_raw(events: DataFrame) -> DataFrame:
    """Raw-table form of events: payload and context as JSON object text."""
    return events.select(
        "event_name", "event_created_at",
        to_json_text(F.col("event_data")).alias("event_data"),
        to_json_text(F.col("event_context")).alias("event_context"),
        *([_FILE] if _FILE in events.columns else []),
    )


def file_statuses(spark: SparkSession, paths: list[str], whole: list[str],
                  landed: DataFrame) -> DataFrame:
    """file_name, rows, status for each listed file, given the whole files
    and the landed rows tagged with their file."""
    counts = {r[_FILE]: r["rows"] for r in
              landed.groupBy(_FILE).agg(F.count(F.lit(1)).alias("rows")).collect()}
    rows, readable = [], set(whole)
    for path in paths:
        name = path.rsplit("/", 1)[-1]
        if path in readable:
            rows.append((name, int(counts.get(name, 0)), "loaded"))
        else:
            rows.append((name, 0, "skipped"))
    return spark.createDataFrame(rows, "file_name string, rows bigint, status string")


def land_all(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Land every event file of `folder` as a new version of the raw table.

    Returns (raw table as stored, load report).
    """
    paths = list_event_files(spark, folder)
    whole = whole_files(spark, paths)
    raw = to_raw(read_event_files(spark, whole))
    stored = spark.read.parquet(store.publish(raw, table))
    report = file_statuses(spark, paths, whole, stored)
    return stored.select(*RAW_COLUMNS), report


# --- incremental landing -----------------------------------------------------

def _manifest(spark: SparkSession, table: str) -> DataFrame | None:
    runs = store.committed_runs(spark, f"{table}/manifest")
    if not runs:
        return None
    return spark.read.parquet(*[f"{table}/manifest/run={n}" for n in runs])


def landed_table(spark: SparkSession, table: str) -> DataFrame:
    """Rows of every committed run of the incrementally landed raw table."""
    runs = store.committed_runs(spark, f"{table}/manifest")
    slices = [f"{table}/data/run={n}" for n in runs
              if store.path_exists(spark, f"{table}/data/run={n}/_SUCCESS")]
    if not slices:
        return to_raw(spark.createDataFrame([], schemas.EVENT)).select(*RAW_COLUMNS)
    return spark.read.parquet(*slices).select(*RAW_COLUMNS)


def land_new(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the rows of event files not landed before; return the whole
    landed table. Files skipped as unreadable are tried again next run."""
    paths = list_event_files(spark, folder)
    manifest = _manifest(spark, table)
    done = set() if manifest is None else {
        r["file_name"] for r in manifest.where(F.col("status") == "loaded")
        .select("file_name").distinct().collect()}
    new = [p for p in paths if p.rsplit("/", 1)[-1] not in done]
    if new:
        runs = store.committed_runs(spark, f"{table}/manifest")
        run = (runs[-1] + 1) if runs else 1
        data_path = f"{table}/data/run={run}"
        whole = whole_files(spark, new)
        to_raw(read_event_files(spark, whole)).write.mode("overwrite").parquet(data_path)
        statuses = file_statuses(spark, new, whole, spark.read.parquet(data_path))
        statuses.write.mode("overwrite").parquet(f"{table}/manifest/run={run}")
    return landed_table(spark, table)
