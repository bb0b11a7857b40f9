"""A table store of versioned Parquet folders.

Each write of a table goes to a new folder `<table>/v=<n>`; Spark's job
commit leaves a `_SUCCESS` marker in it. Readers take the highest version
that has the marker, so a run stopped midway leaves the previous version in
force and a rerun publishes a complete new one. Older versions are kept.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Base names of the entries directly in a folder; empty if it is missing."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, empty by default (used as a commit marker)."""
    fs, hpath = filesystem(spark, path)
    stream = fs.create(hpath, True)
    if text:
        stream.write(text.encode("utf-8"))
    stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = filesystem(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written in this run and needs no more."""
    fs, hpath = filesystem(spark, folder)
    fs.delete(hpath, True)


def committed_runs(spark: SparkSession, folder: str, prefix: str = "run=") -> list[int]:
    """Numbers n of the subfolders `<prefix><n>` of folder that hold a
    `_SUCCESS` marker, ascending."""
    runs = []
    for name in list_names(spark, folder):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
                runs.append(int(name[len(prefix):]))
    return sorted(runs)


def _version_numbers(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(name[len(_VERSION_PREFIX):]) for name in list_names(spark, table)
                  if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit())


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    return [(number, path_exists(spark, f"{table}/{_VERSION_PREFIX}{number}/_SUCCESS"))
            for number in _version_numbers(spark, table)]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of a table, or None."""
    complete = [n for n, done in _versions(spark, table) if done]
    if not complete:
        return None
    return f"{table}/{_VERSION_PREFIX}{complete[-1]}"


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write df as the next version of the table and return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, table)
    number = (versions[-1][0] + 1) if versions else 1
    target = f"{table}/{_VERSION_PREFIX}{number}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    folder = latest_version(spark, table)
    if folder is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def publish_and_read(df: DataFrame, table: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Publish a new version and return the stored rows, lineage cut."""
    folder = publish(df, table, partition_by)
    out = df.sparkSession.read.parquet(folder)
    return out.select(*df.columns)


# --- tables whose versions replace single partitions ---------------------------
#
# A partition-versioned table `<table>/v=<n>` holds, under `data/`, new
# contents for some partitions `<key>=<value>` only, and under `replaced/` one
# empty file per partition value it supersedes (a value replaced but absent
# from `data/` was emptied). `_COMMITTED` is written last. Readers resolve each
# value to the newest committed version that replaced it, so an upsert
# rewrites only the partitions it touches. `_COMMITTED` lists that version for
# every value, so that readers need not look through the versions before;
# where it is empty, they do.

_COMMITTED = "_COMMITTED"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    return [number for number in _version_numbers(spark, table)
            if path_exists(spark, f"{table}/{_VERSION_PREFIX}{number}/{_COMMITTED}")]


def _current_versions(spark: SparkSession, table: str, key: str) -> dict[str, int]:
    """Partition value -> number of the version that holds its current rows."""
    current: dict[str, int] = {}
    unlisted = []
    for number in reversed(_version_numbers(spark, table)):
        marker = f"{table}/{_VERSION_PREFIX}{number}/{_COMMITTED}"
        if not path_exists(spark, marker):
            continue
        if text := read_marker(spark, marker):
            current = json.loads(text)
            break
        unlisted.append(number)
    for number in reversed(unlisted):
        folder = f"{table}/{_VERSION_PREFIX}{number}"
        _replace(current, spark, folder, key, number, list_names(spark, f"{folder}/replaced"))
    return current


def _replace(current: dict[str, int], spark: SparkSession, folder: str, key: str, number: int,
             replaced: list[str]) -> None:
    """Note in `current` that version `number` replaced these partition values."""
    written = set(list_names(spark, f"{folder}/data"))
    for value in replaced:
        current.pop(value, None)
        if f"{key}={value}" in written:
            current[value] = number


def partition_folders(spark: SparkSession, table: str, key: str) -> dict[str, str]:
    """Partition value -> folder of its current rows, for a partition-versioned
    table (values emptied by a later version are left out). Lists folders on
    the driver; reads no rows."""
    return {value: f"{table}/{_VERSION_PREFIX}{number}/data/{key}={value}"
            for value, number in _current_versions(spark, table, key).items()}


def read_partitions(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    """Rows of the given partition folders (the key column is not returned)."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def publish_partitions(df: DataFrame, table: str, key: str, replaced: list[str]) -> str:
    """Write df, partitioned by `key`, as the next version of a
    partition-versioned table that supersedes the partitions `replaced`
    (every value of `key` in df must be among them)."""
    spark = df.sparkSession
    numbers = _version_numbers(spark, table)
    number = (numbers[-1] + 1) if numbers else 1
    folder = f"{table}/{_VERSION_PREFIX}{number}"
    current = _current_versions(spark, table, key)
    df.write.mode("overwrite").partitionBy(key).parquet(f"{folder}/data")
    for value in replaced:
        write_marker(spark, f"{folder}/replaced/{value}")
    _replace(current, spark, folder, key, number, replaced)
    write_marker(spark, f"{folder}/{_COMMITTED}", json.dumps(current))
    return folder
