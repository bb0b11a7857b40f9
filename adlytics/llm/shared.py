"""Folders that Spark's driver and all executors can open as files."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.session import ensure_checkpoint_dir

#: Makes Spark delete the shuffle files of a query once it has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that `stored` wrote, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under the cluster's checkpoint folder.

    That folder must be mounted under one path on every machine, because its
    files are memory-mapped; another kind of store is an error. The folder
    stays after the run, like a checkpoint, so lost executors can be replaced.
    """
    place = urlparse(ensure_checkpoint_dir(spark))
    if place.scheme not in ("", "file"):
        raise ValueError(f"{purpose} needs spark.checkpoint.dir on a mounted folder, not {place.scheme}:")
    folder = os.path.join(place.path, f"{purpose}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows as Parquet under the checkpoint folder and read them back.

    This cuts the lineage: what follows survives the loss of executors without
    computing the rows again. Nothing needs the shuffle files behind them any
    more, so they are removed at once and do not pile up over many steps.
    """
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    table = spark.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what `stored` wrote for these tables, once nothing is computed from them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(rows: DataFrame) -> int:
    """Bytes in the column `text` of all rows."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
