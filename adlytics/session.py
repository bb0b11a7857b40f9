"""Session settings the library relies on, and where it stores tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that change results, not just speed: UTC calendar days, errors on
# bad casts instead of silent NULLs, and last-key-wins for repeated JSON keys.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for speed at scale: adaptive re-planning, skew splitting and
# coalescing of small shuffle partitions.
SPEED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this library assumes."""
    for key, value in {**RESULT_SETTINGS, **SPEED_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    The setting itself is preferred to the context's folder, which Spark
    suffixes with a per-application id.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when unset
    in a single-machine (`local`) session such as a test.

    On a cluster the folder must come from `spark.checkpoint.dir` (or the
    tables folder from `spark.adlytics.tables.dir`): a folder on one
    machine's disk is not shared with the executors and does not survive
    their loss, so its absence is an error there.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (or spark.adlytics.tables.dir) to a shared "
                         "folder: stored tables and streaming progress live there")
    path = tempfile.mkdtemp(prefix="adlytics-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def storage_root(spark: SparkSession) -> str:
    """Folder where the library stores its tables and streaming progress.

    `spark.adlytics.tables.dir` names it explicitly; otherwise it lies under
    the shared checkpoint folder, so state survives the loss of executors and
    a rerun of the driver resumes from it.
    """
    explicit = spark.conf.get("spark.adlytics.tables.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/adlytics-tables"


def table_location(spark: SparkSession, name: str, *sources: str) -> str:
    """Folder of a stored table derived from the given input locations.

    The folder is named after the table and a digest of its inputs, so tables
    built from different inputs never share state (landing manifests,
    streaming checkpoints, merge progress).
    """
    digest = hashlib.sha1("\n".join(sources).encode("utf-8")).hexdigest()[:16]
    return f"{storage_root(spark)}/{name}/{digest}"
