"""The versioned table store: a write that fails midway leaves the previous
version in force, and the next complete write replaces it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlytics.sources import store


def test_failed_write_keeps_the_previous_version(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    first = store.publish(spark.range(5).toDF("id"), table)
    assert store.latest_version(spark, table) == first

    # The third row cannot be cast, so the job fails while writing.
    failing = spark.range(5).select(
        F.when(F.col("id") == 2, F.lit("not a number"))
        .otherwise(F.col("id").cast("string")).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.publish(failing, table)
    assert store.latest_version(spark, table) == first
    assert sorted(r["id"] for r in store.read_latest(spark, table).collect()) == [0, 1, 2, 3, 4]

    second = store.publish(spark.range(7).toDF("id"), table)
    assert store.latest_version(spark, table) == second != first
    assert store.read_latest(spark, table).count() == 7


def test_publish_and_read_returns_the_stored_rows(spark, scratch_dir):
    df = spark.range(4).select((F.col("id") * 2).alias("twice"), F.lit("x").alias("tag"))
    stored = store.publish_and_read(df, f"{scratch_dir}/t")
    assert stored.columns == ["twice", "tag"]
    assert sorted(r["twice"] for r in stored.collect()) == [0, 2, 4, 6]
