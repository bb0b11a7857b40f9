"""Product and campaign dimensions: the catalogue seeds with declared types,
stored unchanged (every row, every campaign version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.sources import tables


def product_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue as loaded; a value that does not fit its type fails."""
    return tables.read_products(spark, path)


def campaign_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Every campaign version as loaded, overlaps and repeats included."""
    return tables.read_campaigns(spark, path)
