"""Keep-first and top-k operators that stay safe on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_PICK = "__pick"


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                      carry: Sequence[str], order_alias: str) -> DataFrame:
    """One row per key: the row with the smallest `order`, NULL order last.

    Written as a grouped minimum over a struct rather than a window, so Spark
    aggregates partially before the shuffle and a key's rows never have to be
    sorted together. The struct compares (order is NULL, order, *carry), so a
    NULL order loses to any real one and ties fall to the carried columns in
    their natural order. `order` is returned as `order_alias`.
    """
    ranked = F.struct(
        order.isNull().alias("_missing"),
        order.alias(order_alias),
        *[F.col(c).alias(c) for c in carry],
    )
    picked = df.groupBy(*keys).agg(F.min(ranked).alias(_PICK))
    return picked.select(
        *keys,
        *[F.col(f"{_PICK}.{c}").alias(c) for c in carry],
        F.col(f"{_PICK}.{order_alias}").alias(order_alias),
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """At most k rows per group by `order`; rows tied at the cut are dropped.

    `row_number() <= k` is the pattern Spark's optimizer rewrites into a
    partial group limit ahead of the shuffle, so each map task sends at most
    k rows per group and a hot group never lands whole in one task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) <= k)
        .drop(_RANK)
    )
