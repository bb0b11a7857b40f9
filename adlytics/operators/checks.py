"""Generic data checks. Each returns its violations as a DataFrame; an empty
result passes. Row rules run as one narrow pass (no shuffle): every rule of a
row becomes an optional struct in an array, and the array is exploded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.events import is_blank


def column_violations(df: DataFrame, ids: Sequence[str],
                      rules: Sequence[tuple[str, Column]],
                      value_type: str | None = None) -> DataFrame:
    """One row per (input row, rule) whose condition is true.

    rules: (column name, failing condition). Output: ids, column_name, and a
    `value` of the checked column cast to value_type when one is given.
    """
    fields = []
    for name, failing in rules:
        parts = [F.lit(name).alias("column_name")]
        if value_type is not None:
            parts.append(F.col(name).cast(value_type).alias("value"))
        fields.append(F.when(failing, F.struct(*parts)))
    hits = F.filter(F.array(*fields), lambda x: x.isNotNull())
    exploded = df.select(*ids, F.explode(hits).alias("_v"))
    out = [*ids, F.col("_v.column_name").alias("column_name")]
    if value_type is not None:
        out.append(F.col("_v.value").alias("value"))
    return exploded.select(*out)


def null_fields(df: DataFrame, ids: Sequence[str], required: Sequence[str]) -> DataFrame:
    """One row per (row, required column) whose value is NULL."""
    return column_violations(df, ids, [(c, F.col(c).isNull()) for c in required])


def blank_fields(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose non-NULL text is empty after cutting spaces."""
    return column_violations(df, ids, [(c, F.coalesce(is_blank(F.col(c)), F.lit(False)))
                                       for c in columns])


def repeated_values(df: DataFrame, keys: Sequence[str], count_name: str = "n",
                    skip_nulls: bool = True) -> DataFrame:
    """Key values held by more than one row, with their counts. With
    skip_nulls a row with any NULL key is ignored; otherwise NULLs group."""
    rows = df
    if skip_nulls:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
            columns: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL key has no match in the parent."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    found = child.where(F.col(key).isNotNull())
    return (found.join(keys, found[key] == keys["_parent_key"], "left_anti")
            .select(*columns))


def flag_listed(df: DataFrame, keys: Sequence[str], listed: DataFrame, flag: str) -> DataFrame:
    """Add the boolean `flag`: whether a row's keys are among those `listed`; NULL equals NULL."""
    found = listed.select(*(F.col(key).alias(f"_listed_{key}") for key in keys), F.lit(True).alias(flag)).distinct()
    same = [F.col(key).eqNullSafe(F.col(f"_listed_{key}")) for key in keys]
    return (df.join(found, same, "left").drop(*(f"_listed_{key}" for key in keys))
            .withColumn(flag, F.coalesce(flag, F.lit(False))))


def disallowed_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside `allowed`, with its count."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
    return (bad.groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(column).alias("column_name"), "value", "n"))


def type_mismatches(relation: str, df: DataFrame, expected: dict[str, str]) -> list[tuple]:
    """(relation, column, actual type) for columns whose type differs.

    Reads the schema only; no data is scanned.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(relation, c, types.get(c, "missing")) for c, want in expected.items()
            if types.get(c) != want]
