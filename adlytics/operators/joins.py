"""Joins against versioned dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def interval_join(facts: DataFrame, versions: DataFrame, fact_key: str,
                  version_key: str, day: Column, start: str, end: str) -> DataFrame:
    """Inner join on an equal key and `start <= day <= end` (closed range).

    Every matching version gets the fact row; NULL keys and NULL days match
    nothing. Spark broadcasts the version table if its bytes allow; else the
    join shuffles on the key and skewed keys are split.
    """
    cond = (facts[fact_key] == versions[version_key]) & day.between(versions[start], versions[end])
    return facts.join(versions, cond, "inner")


def interval_join_by_period(facts: DataFrame, versions: DataFrame, key: str, day: str,
                            start: str, end: str, period_days: int = 30) -> DataFrame:
    """The inner join of `interval_join` for long histories and hot keys.

    Time is cut into periods of `period_days` and each version's range is
    listed once per period it touches, so key and period together form the join
    key: a fact meets only versions of its own period, and the facts of one key
    spread over as many tasks as they span periods. Ranges are first cut to the
    days that facts have, so a range without an end lists no empty periods.
    `key` is in both tables and comes back once.
    """
    period = lambda column: F.floor(F.unix_date(column) / F.lit(period_days))
    first, last = (facts.agg(bound(day)).scalar() for bound in (F.min, F.max))
    listed = versions.where((F.col(start) <= F.col(end)) & (F.col(start) <= last) & (F.col(end) >= first)).withColumn(
        "_period", F.explode(F.sequence(period(F.greatest(start, first)), period(F.least(end, last)))))
    dated = facts.withColumn("_period", period(F.col(day)))
    return dated.join(listed, [key, "_period"]).where(F.col(day).between(F.col(start), F.col(end))).drop("_period")
