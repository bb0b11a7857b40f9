"""Column expressions over raw events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased event names the reports are built on.
TAGLOADED = "tagloaded"
MOUNTS = "mounts"
PRODUCT_IMPRESSIONS = "productimpressions"
PRODUCT_CLICK = "productclick"

# Further spellings some collectors send, accepted by the alias variants.
MOUNT_ALIASES = ("mounts", "mount", "adunit_mount")
CLICK_ALIASES = ("productclick", "product_click", "click")


def event_time(created: str = "event_created_at",
               ingested: str = "event_context.ingested_at") -> Column:
    """Device time of the event, or the collector's receive time when missing."""
    return F.coalesce(F.col(created), F.col(ingested))


def event_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def name_is(*names: str, column: str = "event_name") -> Column:
    """Case-insensitive, untrimmed match of the event name against names."""
    lowered = F.lower(F.col(column))
    if len(names) == 1:
        return lowered == F.lit(names[0])
    return lowered.isin(list(names))


def context(field: str) -> Column:
    """A context field as text; NULL when the whole context is NULL."""
    return F.col(f"event_context.{field}")


def payload(field: str) -> Column:
    """A payload field; NULL when the payload is NULL."""
    return F.col(f"event_data.{field}")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def is_blank(col: Column) -> Column:
    """True for text that is empty once leading and trailing spaces are cut.

    Only the space character counts; tabs and newlines make text non-blank.
    """
    return F.regexp_replace(col, r"^ +| +$", "") == F.lit("")


def first_of(cols: Iterable[Column]) -> Column:
    return F.coalesce(*cols)
