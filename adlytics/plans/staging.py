"""Staging of raw events and the four facts built from them.

A *tagload* is a page view, a *mount* an ad unit placed on a page, an
*impression* a product shown and a *click* a product clicked. `pvid` names a
page view and `did` a device. Each builder is a pure DataFrame function over
raw events in the event-file schema; filters run before the explode so Spark
pushes the event-name predicate and the column selection into the scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from adlytics import schemas
from adlytics.functions.events import (
    CLICK_ALIASES,
    MOUNT_ALIASES,
    MOUNTS,
    PRODUCT_CLICK,
    PRODUCT_IMPRESSIONS,
    TAGLOADED,
    context,
    event_time,
    name_is,
    payload,
)
from adlytics.functions.json import to_json_text
from adlytics.operators.ranking import first_row_per_key

PRODUCT_DETAIL = ["product_url", "product_name", "product_price", "product_image_url"]


def event_base(events: DataFrame) -> DataFrame:
    """Every raw event flattened: name, effective time, payload and context
    as JSON text, and the seven context fields as text. No row is dropped."""
    return events.select(
        F.col("event_name"),
        event_time().alias("event_created_at"),
        to_json_text(F.col("event_data")).alias("event_data"),
        to_json_text(F.col("event_context")).alias("event_context"),
        *[context(c).alias(c) for c in schemas.CONTEXT_FIELDS],
    )


def only_fields(events: DataFrame, fields: Collection[str]) -> DataFrame:
    """The events with NULL in all but the named fields, so that a scan reads no others.

    A name such as `event_data.products.brand_id` keeps that field of every list
    element; the lists keep their length.
    """
    def kept(column: Column, kind: DataType, name: str) -> Column:
        if name in fields:
            return column
        if not any(field.startswith(f"{name}.") for field in fields):
            return F.lit(None).cast(kind)
        if isinstance(kind, ArrayType):
            inner = [f.name for f in kind.elementType if f"{name}.{f.name}" in fields]
            return F.transform(
                F.arrays_zip(*[column[f].alias(f) for f in inner]),
                lambda element: F.struct(*[
                    (element[f.name] if f.name in inner else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in kind.elementType]))
        return F.struct(*[kept(column[f.name], f.dataType, f"{name}.{f.name}").alias(f.name) for f in kind])

    return events.select(*[kept(F.col(f.name), f.dataType, f.name).alias(f.name) for f in schemas.EVENT])


def tagload_events(events: DataFrame) -> DataFrame:
    """Page-view events that carry a page-view id."""
    return events.where(name_is(TAGLOADED) & context("pvid").isNotNull())


TAGLOAD_CARRY = ("domain", "url", "publisher_id", "did", "ua")


def tagloads(events: DataFrame, carry: int = len(TAGLOAD_CARRY)) -> DataFrame:
    """Page-view fact: one row per pvid, whole from its earliest page-view
    event (event time, NULL last). Replayed copies change nothing.

    Ties on time fall to the context fields in `TAGLOAD_CARRY` order, so
    keeping only the first `carry` of them picks the same values for those:
    a report that needs only domain and url reads and shuffles nothing else.
    """
    kept = list(TAGLOAD_CARRY[:carry])
    flat = tagload_events(events).select(
        context("pvid").alias("pvid"),
        event_time().alias("_t"),
        *[context(c).alias(c) for c in kept],
    )
    picked = first_row_per_key(flat, ["pvid"], F.col("_t"), kept, "tagload_at")
    return picked.select(*[c for c in schemas.TAGLOADS_COLUMNS if c in picked.columns])


def page_views_from_any_event(events: DataFrame) -> DataFrame:
    """Alternative page-view model: every event with a pvid counts, timed at
    the first event of that pvid; one row per distinct context of a pvid."""
    ctx = ["domain", "url", "publisher_id", "did", "ua"]
    per_context = (
        events.where(context("pvid").isNotNull())
        .select(context("pvid").alias("pvid"), *[context(c).alias(c) for c in ctx],
                event_time().alias("_t"))
        .groupBy("pvid", *ctx)
        .agg(F.min("_t").alias("_t"))
    )
    # The first sighting per pvid is a grouped minimum joined back, not a
    # window, so a pvid with very many contexts is split by AQE's skew-join
    # handling instead of being sorted in one task.
    first_seen = per_context.groupBy("pvid").agg(F.min("_t").alias("first_seen_at"))
    return per_context.join(first_seen, "pvid").select("pvid", *ctx, "first_seen_at")


def mounts(events: DataFrame, names: tuple[str, ...] = (MOUNTS,)) -> DataFrame:
    """Mount fact: one row per element of `event_data.mounts`; image_id and
    mount_index come from the element. Empty or NULL arrays give no row."""
    exploded = events.where(name_is(*names)).select(
        event_time().alias("event_created_at"),
        *[context(c).alias(c) for c in ("domain", "url", "publisher_id", "did", "pvid")],
        F.explode(payload("mounts")).alias("_m"),
    )
    return exploded.select(
        "event_created_at", "domain", "url", "publisher_id", "did", "pvid",
        F.col("_m.image_id").alias("image_id"),
        F.col("_m.mount_index").cast("int").alias("mount_index"),
    )


def mount_sizes(events: DataFrame, names: tuple[str, ...] = (MOUNTS,)) -> DataFrame:
    """Per mount event that gives mount rows: its domain and how many rows
    (`mounts`, the length of its mount list, NULL elements included).

    Summing `mounts` by domain equals counting the mount fact's rows by
    domain, without building one row per ad unit first.
    """
    size = F.size(payload("mounts"))
    return events.where(name_is(*names) & (size > 0)).select(
        context("domain").alias("domain"), size.alias("mounts"))


def mounts_with_aliases(events: DataFrame) -> DataFrame:
    """Mount fact accepting the alternative mount event spellings."""
    return mounts(events, MOUNT_ALIASES)


def impressions(events: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Impression fact: one row per element of `event_data.products`, repeats
    kept; image_id from the event, product fields from the element. The columns
    of `events` named in `also` are added to it."""
    exploded = events.where(name_is(PRODUCT_IMPRESSIONS)).select(
        event_time().alias("event_created_at"),
        *[context(c).alias(c) for c in ("domain", "url", "eid", "publisher_id", "did", "pvid")],
        payload("image_id").alias("image_id"),
        *also,
        F.explode(payload("products")).alias("_p"),
    )
    return exploded.select(
        "event_created_at", "domain", "url", "eid", "publisher_id", "did", "pvid",
        "image_id",
        F.col("_p.product_id").alias("product_id"),
        F.col("_p.product_url").alias("product_url"),
        F.col("_p.product_name").alias("product_name"),
        F.col("_p.product_price").cast(schemas.PRICE).alias("product_price"),
        F.col("_p.product_image_url").alias("product_image_url"),
        F.col("_p.brand_id").alias("brand_id"),
        *also,
    )


def impression_keys(events: DataFrame, product_fields: tuple[str, ...],
                    context_fields: tuple[str, ...] = (),
                    payload_fields: tuple[str, ...] = ()) -> DataFrame:
    """The impression fact cut to a few columns: event time, the named
    context and event payload fields and, per product shown, the named
    product fields.

    Same rows as `impressions` (an empty or NULL product list gives none, a
    NULL element one row of NULLs), but only the named fields are read from
    storage: the product list is narrowed before it is exploded, so long
    text such as names and links never leaves the scan.
    """
    kept = (*context_fields, *payload_fields)
    narrow = events.where(name_is(PRODUCT_IMPRESSIONS)).select(
        event_time().alias("event_created_at"),
        *[context(c).alias(c) for c in context_fields],
        *[payload(c).alias(c) for c in payload_fields],
        F.arrays_zip(*[payload("products")[f].alias(f) for f in product_fields]).alias("_ps"),
    )
    exploded = narrow.select("event_created_at", *kept, F.explode("_ps").alias("_p"))
    return exploded.select("event_created_at", *kept,
                           *[F.col("_p")[f].alias(f) for f in product_fields])


def clicks(events: DataFrame, names: tuple[str, ...] = (PRODUCT_CLICK,)) -> DataFrame:
    """Click fact: one row per click event; duplicate and NULL click ids kept."""
    return events.where(name_is(*names)).select(
        event_time().alias("event_created_at"),
        *[context(c).alias(c) for c in ("domain", "url", "publisher_id", "did", "pvid")],
        payload("image_id").alias("image_id"),
        payload("product_id").alias("product_id"),
        *[payload(c).alias(c) for c in PRODUCT_DETAIL[:2]],
        payload("product_price").cast(schemas.PRICE).alias("product_price"),
        payload("product_image_url").alias("product_image_url"),
        payload("brand_id").alias("brand_id"),
        payload("click_id").alias("click_id"),
    )


def click_keys(events: DataFrame) -> DataFrame:
    """Time, event id and brand of each click event."""
    return events.where(name_is(PRODUCT_CLICK)).select(
        event_time().alias("event_created_at"), context("eid").alias("eid"), payload("brand_id").alias("brand_id"))


def clicks_with_aliases(events: DataFrame) -> DataFrame:
    """Click fact accepting the alternative click event spellings."""
    return clicks(events, CLICK_ALIASES)


def event_documents(events: DataFrame) -> DataFrame:
    """Each raw event row as one JSON document (`line`): every field at every
    depth present, NULLs as JSON null, timestamps as UTC ISO-8601 text with
    microseconds and prices with all nine decimals. Parsing a line back with
    the event schema gives the input row."""
    row = F.struct(*[F.col(f.name) for f in schemas.EVENT.fields])
    return events.select(to_json_text(row, keep_nulls=True).alias("line"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Each distinct event once, as JSON object text, with its number of copies.

    Events are the same if all their fields are, nested ones included; NULL
    equals NULL.
    """
    names = [f.name for f in schemas.EVENT.fields]
    counted = events.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(
        "event_name", "event_created_at", to_json_text(F.col("event_data")).alias("event_data"),
        to_json_text(F.col("event_context")).alias("event_context"), "copies")
