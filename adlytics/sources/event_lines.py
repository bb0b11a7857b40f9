"""Raw JSON event lines from the second collector, parsed into typed events.

Each line is parsed once into a VARIANT (last value wins for a repeated key,
keys are case-sensitive), the known keys are cast out of it, and every value
that must convert (times, mount indexes, prices, array shapes) is checked.
A line breaking any rule is set aside with the first rule it breaks; every
other line becomes one row in the event-file schema. All of it is built-in
expressions over one narrow pass: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics import schemas
from adlytics.functions import parsing
from adlytics.functions.json import to_json_text

_TOP = ("struct<event_name string, event_created_at string, "
        "event_data variant, event_context variant>")
_DATA_SCALARS = ("image_id", "click_id", "product_id", "brand_id", "product_url",
                 "product_name", "product_price", "product_image_url")
_DATA = ("struct<" + ", ".join(f"{c} string" for c in _DATA_SCALARS)
         + ", mounts variant, products variant>")
_CONTEXT = ("struct<ingested_at string, "
            + ", ".join(f"{c} string" for c in schemas.CONTEXT_FIELDS) + ">")
_PRODUCT = "struct<" + ", ".join(f"{name} string" for name, _ in schemas.PRODUCT_FIELDS) + ">"
_MOUNT = "struct<image_id string, mount_index string>"

# Reasons a line is set aside, in the order the rules are tested.
NOT_AN_OBJECT = "not a JSON object"
BAD_TIME = "time is not ISO-8601"
BAD_MOUNT_INDEX = "mount_index is not an integer"
BAD_PRICE = "product_price is not numeric"
NOT_AN_ARRAY = "mounts or products is neither an array nor null"


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def _array(v: Column) -> tuple[Column, Column]:
    """(elements as variants, wrong shape): present, not null, not an array."""
    elements = _get(v, "$", "array<variant>")
    wrong = v.isNotNull() & ~_is_json_null(v) & elements.isNull()
    return elements, wrong


def _any_bad(checked: Column) -> Column:
    return F.coalesce(F.exists(checked, lambda x: x["bad"]), F.lit(False))


def _values(checked: Column) -> Column:
    return F.transform(checked, lambda x: x["value"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input line with `reason` (NULL when it parses) and, for lines
    that parse, the typed event columns of the event-file schema."""
    doc = F.try_parse_json(F.col("line"))
    top = _get(doc, "$", _TOP)
    staged = lines.select("source_file", "line", top.alias("_top"))

    data = _get(F.col("_top.event_data"), "$", _DATA)
    ctx = _get(F.col("_top.event_context"), "$", _CONTEXT)
    staged = staged.select("source_file", "line", "_top", data.alias("_d"), ctx.alias("_c"))

    created, created_bad = parsing.iso_timestamp(F.col("_top.event_created_at"))
    ingested, ingested_bad = parsing.iso_timestamp(F.col("_c.ingested_at"))
    mounts, mounts_shape_bad = _array(F.col("_d.mounts"))
    products, products_shape_bad = _array(F.col("_d.products"))
    click_price, click_price_bad = parsing.price(F.col("_d.product_price"))

    def mount_of(e: Column) -> Column:
        raw = _get(e, "$", _MOUNT)
        index, bad = parsing.integer(raw["mount_index"])
        typed = F.when(~_is_json_null(e), F.struct(
            raw["image_id"].alias("image_id"), index.alias("mount_index")))
        return F.struct(typed.alias("value"), F.coalesce(bad, F.lit(False)).alias("bad"))

    def product_of(e: Column) -> Column:
        raw = _get(e, "$", _PRODUCT)
        value, bad = parsing.price(raw["product_price"])
        fields = [value.alias(name) if name == "product_price" else raw[name].alias(name)
                  for name, _ in schemas.PRODUCT_FIELDS]
        typed = F.when(~_is_json_null(e), F.struct(*fields))
        return F.struct(typed.alias("value"), F.coalesce(bad, F.lit(False)).alias("bad"))

    checked = staged.select(
        "source_file", "line", "_top", "_d", "_c",
        created.alias("_created"), ingested.alias("_ingested"),
        F.transform(mounts, mount_of).alias("_mounts"),
        F.transform(products, product_of).alias("_products"),
        click_price.alias("_price"),
        (created_bad | ingested_bad).alias("_time_bad"),
        click_price_bad.alias("_click_price_bad"),
        (mounts_shape_bad | products_shape_bad).alias("_shape_bad"),
    )

    reason = (
        F.when(F.col("_top").isNull(), F.lit(NOT_AN_OBJECT))
        .when(F.col("_time_bad"), F.lit(BAD_TIME))
        .when(_any_bad(F.col("_mounts")), F.lit(BAD_MOUNT_INDEX))
        .when(F.col("_click_price_bad") | _any_bad(F.col("_products")), F.lit(BAD_PRICE))
        .when(F.col("_shape_bad"), F.lit(NOT_AN_ARRAY))
    )

    data_fields = [F.col("_price").alias(c) if c == "product_price" else F.col(f"_d.{c}").alias(c)
                   for c in _DATA_SCALARS]
    event_data = F.when(F.col("_d").isNotNull(), F.struct(
        *data_fields,
        _values(F.col("_mounts")).alias("mounts"),
        _values(F.col("_products")).alias("products"),
    ))
    event_context = F.when(F.col("_c").isNotNull(), F.struct(
        F.col("_ingested").alias("ingested_at"),
        *[F.col(f"_c.{c}").alias(c) for c in schemas.CONTEXT_FIELDS],
    ))
    return checked.select(
        "source_file", "line", reason.alias("reason"),
        F.col("_top.event_name").alias("event_name"),
        F.col("_created").alias("event_created_at"),
        event_data.cast(schemas.EVENT_DATA).alias("event_data"),
        event_context.cast(schemas.EVENT_CONTEXT).alias("event_context"),
    )


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Lines that parse, as typed events in the event-file schema."""
    return parsed.where(F.col("reason").isNull()).select(
        *[f.name for f in schemas.EVENT.fields])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, unchanged, with the file that held them and why."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line", "reason")


def parsed_as_text(parsed: DataFrame) -> DataFrame:
    """Accepted lines with payload and context rendered as JSON object text."""
    return parsed.where(F.col("reason").isNull()).select(
        "source_file", "event_name", "event_created_at",
        to_json_text(F.col("event_data")).alias("event_data"),
        to_json_text(F.col("event_context")).alias("event_context"),
    )
