"""Declared types of the event files, the catalogue seeds and the facts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(38, 9)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_FIELDS = (
    ("product_id", StringType()),
    ("brand_id", StringType()),
    ("product_url", StringType()),
    ("product_name", StringType()),
    ("product_price", PRICE),
    ("product_image_url", StringType()),
)

MOUNT_ELEMENT = _struct(("image_id", StringType()), ("mount_index", IntegerType()))
PRODUCT_ELEMENT = _struct(*PRODUCT_FIELDS)

EVENT_DATA = _struct(
    ("image_id", StringType()),
    ("click_id", StringType()),
    ("product_id", StringType()),
    ("brand_id", StringType()),
    ("product_url", StringType()),
    ("product_name", StringType()),
    ("product_price", PRICE),
    ("product_image_url", StringType()),
    ("mounts", ArrayType(MOUNT_ELEMENT, True)),
    ("products", ArrayType(PRODUCT_ELEMENT, True)),
)

CONTEXT_FIELDS = ("eid", "publisher_id", "domain", "url", "did", "ua", "pvid")

EVENT_CONTEXT = _struct(
    ("ingested_at", TimestampType()),
    *[(name, StringType()) for name in CONTEXT_FIELDS],
)

# One raw event as the collector writes it to Parquet.
EVENT = _struct(
    ("event_name", StringType()),
    ("event_created_at", TimestampType()),
    ("event_data", EVENT_DATA),
    ("event_context", EVENT_CONTEXT),
)

# Product catalogue seed, in declared column order.
PRODUCT_SEED = _struct(
    ("id", StringType()),
    ("brand_id", StringType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("product_url", StringType()),
    ("image_url", StringType()),
    ("price", DoubleType()),
    ("sale_price", DoubleType()),
    ("created_at", DateType()),
)

# Campaign history seed: one row per campaign version.
CAMPAIGN_SEED = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("brand_id", StringType()),
    ("product_type", StringType()),
    ("cpc_rate", DoubleType()),
    ("cpm_rate", DoubleType()),
    ("cpa_percentage", DoubleType()),
    ("company_name", StringType()),
    ("company_domain", StringType()),
    ("created_at", DateType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("current_record", BooleanType()),
)

BRAND = _struct(("id", StringType()), ("name", StringType()))

# Column order of the stored facts.
TAGLOADS_COLUMNS = ["pvid", "domain", "url", "publisher_id", "did", "ua", "tagload_at"]
MOUNTS_COLUMNS = [
    "event_created_at", "domain", "url", "publisher_id", "did", "pvid",
    "image_id", "mount_index",
]
IMPRESSIONS_COLUMNS = [
    "event_created_at", "domain", "url", "eid", "publisher_id", "did", "pvid",
    "image_id", "product_id", "product_url", "product_name", "product_price",
    "product_image_url", "brand_id",
]
CLICKS_COLUMNS = [
    "event_created_at", "domain", "url", "publisher_id", "did", "pvid",
    "image_id", "product_id", "product_url", "product_name", "product_price",
    "product_image_url", "brand_id", "click_id",
]
