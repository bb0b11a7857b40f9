"""Catalogue and campaign history reduced to rows that pass their checks.

Exact copies first become one row. Every row then carries `broken`, the names
of all checks it breaks, so that one pass yields both the clean table and the
quarantine. A row that shares its key with another is set aside whether or not
the other one is: which of them is right cannot be told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.events import is_blank
from adlytics.operators import checks as C
from adlytics.plans import quality as Q

BROKEN = "broken"


def _any(*conditions: Column) -> Column:
    """Whether any condition holds; one that is NULL does not."""
    found = F.lit(False)
    for condition in conditions:
        found = found | F.coalesce(condition, F.lit(False))
    return found


def _marked(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add the names of the rules that hold for a row."""
    names = F.array(*(F.when(condition, F.lit(name)) for name, condition in rules.items()))
    return rows.withColumn(BROKEN, F.array_compact(names))


def _known_brand(rows: DataFrame, brands: DataFrame) -> DataFrame:
    return C.flag_listed(rows, ["brand_id"], brands.select(F.col("id").alias("brand_id")), "_brand_known")


def check_products(products: DataFrame, brands: DataFrame) -> DataFrame:
    """The distinct catalogue rows, each with the checks it breaks."""
    rows = _known_brand(products.distinct(), brands)
    for key in ("id", "sku"):
        rows = C.flag_listed(rows, [key], C.repeated_values(products.distinct(), [key]), f"_{key}_shared")
    return _marked(rows, {
        "product_required_fields": _any(*(F.col(name).isNull() for name in Q.PRODUCT_REQUIRED)),
        "product_unique_id": F.col("_id_shared"),
        "product_unique_sku": F.col("_sku_shared"),
        "product_brand_exists": F.col("brand_id").isNotNull() & ~F.col("_brand_known"),
        "product_prices": _any(F.col("price") <= 0, F.col("sale_price") <= 0),
        "product_blank_text": _any(is_blank(F.col("name")), is_blank(F.col("product_url"))),
        "product_urls": _any(*(~F.col(name).rlike(Q.WEB_LINK) for name in ("product_url", "image_url"))),
    }).select(*products.columns, BROKEN)


def check_campaigns(campaigns: DataFrame, brands: DataFrame) -> DataFrame:
    """The distinct campaign versions, each with the error-level checks it breaks."""
    distinct = campaigns.distinct()
    rows = _known_brand(distinct, brands)
    rows = C.flag_listed(rows, ["id", "valid_from"], Q.campaign_version_key(distinct), "_key_shared")
    rows = C.flag_listed(rows, ["id"], Q.single_current_version(distinct), "_several_current")
    return _marked(rows, {
        "campaign_required_fields": _any(*(F.col(name).isNull() for name in Q.CAMPAIGN_REQUIRED)),
        "campaign_version_key": F.col("_key_shared"),
        "campaign_brand_exists": F.col("brand_id").isNotNull() & ~F.col("_brand_known"),
        "campaign_accepted_values": _any(~F.col("product_type").isin(*Q.BILLING_MODELS)),
        "campaign_rate_ranges": _any(*(bad for _, bad in Q.bad_rates())),
        "campaign_blank_text": _any(*(is_blank(F.col(name)) for name in ("name", "company_name", "company_domain"))),
        "campaign_valid_ranges": _any(F.col("valid_from") >= F.col("valid_to")),
        "single_current_version": _any(F.col("current_record") & F.col("_several_current")),
        "current_open_end": _any(F.col("current_record") & (F.col("valid_to") != F.to_date(F.lit(Q.OPEN_END)))),
        "rate_consistency": Q.inconsistent_rates(),
    }).select(*campaigns.columns, BROKEN)


def passing(checked: DataFrame) -> DataFrame:
    """Rows that break no check, without the list of checks."""
    return checked.where(F.size(BROKEN) == 0).drop(BROKEN)


def set_aside(checked: DataFrame) -> DataFrame:
    """Rows that break a check, with all that they break."""
    return checked.where(F.size(BROKEN) > 0)
