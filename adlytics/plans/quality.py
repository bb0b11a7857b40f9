"""The declared data checks over events, the catalogue, campaigns and brands,
and the report that runs them all.

Every check returns its violations; an empty result passes. Severity `error`
stops a build's dependants, `warn` only reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.operators import checks as C

OPEN_END = "9999-12-31"
BILLING_MODELS = ("CPC", "CPA", "CPM")
# Rate column each billing model must fill; the other two must stay NULL.
RATE_OF_MODEL = {"CPC": "cpc_rate", "CPM": "cpm_rate", "CPA": "cpa_percentage"}
RATE_COLUMNS = ("cpc_rate", "cpm_rate", "cpa_percentage")
# A web link: http:// or https:// and at least one more character, newline included.
WEB_LINK = r"(?s)^https?://.+"

PRODUCT_REQUIRED = ("id", "brand_id", "sku", "name", "price", "created_at")
CAMPAIGN_REQUIRED = ("id", "name", "brand_id", "company_name", "created_at",
                     "valid_from", "valid_to", "current_record")


# --- event facts -------------------------------------------------------------

def event_name_not_null(base: DataFrame) -> DataFrame:
    return base.where(F.col("event_name").isNull()).select(
        "event_created_at", "eid", "publisher_id", "domain", "url", "did", "ua", "pvid")


def tagloads_missing_time(tagloads: DataFrame) -> DataFrame:
    return tagloads.where(F.col("tagload_at").isNull()).select("pvid", "domain", "url")


def tagloads_unique_pvid(tagloads: DataFrame) -> DataFrame:
    return C.repeated_values(tagloads, ["pvid"])


def impressions_missing_product(impressions: DataFrame) -> DataFrame:
    return impressions.where(F.col("product_id").isNull()).select(
        "event_created_at", "eid", "domain", "pvid", "image_id")


def clicks_missing_product(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("product_id").isNull()).select(
        "event_created_at", "click_id", "domain", "pvid")


def duplicate_click_ids(clicks: DataFrame) -> DataFrame:
    """Click ids on more than one click row; NULL ids form one group."""
    return C.repeated_values(clicks, ["click_id"], "c", skip_nulls=False)


# --- product catalogue -------------------------------------------------------

def product_required_fields(products: DataFrame) -> DataFrame:
    return C.null_fields(products, ["id"], PRODUCT_REQUIRED)


def product_unique_id(products: DataFrame) -> DataFrame:
    return C.repeated_values(products, ["id"])


def product_unique_sku(products: DataFrame) -> DataFrame:
    return C.repeated_values(products, ["sku"])


def product_brand_exists(products: DataFrame, brands: DataFrame) -> DataFrame:
    return C.orphans(products, "brand_id", brands, "id", ["id", "brand_id"])


def product_prices(products: DataFrame) -> DataFrame:
    bad = (F.col("price") <= 0) | (F.col("sale_price").isNotNull() & (F.col("sale_price") <= 0))
    return products.where(bad).select("id", "sku", "price", "sale_price")


def product_positive_prices(products: DataFrame) -> DataFrame:
    rules = [(c, F.coalesce(F.col(c) <= 0, F.lit(False))) for c in ("price", "sale_price")]
    return C.column_violations(products, ["id"], rules, "double")


def product_blank_text(products: DataFrame) -> DataFrame:
    return C.blank_fields(products, ["id"], ["name", "product_url"])


def product_urls(products: DataFrame) -> DataFrame:
    rules = [(c, F.coalesce(~F.col(c).rlike(WEB_LINK), F.lit(False)))
             for c in ("product_url", "image_url")]
    return C.column_violations(products, ["id"], rules, "string")


# --- campaign history --------------------------------------------------------

def campaign_required_fields(campaigns: DataFrame) -> DataFrame:
    return C.null_fields(campaigns, ["id", "valid_from"], CAMPAIGN_REQUIRED)


def campaign_version_key(campaigns: DataFrame) -> DataFrame:
    return C.repeated_values(campaigns, ["id", "valid_from"], skip_nulls=False)


def campaign_brand_exists(campaigns: DataFrame, brands: DataFrame) -> DataFrame:
    return C.orphans(campaigns, "brand_id", brands, "id", ["id", "valid_from", "brand_id"])


def campaign_accepted_values(campaigns: DataFrame) -> DataFrame:
    """Billing models outside CPC/CPA/CPM. current_record, being boolean,
    can only be true, false or NULL and so never fails its own rule."""
    return C.disallowed_values(campaigns, "product_type", BILLING_MODELS)


def bad_rates() -> list[tuple[str, Column]]:
    """Each rate column with the condition under which its value is out of range."""
    return [
        ("cpc_rate", F.coalesce(F.col("cpc_rate") <= 0, F.lit(False))),
        ("cpm_rate", F.coalesce(F.col("cpm_rate") <= 0, F.lit(False))),
        ("cpa_percentage", F.coalesce(~F.col("cpa_percentage").between(0, 1), F.lit(False))),
    ]


def campaign_rate_ranges(campaigns: DataFrame) -> DataFrame:
    return C.column_violations(campaigns, ["id", "valid_from"], bad_rates(), "double")


def campaign_blank_text(campaigns: DataFrame) -> DataFrame:
    return C.blank_fields(campaigns, ["id", "valid_from"],
                          ["name", "company_name", "company_domain"])


def campaign_valid_ranges(campaigns: DataFrame) -> DataFrame:
    return campaigns.where(F.col("valid_from") >= F.col("valid_to")).select(
        "id", "valid_from", "valid_to")


def single_current_version(campaigns: DataFrame) -> DataFrame:
    return (campaigns.where(F.col("current_record"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("current_record_count"))
            .where(F.col("current_record_count") > 1))


def current_open_end(campaigns: DataFrame) -> DataFrame:
    return (campaigns.where(F.col("current_record")
                            & (F.col("valid_to") != F.to_date(F.lit(OPEN_END))))
            .select("id", "current_record", "valid_to"))


def campaign_history_contiguous(campaigns: DataFrame) -> DataFrame:
    """Versions not starting the day after the previous version ends.

    The window holds one campaign's few versions, never a large group.
    Equal starts are ordered by their end so the result is repeatable.
    """
    by_start = Window.partitionBy("id").orderBy(F.asc_nulls_last("valid_from"),
                                                F.asc_nulls_last("valid_to"))
    prev = campaigns.select("id", "valid_from",
                            F.lag("valid_to").over(by_start).alias("prev_valid_to"))
    gap = F.datediff("valid_from", "prev_valid_to")
    # A NULL start cannot be compared and passes, as in three-valued logic.
    return prev.where(F.col("prev_valid_to").isNotNull() & (gap != 1))


def inconsistent_rates() -> Column:
    """Whether a version's filled rate columns do not match its billing model."""
    bad = F.lit(False)
    for model, own in RATE_OF_MODEL.items():
        wrong = F.col(own).isNull()
        for other in RATE_COLUMNS:
            if other != own:
                wrong = wrong | F.col(other).isNotNull()
        bad = bad | ((F.col("product_type") == model) & wrong)
    return F.coalesce(bad, F.lit(False))


def rate_consistency(campaigns: DataFrame) -> DataFrame:
    return campaigns.where(inconsistent_rates()).select("id", "product_type", *RATE_COLUMNS)


def seed_column_types(spark: SparkSession, products: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    rows = (C.type_mismatches("products", products, {"created_at": "date"})
            + C.type_mismatches("campaign_versions", campaigns,
                                {c: "date" for c in ("created_at", "valid_from", "valid_to")}))
    return spark.createDataFrame(rows, "relation string, column_name string, actual_type string")


# --- the declared suite ------------------------------------------------------

@dataclass(frozen=True)
class Check:
    name: str
    relation: str
    severity: str
    run: Callable[[dict[str, DataFrame]], DataFrame]


def declared_checks(spark: SparkSession) -> list[Check]:
    """Every declared check, keyed by the relation it guards."""
    e = "error"
    return [
        Check("event_name_not_null", "event_base", e, lambda t: event_name_not_null(t["event_base"])),
        Check("tagloads_missing_time", "tagloads", e, lambda t: tagloads_missing_time(t["tagloads"])),
        Check("tagloads_unique_pvid", "tagloads", e, lambda t: tagloads_unique_pvid(t["tagloads"])),
        Check("impressions_missing_product", "impressions", e,
              lambda t: impressions_missing_product(t["impressions"])),
        Check("clicks_missing_product", "clicks", e, lambda t: clicks_missing_product(t["clicks"])),
        Check("duplicate_click_ids", "clicks", e, lambda t: duplicate_click_ids(t["clicks"])),
        Check("product_required_fields", "products", e, lambda t: product_required_fields(t["products"])),
        Check("product_unique_id", "products", e, lambda t: product_unique_id(t["products"])),
        Check("product_unique_sku", "products", e, lambda t: product_unique_sku(t["products"])),
        Check("product_brand_exists", "products", e,
              lambda t: product_brand_exists(t["products"], t["brands"])),
        Check("product_prices", "products", e, lambda t: product_prices(t["products"])),
        Check("product_positive_prices", "products", e, lambda t: product_positive_prices(t["products"])),
        Check("product_blank_text", "products", e, lambda t: product_blank_text(t["products"])),
        Check("product_urls", "products", e, lambda t: product_urls(t["products"])),
        Check("campaign_required_fields", "campaigns", e, lambda t: campaign_required_fields(t["campaigns"])),
        Check("campaign_version_key", "campaigns", e, lambda t: campaign_version_key(t["campaigns"])),
        Check("campaign_brand_exists", "campaigns", e,
              lambda t: campaign_brand_exists(t["campaigns"], t["brands"])),
        Check("campaign_accepted_values", "campaigns", e, lambda t: campaign_accepted_values(t["campaigns"])),
        Check("campaign_rate_ranges", "campaigns", e, lambda t: campaign_rate_ranges(t["campaigns"])),
        Check("campaign_blank_text", "campaigns", e, lambda t: campaign_blank_text(t["campaigns"])),
        Check("campaign_valid_ranges", "campaigns", e, lambda t: campaign_valid_ranges(t["campaigns"])),
        Check("single_current_version", "campaigns", e, lambda t: single_current_version(t["campaigns"])),
        Check("current_open_end", "campaigns", e, lambda t: current_open_end(t["campaigns"])),
        Check("campaign_history_contiguous", "campaigns", "warn",
              lambda t: campaign_history_contiguous(t["campaigns"])),
        Check("rate_consistency", "campaigns", e, lambda t: rate_consistency(t["campaigns"])),
        Check("seed_column_types", "seeds", e,
              lambda t: seed_column_types(spark, t["products"], t["campaigns"])),
    ]


def quality_report(spark: SparkSession, tables: dict[str, DataFrame],
                   relations: set[str] | None = None) -> DataFrame:
    """One status row per declared check: check, relation, severity,
    failures and status (pass, warn or error).

    Each check reduces to one global count, so the union that Spark runs is
    a set of partial aggregates; no violation row reaches the driver.
    """
    parts = []
    for check in declared_checks(spark):
        if relations is not None and check.relation not in relations:
            continue
        failures = check.run(tables).agg(F.count(F.lit(1)).alias("failures"))
        status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(check.severity))
        parts.append(failures.select(
            F.lit(check.name).alias("check"), F.lit(check.relation).alias("relation"),
            F.lit(check.severity).alias("severity"), F.col("failures"), status.alias("status")))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
