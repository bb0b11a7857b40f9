"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(`ad_events.parquet`, `event_lines.parquet`, `products.parquet`,
`campaign_versions.parquet`, `brands.parquet`, `seed_lines.parquet`) and returns a DataFrame.
Jobs that the pipeline stores (facts, dimensions, reports, landed tables)
write a new version under the session's table folder and return the stored
rows; the others return the lazily planned result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlytics import schemas
from adlytics.functions.events import PRODUCT_CLICK
from adlytics.plans import (
    attribution, billing, build, cleaning, dimensions, incremental, journeys, quality, reports, rolling_reach, staging, views,
    visits,
)
from adlytics.session import configure, table_location
from adlytics.sources import deliveries, event_lines, event_slices, landing, store, tables
from adlytics.streaming import events as streams


class Inputs:
    """The input tables of one folder, read with their declared types."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def events(self) -> DataFrame:
        return landing.read_events(self.spark, self.path("ad_events"))

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.path("event_lines")).select("source_file", "line")

    def products(self) -> DataFrame:
        return tables.read_products(self.spark, self.path("products"))

    def campaigns(self) -> DataFrame:
        return tables.read_campaigns(self.spark, self.path("campaign_versions"))

    def brands(self) -> DataFrame:
        return tables.read_brands(self.spark, self.path("brands"))

    def location(self, name: str, *inputs: str) -> str:
        return table_location(self.spark, name, *[self.path(i) for i in inputs])


def _stored(df: DataFrame, inputs: Inputs, name: str, *sources: str) -> DataFrame:
    """Publish df as the next version of a stored table and return it."""
    return store.publish_and_read(df, inputs.location(name, *sources))


# --- landing and raw documents ----------------------------------------------------

def land_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every event file as the raw event table, replacing the last load."""
    i = Inputs(spark, root)
    raw, _ = landing.land_all(spark, i.path("ad_events"), i.location("raw_events", "ad_events"))
    return raw


def event_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event file found: rows loaded and whether it was loaded or skipped."""
    i = Inputs(spark, root)
    _, report = landing.land_all(spark, i.path("ad_events"), i.location("raw_events", "ad_events"))
    return report


def land_new_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Append event files not landed before; return the landed raw table."""
    i = Inputs(spark, root)
    return landing.land_new(spark, i.path("ad_events"), i.location("raw_events_incremental", "ad_events"))


def load_event_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Events of all readable files that publishers delivered, as landed events with their file."""
    i = Inputs(spark, root)
    files = i.spark.read.parquet(i.path("event_files")).select("file_name", F.unbase64("content").alias("content"))
    events = deliveries.load_deliveries(files, i.location("delivered_events", "event_files"))
    return landing.to_raw(events.withColumnRenamed("file_name", "source_file_name")).select(
        F.col("source_file_name").alias("file_name"), *landing.RAW_COLUMNS)


def _sliced_events(i: Inputs) -> str:
    """Store all events by type and day; return the table's folder."""
    table = i.location("events_by_day", "ad_events")
    event_slices.store_events(i.events(), table)
    return table


def store_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    """All events stored by type and day: one row for each slice."""
    stored = event_slices.list_slices(spark, _sliced_events(Inputs(spark, root)))
    return stored.select("event_type", "event_day", "rows", "first_event_at", "last_event_at")


def top_clicked_products_from_slices(spark: SparkSession, root: str) -> DataFrame:
    """The final week's most-clicked products, read from its seven stored days of clicks."""
    i = Inputs(spark, root)
    week = event_slices.read_final_days(spark, _sliced_events(i), PRODUCT_CLICK)
    return reports.top_clicked_products_final_week(staging.clicks(week), i.products())


def pack_event_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per raw event row, NULL fields kept."""
    i = Inputs(spark, root)
    return _stored(staging.event_documents(i.events()), i, "raw_documents", "ad_events")


def _parsed_lines(i: Inputs) -> DataFrame:
    """Every JSON line parsed once and stored with its reason (NULL when it
    parses). The accepted and the set-aside rows are then two cheap column
    filters over one pass; a filter on the reason of an unstored parse is
    pushed into the parse and would re-run it for each rule it tests."""
    return _stored(event_lines.parse_lines(i.lines()), i, "parsed_lines", "event_lines")


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed events parsed from the raw JSON lines; bad lines quarantined."""
    i = Inputs(spark, root)
    parsed = _parsed_lines(i)
    store.publish(event_lines.rejected_lines(parsed), i.location("line_quarantine", "event_lines"))
    return event_lines.parsed_as_text(parsed)


def event_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON lines that cannot be parsed, with their file and the reason."""
    return event_lines.rejected_lines(_parsed_lines(Inputs(spark, root)))


def _both_feeds(i: Inputs) -> DataFrame:
    return i.events().unionByName(event_lines.accepted_events(_parsed_lines(i)))


def tagloads_fact_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Page-view fact over the event files and the parsed JSON lines."""
    return staging.tagloads(_both_feeds(Inputs(spark, root)))


def impressions_fact_both_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Impression fact over the event files and the parsed JSON lines."""
    return staging.impressions(_both_feeds(Inputs(spark, root)))


# --- staging and facts -----------------------------------------------------------

def stage_event_base(spark: SparkSession, root: str) -> DataFrame:
    return staging.event_base(Inputs(spark, root).events())


def build_tagloads_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _stored(staging.tagloads(i.events()), i, "tagloads", "ad_events")


def build_mounts_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _stored(staging.mounts(i.events()), i, "mounts", "ad_events")


def build_impressions_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _stored(staging.impressions(i.events()), i, "impressions", "ad_events")


def build_clicks_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _stored(staging.clicks(i.events()), i, "clicks", "ad_events")


def page_views_from_any_event(spark: SparkSession, root: str) -> DataFrame:
    return staging.page_views_from_any_event(Inputs(spark, root).events())


def mounts_fact_with_aliases(spark: SparkSession, root: str) -> DataFrame:
    return staging.mounts_with_aliases(Inputs(spark, root).events())


def clicks_fact_with_aliases(spark: SparkSession, root: str) -> DataFrame:
    return staging.clicks_with_aliases(Inputs(spark, root).events())


def build_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    dim = dimensions.product_dimension(spark, i.path("products"))
    return _stored(dim, i, "dim_products", "products")


def build_campaign_dimension(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    dim = dimensions.campaign_dimension(spark, i.path("campaign_versions"))
    return _stored(dim, i, "dim_campaigns", "campaign_versions")


def load_product_csv(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue from the records of its CSV files."""
    return _load_seed(Inputs(spark, root), "seeds/dim_product/", schemas.PRODUCT_SEED, "csv_products")


def load_campaign_csv(spark: SparkSession, root: str) -> DataFrame:
    """The campaign history from the records of its CSV files."""
    return _load_seed(Inputs(spark, root), "seeds/dim_campaign/", schemas.CAMPAIGN_SEED, "csv_campaigns")


def _load_seed(i: Inputs, folder: str, schema: StructType, name: str) -> DataFrame:
    lines = i.spark.read.parquet(i.path("seed_lines"))
    return _stored(tables.parse_seed_records(lines, folder, schema), i, name, "seed_lines")


def trace_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Each page view with its ad units, shown products and clicks."""
    i = Inputs(spark, root)
    return _stored(journeys.trace_page_views(i.events()), i, "page_view_steps", "ad_events")


def credit_clicks_to_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Each click with the last time its device had been shown the product."""
    events = Inputs(spark, root).events()
    return journeys.credit_clicks(staging.clicks(events),
                                  staging.impression_keys(events, ("product_id",), ("did", "eid")))


# --- reports ---------------------------------------------------------------------

def top_articles_by_domain(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    report = reports.top_articles_by_domain(staging.tagloads(i.events(), carry=2))
    return _stored(report, i, "top_articles_by_domain", "ad_events")


def article_tagload_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.article_tagload_counts(staging.tagloads(Inputs(spark, root).events(), carry=2))


def click_final_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.click_final_week_bounds(staging.clicks(Inputs(spark, root).events()))


def final_week_product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return reports.final_week_product_clicks(staging.clicks(Inputs(spark, root).events()))


def top_clicked_products_final_week(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    report = reports.top_clicked_products_final_week(staging.clicks(i.events()), i.products())
    return _stored(report, i, "top_clicked_products_final_week", "ad_events", "products")


def fill_rate_by_domain(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    events = i.events()
    report = reports.fill_rate_from_counts(
        reports.domain_mount_totals(staging.mount_sizes(events)),
        reports.domain_counts(staging.tagloads(events, carry=1), "tagloads"))
    return _stored(report, i, "fill_rate_by_domain", "ad_events")


def fill_rate_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Ad units mounted per page view for each publisher."""
    i = Inputs(spark, root)
    events = i.events()
    report = reports.fill_rate_by_publisher(staging.mounts(events), staging.tagloads(events))
    return _stored(report, i, "fill_rate_by_publisher", "ad_events")


def click_through_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per distinct event that showed each product."""
    i = Inputs(spark, root)
    report = reports.click_through_rate_by_product(staging.clicks(i.events()), _shown_products(i))
    return _stored(report, i, "click_through_rate_by_product", "ad_events")


def daily_reach_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices shown each brand per UTC day."""
    i = Inputs(spark, root)
    shown = staging.impression_keys(i.events(), ("brand_id",), ("did",))
    return _stored(reports.daily_reach_by_brand(shown), i, "daily_reach_by_brand", "ad_events")


def rolling_reach_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Estimated devices reached by each brand in the 7 and 28 days up to each day."""
    i = Inputs(spark, root)
    summaries = rolling_reach.store_daily_devices(_devices(i), i.location("daily_devices", "ad_events"))
    return rolling_reach.rolling_reach(summaries)


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events and how often the collector received each."""
    i = Inputs(spark, root)
    return _stored(staging.distinct_events(i.events()), i, "distinct_events", "ad_events")


def _devices(i: Inputs) -> DataFrame:
    """Device and brand of each impression row, read without product text."""
    return staging.impression_keys(i.events(), ("brand_id",), ("did",))


def _shown_products(i: Inputs) -> DataFrame:
    """Event, product and brand of each impression row."""
    return staging.impression_keys(i.events(), ("product_id", "brand_id"), ("eid",))


def advertised_reach(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    report = reports.advertised_reach(_devices(i))
    return _stored(report, i, "advertised_reach", "ad_events")


def reach_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.reach_by_brand(_devices(Inputs(spark, root)))


def approx_advertised_reach(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_advertised_reach(_devices(Inputs(spark, root)))


def approx_reach_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_reach_by_brand(_devices(Inputs(spark, root)))


def attribute_impressions_to_campaigns(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    keys = staging.impression_keys(i.events(), ("product_id", "brand_id"), ("eid", "did", "pvid"))
    return attribution.attribute_impressions(keys, i.campaigns())


def campaign_product_impressions(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return attribution.campaign_product_impressions(_shown_products(i), i.campaigns())


def top_product_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    report = attribution.top_product_per_campaign(_shown_products(i), i.campaigns())
    return _stored(report, i, "top_product_per_campaign", "ad_events", "campaign_versions")


def reach_by_campaign_version(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    keys = staging.impression_keys(i.events(), ("brand_id",), ("did",))
    return attribution.reach_by_campaign_version(keys, i.campaigns())


def bill_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """What each campaign version owes for its clicks or impressions."""
    i = Inputs(spark, root)
    report = billing.bill_campaigns(_shown_products(i), staging.click_keys(i.events()), i.campaigns())
    return _stored(report, i, "campaign_bills", "ad_events", "campaign_versions")


def frequency_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Devices per number of times they saw a campaign version's brand."""
    i = Inputs(spark, root)
    keys = staging.impression_keys(i.events(), ("brand_id",), ("did", "eid"))
    report = attribution.frequency_by_campaign(keys, i.campaigns())
    return _stored(report, i, "frequency_by_campaign", "ad_events", "campaign_versions")


def group_events_into_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each device's events grouped into visits."""
    i = Inputs(spark, root)
    return _stored(visits.group_into_visits(i.events()), i, "visits", "ad_events")


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the five main reports, name them for SQL and list their sizes."""
    return views.publish_reports({
        "top_articles_by_domain": top_articles_by_domain(spark, root),
        "top_clicked_products_final_week": top_clicked_products_final_week(spark, root),
        "top_product_per_campaign": top_product_per_campaign(spark, root),
        "fill_rate_by_domain": fill_rate_by_domain(spark, root),
        "advertised_reach": advertised_reach(spark, root),
    })


# --- clean dimensions -----------------------------------------------------------------

def _cleaned(checked: DataFrame, i: Inputs, name: str, source: str) -> DataFrame:
    """Store the rows that pass and, in a quarantine table, those that do not."""
    checked = _stored(checked, i, f"checked_{name}", source, "brands")
    store.publish(cleaning.set_aside(checked), i.location(f"{name}_quarantine", source, "brands"))
    return _stored(cleaning.passing(checked), i, f"clean_{name}", source, "brands")


def clean_product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows that pass every product check."""
    i = Inputs(spark, root)
    return _cleaned(cleaning.check_products(i.products(), i.brands()), i, "products", "products")


def clean_campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Campaign versions that pass every error-level check."""
    i = Inputs(spark, root)
    return _cleaned(cleaning.check_campaigns(i.campaigns(), i.brands()), i, "campaigns", "campaign_versions")


# --- incremental maintenance --------------------------------------------------------

def merge_tagloads_incremental(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return incremental.merge_tagloads_daily(spark, i.events(), i.location("tagloads_merged", "ad_events"))


def append_impression_batches(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return incremental.append_impression_batches(
        spark, i.events(), i.location("impressions_batches", "ad_events"))


# --- streaming ----------------------------------------------------------------------

def stream_mounts_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_fact(spark, i.path("ad_events"), staging.mounts,
                               i.location("stream_mounts", "ad_events"), schemas.MOUNTS_COLUMNS)


def stream_impressions_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_fact(spark, i.path("ad_events"), staging.impressions,
                               i.location("stream_impressions", "ad_events"),
                               schemas.IMPRESSIONS_COLUMNS)


def stream_clicks_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_fact(spark, i.path("ad_events"), staging.clicks,
                               i.location("stream_clicks", "ad_events"), schemas.CLICKS_COLUMNS)


def stream_tagloads_fact(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_tagloads(spark, i.path("ad_events"), i.location("stream_tagloads", "ad_events"))


def stream_fill_rate_by_domain(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_fill_rate(spark, i.path("ad_events"),
                                    i.location("stream_fill_rate", "ad_events"))


def stream_top_articles_by_domain(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_top_articles(spark, i.path("ad_events"),
                                       i.location("stream_top_articles", "ad_events"))


def stream_top_clicked_products_final_week(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_top_clicked(spark, i.path("ad_events"),
                                      i.location("stream_top_clicked", "ad_events", "products"),
                                      i.products())


def stream_advertised_reach(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_advertised_reach(spark, i.path("ad_events"),
                                           i.location("stream_reach", "ad_events"))


def stream_duplicate_click_ids(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return streams.stream_duplicate_click_ids(spark, i.path("ad_events"),
                                              i.location("stream_duplicate_clicks", "ad_events"))


# --- data checks --------------------------------------------------------------------

def _check_tables(i: Inputs) -> dict[str, DataFrame]:
    events = i.events()
    return {
        "event_base": staging.event_base(events),
        # The page-view checks read pvid, time, domain and url only.
        "tagloads": staging.tagloads(events, carry=2),
        # The impression check reads these columns only; the narrow builder
        # keeps product names and links out of the scan.
        "impressions": staging.impression_keys(events, ("product_id",),
                                               ("eid", "domain", "pvid"), ("image_id",)),
        "clicks": staging.clicks(events),
        "products": i.products(),
        "campaigns": i.campaigns(),
        "brands": i.brands(),
    }


def _check(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        i = Inputs(spark, root)
        checks = {c.name: c for c in quality.declared_checks(spark)}
        return checks[name].run(_check_tables(i))
    run.__name__ = name
    run.__doc__ = f"Violations of the `{name}` data check."
    return run


check_event_name_not_null = _check("event_name_not_null")
check_tagloads_missing_time = _check("tagloads_missing_time")
check_tagloads_unique_pvid = _check("tagloads_unique_pvid")
check_impressions_missing_product = _check("impressions_missing_product")
check_clicks_missing_product = _check("clicks_missing_product")
duplicate_click_ids = _check("duplicate_click_ids")
check_product_required_fields = _check("product_required_fields")
check_product_unique_id = _check("product_unique_id")
check_product_unique_sku = _check("product_unique_sku")
check_product_brand_exists = _check("product_brand_exists")
check_product_prices = _check("product_prices")
check_product_positive_prices = _check("product_positive_prices")
check_product_blank_text = _check("product_blank_text")
check_product_urls = _check("product_urls")
check_campaign_required_fields = _check("campaign_required_fields")
check_campaign_version_key = _check("campaign_version_key")
check_campaign_brand_exists = _check("campaign_brand_exists")
check_campaign_accepted_values = _check("campaign_accepted_values")
check_campaign_rate_ranges = _check("campaign_rate_ranges")
check_campaign_blank_text = _check("campaign_blank_text")
check_campaign_valid_ranges = _check("campaign_valid_ranges")
check_single_current_version = _check("single_current_version")
check_current_open_end = _check("current_open_end")
check_campaign_history_contiguous = _check("campaign_history_contiguous")
check_rate_consistency = _check("rate_consistency")
check_seed_column_types = _check("seed_column_types")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per declared check."""
    i = Inputs(spark, root)
    return quality.quality_report(spark, _check_tables(i))


def full_build(spark: SparkSession, root: str) -> DataFrame:
    """Land, rebuild every table, run all checks; stop on an error check."""
    i = Inputs(spark, root)
    return build.full_build(spark, i.path("ad_events"), i.products(), i.campaigns(), i.brands(),
                            i.location("build", "ad_events", "products", "campaign_versions",
                                       "brands"))
