"""adlytics: advertising-event analytics on Spark.

Reads raw ad events (page views, ad-unit mounts, product impressions and
clicks), builds the page-view, mount, impression and click facts, attributes
impressions to the campaign versions valid on their day, reports top articles,
top clicked products, fill rate and audience reach, and runs the declared
data-quality checks as tables of violations.

Everything is a composition of DataFrame operations; nothing is collected to
the driver beyond single-row aggregates.
"""

from adlytics.session import configure, storage_root

__all__ = ["configure", "storage_root"]
