"""Judge URLs by host rules and, where none fits, by their path's template.

The paths of a host form a tree. Where a place in it has many different segments
with few pages each, such as identifiers, these become a wildcard; all others
stay as they are. Branches of one parent whose shares of blocked pages do not
differ significantly are merged. Pages that a rule decides are the labels: a
template is blocked if most of its labelled pages are. What is blocked under one
value of a wildcard says little about the other values, so several must be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from adlytics.llm.shared import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: A segment with so many pages is a section of its own, whatever else its parent has.
SECTION_PAGES = 20
#: So many smaller segments of one parent are values of a variable.
MANY_VALUES = 20
#: Values of a wildcard with blocked pages that it takes to block the other values.
BLOCKED_VALUES = 5
#: Levels of the tree that all templates have. Deeper ones are added where they can change a verdict.
LEVELS = 4
#: Labelled pages a branch needs to be merged with another.
MIN_LABELLED = 5
#: Standard deviations between the blocked shares of branches that stay apart.
APART = 1.96
#: Imagined pages, half of them blocked, that steady the shares of small templates.
PRIOR_PAGES = 4.0


@dataclass(frozen=True)
class HostRule:
    """Allow or block a host with its subdomains where paths start as given."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "".join(map(chr, LOWER)), "".join(map(chr, LOWER.values()))
    return F.translate(part(1), upper, lower), part(2)


def _undecided(pages: DataFrame) -> DataFrame:
    """Templates (host, template) with blocked pages, pages without a rule, and segments below them."""
    return pages.groupBy("host", "template").agg(
        F.max("blocked").alias("bad"), F.max(F.col("given").isNull()).alias("open"), F.count("segment").alias("deeper")).where(
        "bad = 1 AND open AND deeper > 0").select("host", "template")


def _branches(pages: DataFrame) -> DataFrame:
    """Segments that stay literal at a level: (host, template, segment, name)."""
    counts = pages.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    section = F.col("pages") >= SECTION_PAGES
    parents = counts.groupBy("host", "template").agg(F.count_if(~section).alias("small"))
    literal = counts.join(parents, ["host", "template"]).where(section | (F.col("small") < MANY_VALUES))
    known = F.when(F.col("labelled") >= MIN_LABELLED, F.col("labelled"))
    pooled = literal.groupBy("host", "template").agg(
        F.sum(known).alias("n"), F.sum(F.when(known.isNotNull(), F.col("blocked"))).alias("bad"))
    literal = literal.join(pooled, ["host", "template"])
    others, share = F.col("n") - F.col("labelled"), F.col("bad") / F.col("n")
    gap = F.abs(F.col("blocked") / F.col("labelled") - (F.col("bad") - F.col("blocked")) / others)
    noise = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
    alike = F.coalesce(known.isNotNull() & (others > 0) & F.when(others > 0, gap <= APART * noise), F.lit(False))
    literal = literal.withColumn("alike", alike)
    # A parent may have any number of sections, so merged ones go by the first and how many more there are.
    others = F.when(F.count("*") > 1, F.concat(F.lit("|+"), F.count("*") - 1)).otherwise("")
    merged = literal.where("alike").groupBy("host", "template").agg(F.concat(F.min("segment"), others).alias("merged"))
    return literal.join(merged, ["host", "template"], "left").select(
        "host", "template", "segment", F.when(F.col("alike"), F.col("merged")).otherwise(F.col("segment")).alias("name"))


def _blocked_values(pages: DataFrame) -> DataFrame:
    """For templates with wildcards, the fewest values that have blocked pages at one of them."""
    values = pages.where("blocked = 1").select("host", "template", F.posexplode("values").alias("place", "value"))
    return values.groupBy("host", "template", "place").agg(F.count_distinct("value").alias("n")).groupBy("host", "template").agg(
        F.min("n").alias("blocked_values"))


def judge_urls(pages: DataFrame, rules: tuple[HostRule, ...], url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and blocked_share.

    `rule` is the longest rule that fits, or NULL; its verdict holds. Without
    one, `verdict` is "block" if the template's smoothed share of blocked pages
    is over one half and, at each of its wildcards, BLOCKED_VALUES values have
    blocked pages. A template without labelled pages has exactly one half and is
    allowed. A NULL URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fitting = [(rule, rule.fits(F.col("host"), F.col("path"))) for rule in longest_first]
    first = lambda value: F.coalesce(*(F.when(fits, value(rule)) for rule, fits in fitting), F.lit(None).cast("string"))
    judged = judged.select(
        "*", first(lambda rule: F.lit(rule.host + rule.path)).alias("rule"), first(lambda rule: F.lit(rule.verdict)).alias("given"),
        F.filter(F.split("path", "/"), lambda segment: segment != "").alias("segments"), F.lit("").alias("template"),
        F.array().cast("array<string>").alias("values"))
    judged = stored(judged.withColumn("blocked", (F.col("given") == "block").cast("int")), "url-templates")
    depth = judged.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        split = judged.withColumn("segment", F.get("segments", F.lit(level)))
        if level >= LEVELS:
            undecided = stored(_undecided(split), "url-templates").withColumn("undecided", F.lit(True))
            if undecided.isEmpty():
                break
            split = split.join(undecided, ["host", "template"], "left").withColumn("segment", F.when(F.col("undecided"), F.col("segment")))
        named = split.join(_branches(split), ["host", "template", "segment"], "left")
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
        values = F.when(F.col("segment").isNotNull() & F.col("name").isNull(), F.array_append("values", F.col("segment"))).otherwise(F.col("values"))
        judged = stored(named.withColumns({"template": F.concat("template", step), "values": values}).select(*judged.columns), "url-templates")
    shares = judged.groupBy("host", "template").agg(
        ((F.coalesce(F.sum("blocked"), F.lit(0)) + PRIOR_PAGES / 2) / (F.count("blocked") + PRIOR_PAGES)).alias("blocked_share"))
    shares = shares.join(_blocked_values(judged), ["host", "template"], "left")
    enough = F.coalesce(F.col("blocked_values") >= BLOCKED_VALUES, F.lit(True))
    verdict = F.coalesce("given", F.when((F.col("blocked_share") > 0.5) & enough, "block").otherwise("allow"))
    return judged.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")
