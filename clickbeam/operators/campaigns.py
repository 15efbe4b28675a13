"""On-site campaigns: which banners are live, who sees them, and which variant.

Draws use ``unit_draw`` (an MD5-derived number in [0, 1)), so audiences and
variant assignments are identical on every rerun and in any engine.  The
banner and variant tables are small and are broadcast after a size check;
events are reduced to distinct (project, visitor, url) before matching.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.functions.hashing import unit_draw
from clickbeam.functions.time import ts_lit, utc
from clickbeam.operators.reports import is_page_view
from clickbeam.operators.scope import scope

TARGETING_SCHEMA = "struct<url_patterns: array<string>, percentage: double>"
DEFAULT_CAP = 1
DEFAULT_CAP_DAYS = 7


def active_banners(banners: DataFrame, variants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active banners inside their (inclusive, optionally open) schedule with a variant."""
    at = ts_lit(utc(as_of))
    live = banners.where(
        (F.col("status") == "active")
        & (F.col("start_at").isNull() | (F.col("start_at") <= at))
        & (F.col("end_at").isNull() | (F.col("end_at") >= at)))
    per_banner = variants.groupBy("banner_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("weight").cast("long").alias("total_weight"))
    return live.join(per_banner, "banner_id").select(
        "banner_id", "project_id", "variants", "total_weight", "targeting",
        "frequency_cap_per_user", "frequency_cap_days")


def parse_targeting(banners: DataFrame) -> DataFrame:
    """Split targeting JSON into patterns (with a validity flag) and a percentage.

    Null or unparsable JSON and missing fields mean no patterns and 0 %.
    A pattern that does not compile as a regular expression is kept for a
    plain substring test.
    """
    t = F.from_json("targeting", TARGETING_SCHEMA)
    patterns = F.filter(F.coalesce(t["url_patterns"], F.array().cast("array<string>")),
                        lambda p: p.isNotNull())
    checked = F.transform(patterns, lambda p: F.struct(
        p.alias("pattern"),
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), p).isNotNull()
        .alias("valid")))
    return banners.withColumn("patterns", checked).withColumn(
        "percentage", F.coalesce(t["percentage"], F.lit(0.0)))


def match_banners(events: DataFrame, banners: DataFrame, start: dt.datetime, end: dt.datetime,
                  seed: str = "42") -> DataFrame:
    """Each active banner's audience: URL-pattern match, then a stable percentage rollout.

    ``banners`` are rows of ``active_banners``.  Candidates are visitors with
    a page view of the banner's project in the range.
    """
    targets = parse_targeting(banners).select(
        "banner_id", "project_id", "patterns", "percentage")
    views = (scope(events, start, end).where(is_page_view())
             .select("project_id", "anon_id", "url").distinct())
    hit = F.exists("patterns", lambda p: F.when(
        p["valid"], F.regexp_like(F.col("url"), p["pattern"])).otherwise(
        F.contains(F.col("url"), p["pattern"])))
    # Patterns are tried once per distinct URL, however many visitors saw it.
    pages = (views.select("project_id", "url").distinct().join(targets, "project_id")
             .where((F.size("patterns") == 0) | hit).select("project_id", "url", "banner_id", "percentage"))
    matched = views.join(pages, ["project_id", "url"]).select("banner_id", "anon_id", "project_id", "percentage").distinct()
    u = unit_draw(F.lit(f"{seed}:rollout:"), F.col("anon_id"), F.lit(":"), F.col("banner_id"))
    kept = matched.where((F.col("percentage") == 0) | (u * 100 <= F.col("percentage")))
    return kept.select("banner_id", "anon_id", "project_id")


def variant_ranges(variants: DataFrame) -> DataFrame:
    """Each variant's running weight within its banner (variants ordered by id)."""
    w = Window.partitionBy("banner_id").orderBy("variant_id")
    return variants.select(
        "banner_id", "variant_id",
        F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.sum("weight").over(Window.partitionBy("banner_id")).alias("total"),
        F.row_number().over(w).alias("position"))


def assign_variants(audience: DataFrame, variants: DataFrame, seed: str = "42") -> DataFrame:
    """Weighted assignment: the first variant whose running weight reaches u x total.

    With all weights 0 every running weight is 0 >= 0, so the first variant wins.
    """
    ranges = variant_ranges(variants)
    u = unit_draw(F.lit(f"{seed}:variant:"), F.col("anon_id"), F.lit(":"), F.col("banner_id"))
    pairs = audience.select("banner_id", "anon_id").join(ranges, "banner_id")
    chosen = (pairs.where(F.col("running") >= u * F.col("total"))
              .groupBy("banner_id", "anon_id")
              .agg(F.min_by("variant_id", F.col("position")).alias("variant_id")))
    return chosen


def impression_counts(events: DataFrame, banners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recorded impressions per (banner, visitor) inside each banner's cap window.

    The banner comes from the event's banner_id column, else its
    ``banner_id`` property.  A window of ``days`` counts impressions with
    ts > as_of - days and ts <= as_of.
    """
    as_of = utc(as_of)
    caps = banners.select(
        "banner_id",
        F.coalesce("frequency_cap_days", F.lit(DEFAULT_CAP_DAYS)).alias("days"))
    longest = caps.agg(F.max("days")).first()[0] or DEFAULT_CAP_DAYS
    rows = scope(events, as_of - dt.timedelta(days=max(int(longest), 0)), as_of).where(
        F.col("event_name") == "banner_impression")
    rows = rows.select(
        F.coalesce(F.col("banner_id"),
                   F.try_element_at("props_string", F.lit("banner_id"))).alias("banner_id"),
        "anon_id", "ts")
    rows = rows.join(caps, "banner_id")
    start_us = F.lit(int(as_of.timestamp() * 1_000_000)) - F.col("days").cast("long") * 86_400_000_000
    return (rows.where(F.unix_micros("ts") > start_us)
            .groupBy("banner_id", "anon_id").agg(F.count(F.lit(1)).alias("impressions")))


def apply_frequency_cap(candidates: DataFrame, events: DataFrame, banners: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Keep candidates with fewer impressions than the banner's cap in its window."""
    counts = impression_counts(events, banners, as_of)
    caps = banners.select(
        "banner_id", F.coalesce("frequency_cap_per_user", F.lit(DEFAULT_CAP)).alias("cap"))
    out = (candidates.join(counts, ["banner_id", "anon_id"], "left").join(caps, "banner_id")
           .withColumn("impressions", F.coalesce("impressions", F.lit(0)).cast("long")))
    return out.where(F.col("impressions") < F.col("cap")).drop("cap")


def campaign_audience(events: DataFrame, banners: DataFrame, variants: DataFrame,
                      as_of: dt.datetime, start: dt.datetime, end: dt.datetime,
                      seed: str = "42") -> DataFrame:
    """The full targeting job: live banners, matching, rollout, capping and variants."""
    live = active_banners(banners, variants, as_of)
    audience = match_banners(events, live, start, end, seed)
    capped = apply_frequency_cap(audience, events, live, as_of)
    assigned = assign_variants(capped, variants, seed)
    return capped.join(assigned, ["banner_id", "anon_id"]).select(
        "banner_id", "anon_id", "project_id", "variant_id")


BANNER_EVENTS = ("banner_impression", "banner_cta_click", "banner_dismiss")


def banner_results(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """A/B results per (project, banner, variant): impressions, CTA clicks, dismissals, CTR.

    Banner and variant come from the event columns, else from the
    ``banner_id`` / ``variant_id`` properties the tag sends.
    """
    rows = scope(events, start, end).where(F.col("event_name").isin(list(BANNER_EVENTS)))
    banner = F.coalesce(F.col("banner_id"), F.try_element_at("props_string", F.lit("banner_id")))
    variant = F.coalesce(F.col("banner_variant"),
                         F.try_element_at("props_string", F.lit("variant_id")))
    out = (rows.where(banner.isNotNull())
           .groupBy("project_id", banner.alias("banner_id"), variant.alias("variant_id"))
           .agg(F.count_if(F.col("event_name") == "banner_impression").alias("impressions"),
                F.count_if(F.col("event_name") == "banner_cta_click").alias("clicks"),
                F.count_if(F.col("event_name") == "banner_dismiss").alias("dismissals")))
    return out.withColumn("click_through_rate", F.when(
        F.col("impressions") > 0, F.lit(100.0) * F.col("clicks") / F.col("impressions")))
