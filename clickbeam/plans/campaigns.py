"""Campaign targeting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import campaigns as C
from clickbeam.operators import impact
from clickbeam.plans.common import AS_OF, RANGE_END, RANGE_START, SEED
from clickbeam.sources import sinks
from clickbeam.sources.tables import Tables


def _inputs(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t.events(), t.dim("banners"), t.dim("banner_variants")


def active_banners(spark: SparkSession, folder: str) -> DataFrame:
    """Banners that can be shown now."""
    _, banners, variants = _inputs(spark, folder)
    return C.active_banners(banners, variants, AS_OF).select(
        "banner_id", "project_id", "variants", "total_weight")


def match_banners(spark: SparkSession, folder: str) -> DataFrame:
    """Each live banner's matched and rolled-out audience."""
    ev, banners, variants = _inputs(spark, folder)
    live = C.active_banners(banners, variants, AS_OF)
    return C.match_banners(ev, live, RANGE_START, RANGE_END, SEED)


def assign_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variant of each audience member."""
    ev, banners, variants = _inputs(spark, folder)
    live = C.active_banners(banners, variants, AS_OF)
    audience = C.match_banners(ev, live, RANGE_START, RANGE_END, SEED)
    return C.assign_variants(audience, variants, SEED)


def apply_frequency_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Audience members still under their banner's impression cap."""
    ev, banners, variants = _inputs(spark, folder)
    live = C.active_banners(banners, variants, AS_OF)
    audience = C.match_banners(ev, live, RANGE_START, RANGE_END, SEED)
    return C.apply_frequency_cap(audience, ev, live, AS_OF).select(
        "banner_id", "anon_id", "impressions")


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Build the audience table, store it for the tag to fetch, and read it back."""
    ev, banners, variants = _inputs(spark, folder)
    audience = C.campaign_audience(ev, banners, variants, AS_OF, RANGE_START, RANGE_END, SEED)
    return sinks.store_table(spark, audience, "campaign_audience", partition_by=["project_id"])


def banner_results(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks, dismissals and click-through rate per banner variant."""
    ev, _, _ = _inputs(spark, folder)
    return C.banner_results(ev, RANGE_START, RANGE_END)


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and revenue by the first and by the last campaign of the 30 days before them."""
    return impact.campaign_attribution(Tables(spark, folder).events(), RANGE_START, RANGE_END, 30)


def experiment_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases after seeing each banner variant, against the banner's control."""
    t = Tables(spark, folder)
    return impact.experiment_impact(t.events(), t.dim("banner_variants"))
