"""Trend, overview and breakdown jobs over the reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.operators import comparisons, heatmaps
from clickbeam.operators import reports as R
from clickbeam.operators.scope import number_filter, scope
from clickbeam.plans.common import RANGE_END, RANGE_START
from clickbeam.sources.tables import Tables


def _period(spark: SparkSession, folder: str) -> DataFrame:
    return scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)


def event_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily events and exact visitors per project."""
    return R.event_timeseries(_period(spark, folder), "day")


def event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-project trend totals with the sum of daily visitors."""
    return R.event_totals(_period(spark, folder), "day")


def summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Overview totals per project."""
    return R.summary_totals(_period(spark, folder))


def new_user_share(spark: SparkSession, folder: str) -> DataFrame:
    """New-session page views as a percentage of visitors."""
    return R.new_user_share(_period(spark, folder))


def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 traffic sources per project."""
    return R.top_sources(_period(spark, folder), 10)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 pages per project with time on page and entry bounce rate."""
    return R.top_pages(_period(spark, folder), 10)


def top_url_params(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 URL parameter pairs per project."""
    return R.top_url_params(_period(spark, folder), 20)


def top_campaign_params(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 campaign parameter values per project."""
    return R.top_campaign_params(_period(spark, folder), 20)


def by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Page views by device type per project."""
    return R.by_device(_period(spark, folder))


def by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 countries per project."""
    return R.by_country(_period(spark, folder), 10)


def by_browser(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 browsers per project."""
    return R.by_browser(_period(spark, folder), 10)


def project_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The whole overview page per project from one scan."""
    return R.project_overview(_period(spark, folder))


def compare_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Overview of March against the 31 days before it."""
    return comparisons.compare_periods(Tables(spark, folder).events(), utc("2026-03-01"), RANGE_END, utc("2026-01-29"))


def segmented_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly searches that led to results 6 to 34, by search term."""
    found = _period(spark, folder).where(F.col("event_name") == "search").where(number_filter("position", "gt", 5) & number_filter("position", "lt", 35))
    return comparisons.segmented_trend(found, "week", "term")


def page_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Clicked elements and scroll depths of every page, by device."""
    return heatmaps.page_heatmaps(_period(spark, folder))
