"""Funnel, retention and navigation-path jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import funnel, paths, retention
from clickbeam.operators.scope import number_filter, scope
from clickbeam.plans.common import RANGE_END, RANGE_START
from clickbeam.sources.tables import Tables

# The purchase funnel the dashboards chart.
FUNNEL_STEPS = ["page_view", "add_to_cart", "begin_checkout", "purchase"]
FUNNEL_WINDOW_HOURS = 24


def funnel_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Highest purchase-funnel step per visitor within a 24-hour window."""
    ev = scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    return funnel.funnel_levels(ev, FUNNEL_STEPS, FUNNEL_WINDOW_HOURS)


def funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors, conversion, drop-off and losses per funnel step and project."""
    return funnel.funnel_report(funnel_levels(spark, folder), FUNNEL_STEPS)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly page-view cohorts and their returning visitors per week offset."""
    return retention.cohort_activity(Tables(spark, folder).events(), RANGE_START, RANGE_END,
                                     "page_view", "page_view", "week", 8)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort sizes and eight weekly return percentages."""
    return retention.retention_matrix(cohort_activity(spark, folder), 8)


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly retention curve per project."""
    return retention.retention_summary(retention_matrix(spark, folder), 8)


def path_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most viewed paths per project with at least 10 views."""
    ev = scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    return paths.path_nodes(ev, 10, 20)


def path_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent page-to-page moves per project."""
    ev = scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    return paths.path_edges(ev, 10, 50)


def journey_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions on the way from a page view to a purchase within five events."""
    ev = scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    return paths.journey_paths(ev, "page_view", "purchase", 5, 10)


def segmented_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """From page view over a good search result to purchase within a week, by device type."""
    steps = {"page_view": None, "search": number_filter("position", "lt", 20), "add_to_cart": None, "purchase": None}
    return funnel.segmented_funnel(scope(Tables(spark, folder).events(), RANGE_START, RANGE_END), steps, "ua_device_type", 168)
