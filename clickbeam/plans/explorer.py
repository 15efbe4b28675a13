"""Event explorer, timelines and live panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import explorer as X
from clickbeam.plans.common import AS_OF, RANGE_END, RANGE_START
from clickbeam.sources.tables import Tables

# The busiest browser in the sample deployment, used by the single-visitor views.
SAMPLE_VISITOR = "a9c41e07d2b85f36"


def raw_events_page(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 100 purchase events per project with totals."""
    return X.raw_events_page(Tables(spark, folder).events(), "purchase", 100, 0)


def user_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One visitor's newest 100 events."""
    return X.user_timeline(Tables(spark, folder).events(), SAMPLE_VISITOR, 100, 0)


def session_events(spark: SparkSession, folder: str) -> DataFrame:
    """All events of the visitor's first session in the period."""
    ev = Tables(spark, folder).events()
    return X.session_events(ev, X.first_session_of(ev, SAMPLE_VISITOR, RANGE_START, RANGE_END))


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Overview activity panel per project."""
    return X.recent_activity(Tables(spark, folder).events(), AS_OF)


def live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Live view per project at the evaluation instant."""
    return X.live_snapshot(Tables(spark, folder).events(), AS_OF)
