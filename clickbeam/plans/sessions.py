"""Session jobs: sessionization, session tables and session figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import sessions as S
from clickbeam.operators.scope import scope
from clickbeam.plans.common import RANGE_END, RANGE_START
from clickbeam.sources import sinks
from clickbeam.sources.tables import Tables


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Server-side sessions by each project's inactivity timeout."""
    t = Tables(spark, folder)
    return S.sessionize(t.events(), t.dim("project_settings"))


def session_details(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session detail rows for the session explorer."""
    out = S.session_details(Tables(spark, folder).events())
    return out.drop("user_id", "entry_url")


def sessions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store (by month of start) and read back the sessions table."""
    return sinks.store_sessions(spark, S.sessions_table(Tables(spark, folder).events()))


def session_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement figures per project over the period."""
    return S.session_metrics(scope(Tables(spark, folder).events(), RANGE_START, RANGE_END))


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Session list figures and the size of the mobile 'products' search."""
    details = S.session_details(Tables(spark, folder).events())
    return S.session_stats(details, search="PRODUCTS", device="mobile")


def daily_session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean session duration and bounce rate by session start date."""
    return S.daily_session_rollup(S.sessions_table(Tables(spark, folder).events()))


def compact_session_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshot per session out of day-by-day snapshots."""
    snapshots = S.session_snapshots(Tables(spark, folder).events())
    return S.latest_version(snapshots, ["project_id", "session_id"], "version")
