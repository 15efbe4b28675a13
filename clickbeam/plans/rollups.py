"""Daily rollups, merged rollups and platform-wide usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.time import ts_lit, utc
from clickbeam.operators import rollups as RU
from clickbeam.plans.common import AS_OF
from clickbeam.sources import sinks
from clickbeam.sources.tables import Tables

# Two ingestion batches split by receive time, for the merge job.
BATCH_SPLIT = utc("2026-02-15 00:00:00")


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily rollup states, then read them back finished."""
    states = RU.daily_metrics_states(Tables(spark, folder).events())
    stored = sinks.store_daily_states(spark, states)
    return RU.finish_metrics(stored, "day")


def merge_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """States of two receive-time batches merged to month grain."""
    ev = Tables(spark, folder).events()
    early = RU.daily_metrics_states(ev.where(F.col("received_at") < ts_lit(BATCH_SPLIT)))
    late = RU.daily_metrics_states(ev.where(F.col("received_at") >= ts_lit(BATCH_SPLIT)))
    return RU.merge_daily_metrics(early.unionByName(late), "month")


def platform_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Operator usage figures."""
    t = Tables(spark, folder)
    return RU.platform_usage(t.events(), t.dim("workspaces"), t.dim("accounts"),
                             t.dim("projects"), AS_OF)


def workspace_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Members, projects and events per workspace."""
    t = Tables(spark, folder)
    return RU.workspace_stats(t.dim("workspaces"), t.dim("memberships"), t.dim("projects"),
                              t.events())


def top_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest workspaces of the last seven days."""
    t = Tables(spark, folder)
    return RU.top_workspaces(t.events(), t.dim("workspaces"), AS_OF)
