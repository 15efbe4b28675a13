"""Daily rollups with mergeable distinct-count states, and platform usage figures.

Visitor and session uniques are stored as HLL sketches (``hll_sketch_agg``),
so batches and days merge with ``hll_union_agg`` without rereading events;
counts, revenue and per-name / per-path maps merge by summing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.operators.joins import combine_single_rows
from clickbeam.operators.reports import MONEY_SUM, PURCHASE, is_page_view, top_n
from clickbeam.operators.scope import scope

TENANT = ["workspace_id", "project_id"]
# Sketch precision: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def _sketch_input(col: str) -> Column:
    # Empty strings are skipped by the sketch, but '' is a real id here.
    return F.concat(F.lit("#"), F.col(col))


def daily_metrics_states(ev: DataFrame) -> DataFrame:
    """Per (workspace, project, day): mergeable states for one batch of events.

    One pass produces per-name rows (counts, sums, sketches) and per-path rows
    (page views) together; a second small aggregation folds them into one
    row per day. Per-path rows carry no ids, so their sketches stay empty.
    """
    keys = [*TENANT, "day"]

    def side(by_name: bool, label: str) -> Column:
        ids = [F.when(F.lit(by_name), _sketch_input(c)).alias(out) for c, out in (("anon_id", "v"), ("session_id", "s"))]
        return F.struct(F.lit(by_name).alias("by_name"), F.col(label).alias("label"), *ids)

    base = ev.select(*TENANT, F.to_date("ts").alias("day"), "revenue", is_page_view().alias("pv"),
                     F.inline(F.array(side(True, "event_name"), side(False, "path"))))
    g = base.groupBy(*keys, "by_name", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("pv").alias("pv"),
        F.sum("revenue").alias("revenue"),
        F.hll_sketch_agg("v", HLL_LG_K).alias("v_sk"),
        F.hll_sketch_agg("s", HLL_LG_K).alias("s_sk"))
    by_name, by_path = F.col("by_name"), ~F.col("by_name")
    return g.groupBy(*keys).agg(
        F.hll_union_agg(F.when(by_name, F.col("v_sk"))).alias("visitor_sketch"),
        F.hll_union_agg(F.when(by_name, F.col("s_sk"))).alias("session_sketch"),
        F.sum(F.when(by_name, F.col("pv"))).cast("long").alias("page_views"),
        F.sum(F.when(by_name, F.col("n"))).cast("long").alias("events"),
        F.coalesce(F.sum(F.when(by_name, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM)
        .alias("total_revenue"),
        F.sum(F.when(by_name & (F.col("label") == PURCHASE), F.col("n")).otherwise(F.lit(0)))
        .cast("long").alias("transactions"),
        F.map_from_entries(F.collect_list(F.when(
            by_name, F.struct("label", F.col("n").cast("long"))))).alias("event_counts"),
        F.map_from_entries(F.collect_list(F.when(
            by_path, F.struct("label", F.col("pv").cast("long"))))).alias("page_counts"))


STATE_COLUMNS = ["visitor_sketch", "session_sketch", "page_views", "events", "total_revenue",
                 "transactions", "event_counts", "page_counts"]


def finish_metrics(states: DataFrame, grain: str) -> DataFrame:
    """Estimates and plain figures from merged states at the ``grain`` column."""
    return states.select(
        *TENANT, grain,
        F.hll_sketch_estimate("visitor_sketch").cast("double").alias("unique_users_est"),
        F.hll_sketch_estimate("session_sketch").cast("double").alias("sessions_est"),
        "page_views", "events", "total_revenue", "transactions", "event_counts", "page_counts")


def _sum_map(states: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    exploded = states.select(*keys, F.explode(col).alias("k", "v"))
    summed = exploded.groupBy(*keys, "k").agg(F.sum("v").cast("long").alias("v"))
    return summed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(col))


def merge_daily_metrics(states: DataFrame, grain: str = "month") -> DataFrame:
    """Merge states (from any number of batches) to day or month grain."""
    if grain == "month":
        period = F.trunc("day", "month")
    elif grain == "day":
        period = F.col("day")
    else:
        raise ValueError(f"unknown grain: {grain!r}")
    keyed = states.withColumn(grain, period)
    keys = [*TENANT, grain]
    scalars = keyed.groupBy(*keys).agg(
        F.hll_union_agg("visitor_sketch", True).alias("visitor_sketch"),
        F.hll_union_agg("session_sketch", True).alias("session_sketch"),
        F.sum("page_views").cast("long").alias("page_views"),
        F.sum("events").cast("long").alias("events"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("transactions").cast("long").alias("transactions"))
    merged = (scalars.join(_sum_map(keyed, keys, "event_counts"), keys, "left")
              .join(_sum_map(keyed, keys, "page_counts"), keys, "left"))
    merged = merged.withColumn(
        "event_counts", F.coalesce("event_counts", F.create_map().cast("map<string,bigint>"))
    ).withColumn("page_counts", F.coalesce("page_counts", F.create_map().cast("map<string,bigint>")))
    return finish_metrics(merged, grain)


def daily_metrics(ev: DataFrame) -> DataFrame:
    """The daily rollup in one pass: states built and finished at day grain."""
    return finish_metrics(daily_metrics_states(ev), "day")


def platform_usage(ev: DataFrame, workspaces: DataFrame, accounts: DataFrame,
                   projects: DataFrame, as_of: dt.datetime, exact: bool = False) -> DataFrame:
    """One row: events and approximate visitors today and this month, and tenant counts.

    Visitors are HLL estimates (1% error) unless ``exact`` is set, which
    counts distinct visitors exactly at the cost of a shuffle by visitor.
    """
    as_of = utc(as_of)
    month_start = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    day_start = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    day_end = day_start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
    rows = scope(ev, min(month_start, day_start), max(as_of, day_end))
    today = F.to_date("ts") == F.lit(as_of.date())
    month = F.col("ts") <= F.lit(as_of)
    if exact:
        per_visitor = rows.groupBy("anon_id").agg(F.count_if(today).alias("t"),
                                                  F.count_if(month).alias("m"))
        usage = per_visitor.agg(
            F.sum("t").cast("long").alias("events_today"),
            F.sum("m").cast("long").alias("events_month"),
            F.count_if(F.col("t") > 0).cast("double").alias("visitors_today_est"),
            F.count_if(F.col("m") > 0).cast("double").alias("visitors_month_est"))
    else:
        usage = rows.agg(
            F.count_if(today).alias("events_today"),
            F.count_if(month).alias("events_month"),
            F.approx_count_distinct(F.when(today, F.col("anon_id")), 0.01).cast("double")
            .alias("visitors_today_est"),
            F.approx_count_distinct(F.when(month, F.col("anon_id")), 0.01).cast("double")
            .alias("visitors_month_est"))
    return combine_single_rows(
        usage,
        workspaces.agg(F.count(F.lit(1)).alias("workspaces")),
        accounts.agg(F.count(F.lit(1)).alias("accounts")),
        projects.agg(F.count(F.lit(1)).alias("projects")))


def workspace_stats(workspaces: DataFrame, memberships: DataFrame, projects: DataFrame,
                    ev: DataFrame) -> DataFrame:
    """Per workspace: name, members, projects and stored events (all times)."""
    members = memberships.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("members"))
    per_project = ev.groupBy("project_id").agg(F.count(F.lit(1)).alias("events"))
    owned = (projects.select("workspace_id", "project_id").join(per_project, "project_id", "left")
             .groupBy("workspace_id").agg(F.count(F.lit(1)).alias("projects"),
                                          F.sum("events").alias("events")))
    out = workspaces.select("workspace_id", "name").join(members, "workspace_id", "left").join(
        owned, "workspace_id", "left")
    return out.select("workspace_id", "name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("members", "projects", "events")])


def top_workspaces(ev: DataFrame, workspaces: DataFrame, as_of: dt.datetime, days: int = 7,
                   limit: int = 10) -> DataFrame:
    """Busiest workspaces by events since midnight ``days`` days before ``as_of``."""
    as_of = utc(as_of)
    since = (as_of - dt.timedelta(days=days)).replace(hour=0, minute=0, second=0, microsecond=0)
    counts = scope(ev, since, None).groupBy("workspace_id").agg(F.count(F.lit(1)).alias("events"))
    ranked = top_n(counts.withColumn("_all", F.lit(1)), ["_all"],
                   [F.col("events").desc(), F.col("workspace_id").asc()], limit)
    return (ranked.join(workspaces.select("workspace_id", "name"), "workspace_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "workspace_id", "name", "events"))
