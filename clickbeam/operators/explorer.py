"""Event explorer, visitor timelines, session replays of events and live panels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import ts_lit, utc
from clickbeam.operators.reports import top_n
from clickbeam.operators.scope import in_range, keys_or_default, scope
from clickbeam.operators.sequence import global_sequence

def newest_first() -> list[Column]:
    return [F.col("ts").desc(), F.col("event_id").desc()]


def page_bounds(limit: int, offset: int) -> tuple[int, int]:
    """A limit outside 1..500 means 100; a negative offset means 0."""
    limit = limit if 1 <= limit <= 500 else 100
    return limit, max(offset, 0)


def raw_events_page(ev: DataFrame, event_name: str = "", limit: int = 100, offset: int = 0,
                    by: Sequence[str] | None = None) -> DataFrame:
    """Newest-first page of events per group, with the group's total count.

    The rank filter lets Spark keep only the first offset+limit rows per
    group on each executor before shuffling (a partial top-k).
    """
    by = keys_or_default(by)
    limit, offset = page_bounds(limit, offset)
    rows = ev.where(F.col("event_name") == event_name) if event_name else ev
    ranked = top_n(rows, by, newest_first(), offset + limit).where(F.col("rank") > offset)
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, by).select(
        *by, F.col("rank").cast("int").alias("rank"), "event_id", "ts", "event_name", "anon_id",
        "session_id", "path", "revenue", "total")


def user_timeline(ev: DataFrame, anon_id: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One visitor's events newest first, paged, with the visitor's total."""
    limit, offset = page_bounds(limit, offset)
    rows = ev.where(F.col("anon_id") == anon_id)
    # Global top-k: each partition keeps its best offset+limit rows, then one merge.
    head = rows.orderBy(*newest_first()).limit(offset + limit)
    ranked = top_n(head, ["anon_id"], newest_first(), offset + limit).where(F.col("rank") > offset)
    totals = rows.groupBy("anon_id").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "anon_id").select(
        F.col("rank").cast("int").alias("rank"), "project_id", "event_id", "ts", "event_name",
        "session_id", "path", "total")


def first_session_of(ev: DataFrame, anon_id: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """A one-row table with the session id of a visitor's earliest event in a range."""
    rows = scope(ev, start, end).where(F.col("anon_id") == anon_id)
    first = rows.groupBy("anon_id").agg(F.min(F.struct("ts", "event_id", "session_id")).alias("f"))
    return first.select(F.col("f.session_id").alias("session_id"))


def session_events(ev: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every event of the given sessions, oldest first, numbered 1..n without a limit.

    The numbering is computed per time chunk plus the running count of
    earlier chunks, so a long session is never sorted in one task.
    """
    wanted = sessions.select("session_id").distinct()
    rows = ev.join(wanted, "session_id", "left_semi")
    seq = global_sequence(rows.select("ts", "event_id", "event_name", "anon_id", "path"))
    return seq.select("seq", "event_id", "ts", "event_name", "anon_id", "path")


def page_label() -> Column:
    return (F.when(F.col("path") != "", F.col("path"))
            .when(F.col("url") != "", F.col("url")).otherwise(F.lit("/")))


def _most_frequent(values: Column, limit: int) -> Column:
    """The most frequent values of a short array, equally frequent ones in order."""
    counted = F.transform(F.array_distinct(values), lambda v: F.struct((-F.size(F.filter(values, lambda w: w == v))).alias("n"), v.alias("value")))
    return F.slice(F.transform(F.array_sort(counted), lambda c: c["value"]), 1, limit)


def recent_activity(ev: DataFrame, as_of: dt.datetime, n: int = 20, latest: int = 10,
                    pages: int = 8, countries: int = 5, active_minutes: int = 30,
                    by: Sequence[str] | None = None) -> DataFrame:
    """Activity panel: latest events, top pages and countries among the last ``n`` events,
    and distinct visitors of the last ``active_minutes`` minutes."""
    by = keys_or_default(by)
    as_of = utc(as_of)
    upto = ev.where(F.col("ts") <= ts_lit(as_of))
    # At most n events of each group are left, so all lists come from one short array.
    last_n = top_n(upto, by, newest_first(), n, "_r").groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("_r", "event_id", page_label().alias("page"), "country"))).alias("last"))
    named = F.filter("last.country", lambda c: c != "")
    lists = last_n.select(*by, F.slice("last.event_id", 1, latest).alias("latest_events"),
                          _most_frequent(F.col("last.page"), pages).alias("top_pages"), _most_frequent(named, countries).alias("top_countries"))
    active = (scope(ev, as_of - dt.timedelta(minutes=active_minutes), as_of)
              .groupBy(*by, "anon_id").agg(F.lit(1).alias("_one"))
              .groupBy(*by).agg(F.count(F.lit(1)).alias("active_visitors")))
    return lists.join(active, by, "left").select(
                      *by, "latest_events", "top_pages", "top_countries",
                      F.coalesce("active_visitors", F.lit(0)).cast("long").alias("active_visitors"))


def live_snapshot(ev: DataFrame, as_of: dt.datetime, recent_seconds: int = 30,
                  recent_limit: int = 20, active_minutes: int = 5,
                  by: Sequence[str] | None = None) -> DataFrame:
    """Live view at ``as_of``: newest events of the last 30 s, visitors of the last
    5 minutes and events per minute (twice the full 30-second count)."""
    by = keys_or_default(by)
    as_of = utc(as_of)
    window = scope(ev, as_of - dt.timedelta(minutes=active_minutes), as_of)
    recent_start = as_of - dt.timedelta(seconds=recent_seconds)
    recent = window.where(in_range(recent_start, as_of))
    newest = top_n(recent, by, newest_first(), recent_limit, "_r").groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "event_id"))), lambda s: s["event_id"])
        .alias("recent_events"))
    per_visitor = window.groupBy(*by, "anon_id").agg(
        F.count_if(F.col("ts") >= ts_lit(recent_start)).alias("_recent"))
    figures = per_visitor.groupBy(*by).agg(
        F.count(F.lit(1)).alias("active_visitors"),
        (F.lit(2) * F.sum("_recent")).cast("long").alias("events_per_minute"))
    out = figures.join(newest, by, "left")
    return out.select(*by, F.coalesce("recent_events", F.array().cast("array<string>"))
                      .alias("recent_events"), "active_visitors", "events_per_minute")


