"""Sessions: server-side sessionization, per-session rows and session figures.

Per-session rows are one grouped aggregation: the entry and exit rows are
picked with ``min_by``/``max_by`` on (ts, event_id), which Spark merges
partially on each executor before the shuffle, so a very long session
never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.functions.time import whole_seconds
from clickbeam.operators.reports import PURCHASE, is_page_view
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sequence import sessionize_gaps
from clickbeam.schema import DEFAULT_SESSION_TIMEOUT_MINUTES


def _order() -> Column:
    return F.struct("ts", "event_id")


def sessionize(ev: DataFrame, settings: DataFrame | None = None,
               timeout_minutes: int = DEFAULT_SESSION_TIMEOUT_MINUTES) -> DataFrame:
    """Assign inactivity sessions per (project_id, anon_id), ignoring client session ids.

    The timeout is the project's ``session_timeout_minutes`` when a settings
    table is given, else ``timeout_minutes``; a gap of exactly the timeout
    starts a new session.  One row per distinct event.
    """
    rows = ev.select("project_id", "anon_id", "ts", "event_id")
    if settings is not None:
        timeouts = settings.select("project_id", "session_timeout_minutes")
        rows = rows.join(timeouts, "project_id", "left")
        timeout = F.coalesce("session_timeout_minutes", F.lit(timeout_minutes))
    else:
        timeout = F.lit(timeout_minutes)
    rows = rows.withColumn("_timeout", timeout.cast("int"))
    out = sessionize_gaps(rows, ["project_id", "anon_id"], "_timeout", dedupe=True)
    return out.select("event_id", "project_id", "anon_id", "session_number", "is_session_start")


def session_rows(ev: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shared per-session aggregation used by the session explorer and the sessions table."""
    first = F.min_by(F.struct("anon_id", "url", "path", "referrer", "utm", "country",
                              "ua_browser", "ua_os", "ua_device_type"), _order())
    last = F.max_by(F.struct("url", "path"), _order())
    user = F.min_by("user_id", F.when(F.col("user_id").isNotNull(), _order()))
    out = ev.groupBy(*keys).agg(
        first.alias("_first"), last.alias("_last"), user.alias("user_id"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_if(is_page_view()).alias("page_views"),
        F.count(F.lit(1)).alias("events_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,4)").alias("revenue"),
        (F.count_if(F.col("event_name") == PURCHASE) > 0).alias("has_purchase"))
    return out.withColumn("duration_seconds",
                          whole_seconds("ended_at") - whole_seconds("started_at"))


def session_details(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per (project, session): times, entry/exit path, counts, bounce (<= 1 page view), revenue."""
    by = keys_or_default(by)
    s = session_rows(ev, [*by, "session_id"])
    return s.select(
        *by, "session_id", F.col("_first.anon_id").alias("anon_id"), "started_at", "ended_at",
        "duration_seconds", F.col("_first.path").alias("entry_path"),
        F.col("_last.path").alias("exit_path"), "page_views", "events_count",
        (F.col("page_views") <= 1).alias("is_bounce"),
        F.col("_first.referrer").alias("first_referrer"), F.col("_first.country").alias("country"),
        F.col("_first.ua_device_type").alias("device_type"), "revenue", "has_purchase",
        "user_id", F.col("_first.url").alias("entry_url"))


SESSION_TABLE_COLUMNS = [
    "workspace_id", "project_id", "session_id", "anon_id", "user_id", "started_at", "ended_at",
    "duration_seconds", "entry_url", "entry_path", "exit_url", "exit_path", "page_views",
    "events_count", "is_bounce", "referrer", "utm", "country", "ua_browser", "ua_os",
    "ua_device_type", "revenue", "has_purchase"]


def sessions_table(ev: DataFrame) -> DataFrame:
    """One row per (workspace, project, session); bounce = <= 1 page view and under 10 s."""
    s = session_rows(ev, ["workspace_id", "project_id", "session_id"])
    return s.select(
        "workspace_id", "project_id", "session_id", F.col("_first.anon_id").alias("anon_id"),
        "user_id", "started_at", "ended_at", "duration_seconds",
        F.col("_first.url").alias("entry_url"), F.col("_first.path").alias("entry_path"),
        F.col("_last.url").alias("exit_url"), F.col("_last.path").alias("exit_path"),
        "page_views", "events_count",
        ((F.col("page_views") <= 1) & (F.col("duration_seconds") < 10)).alias("is_bounce"),
        F.col("_first.referrer").alias("referrer"), F.col("_first.utm").alias("utm"),
        F.col("_first.country").alias("country"), F.col("_first.ua_browser").alias("ua_browser"),
        F.col("_first.ua_os").alias("ua_os"), F.col("_first.ua_device_type").alias("ua_device_type"),
        "revenue", "has_purchase")


def session_metrics(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Bounce rate, mean duration, pages per session and time on page, sessions clipped to ``ev``."""
    by = keys_or_default(by)
    per_session = ev.groupBy(*by, "session_id").agg(
        F.count_if(is_page_view()).alias("pv"),
        (F.max(whole_seconds("ts")) - F.min(whole_seconds("ts"))).alias("duration"))
    out = per_session.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("pv") <= 1).alias("_bounced"),
        F.avg(F.col("duration").cast("double")).alias("avg_duration_seconds"),
        F.sum("pv").alias("_pv"))
    pps = F.col("_pv") / F.col("sessions")
    return out.select(
        *by, "sessions", (F.lit(100.0) * F.col("_bounced") / F.col("sessions")).alias("bounce_rate"),
        "avg_duration_seconds", pps.alias("pages_per_session"),
        F.when(pps > 0, F.col("avg_duration_seconds") / pps).otherwise(F.lit(0.0))
        .alias("time_on_page_seconds"))


def round_half_up(col: Column) -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    return F.round(col, 0).cast("long")


def session_stats(details: DataFrame, search: str = "", device: str | None = None,
                  by: Sequence[str] | None = None) -> DataFrame:
    """Session list figures over all sessions, plus the size of the filtered list.

    The list keeps sessions of ``device`` (if given) whose lower-cased
    session id, entry URL or user id contains the lower-cased ``search``.
    """
    by = keys_or_default(by)
    needle = search.lower()
    match = (F.contains(F.lower("session_id"), F.lit(needle))
             | F.contains(F.lower("entry_url"), F.lit(needle))
             | F.contains(F.lower("user_id"), F.lit(needle)))
    if device is not None:
        match = (F.col("device_type") == device) & match
    ms = F.unix_millis("ended_at") - F.unix_millis("started_at")
    return details.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        round_half_up(F.avg(ms)).alias("avg_duration_ms"),
        round_half_up(F.lit(100.0) * F.count_if("is_bounce") / F.count(F.lit(1)))
        .alias("bounce_percent"),
        round_half_up(F.avg("page_views")).alias("avg_pages"),
        F.count_if(F.coalesce(match, F.lit(False))).alias("listed"))


def daily_session_rollup(sessions: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per group and start day: sessions, mean duration and bounce percentage."""
    by = keys_or_default(by)
    return sessions.groupBy(*by, F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("duration_seconds").cast("double")).alias("avg_session_duration"),
        (F.lit(100.0) * F.count_if("is_bounce") / F.count(F.lit(1))).alias("bounce_rate"))


def latest_version(table: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the highest ``version`` row per key (snapshot compaction)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return table.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def session_snapshots(ev: DataFrame) -> DataFrame:
    """Versioned session snapshots as written day by day of receipt.

    For every (project, session) and every UTC date d with a received row,
    the row count received up to the end of d, versioned yyyymmdd.
    """
    day = F.to_date("received_at")
    daily = ev.groupBy("project_id", "session_id", day.alias("d")).agg(
        F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("project_id", "session_id").orderBy("d")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        "project_id", "session_id",
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("int").alias("version"),
        F.sum("n").over(w).cast("long").alias("events_count"))

