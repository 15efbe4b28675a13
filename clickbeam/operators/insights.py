"""Trailing-window figures and rule-based insights (no model is involved)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.operators.reports import PURCHASE, is_page_view, money_sum
from clickbeam.operators.scope import keys_or_default, scope


def trailing(ev: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows with ts in [as_of - days, as_of], both inclusive."""
    as_of = utc(as_of)
    return scope(ev, as_of - dt.timedelta(days=days), as_of)


def unique_users(ev: DataFrame, as_of: dt.datetime, days: int = 30,
                 by: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct visitors in a trailing window."""
    by = keys_or_default(by)
    return (trailing(ev, as_of, days).groupBy(*by, "anon_id").agg(F.lit(1).alias("_one"))
            .groupBy(*by).agg(F.count(F.lit(1)).alias("unique_users")))


def conversion_rate(ev: DataFrame, as_of: dt.datetime, days: int = 30,
                    by: Sequence[str] | None = None) -> DataFrame:
    """100 x purchases / page views in a trailing window; null without page views."""
    by = keys_or_default(by)
    out = trailing(ev, as_of, days).groupBy(*by).agg(
        F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
        F.count_if(is_page_view()).alias("page_views"))
    return out.withColumn("conversion_rate",
                          F.when(F.col("page_views") > 0,
                                 F.lit(100.0) * F.col("purchases") / F.col("page_views")))


def total_revenue(ev: DataFrame, as_of: dt.datetime, days: int = 30,
                  by: Sequence[str] | None = None) -> DataFrame:
    """Revenue of every event and currency in a trailing window (0 when none)."""
    by = keys_or_default(by)
    return trailing(ev, as_of, days).groupBy(*by).agg(money_sum(F.col("revenue")).alias("revenue"))


def bounce_rate(ev: DataFrame, as_of: dt.datetime, days: int = 30,
                by: Sequence[str] | None = None) -> DataFrame:
    """Share of sessions with exactly one page view among sessions with any."""
    by = keys_or_default(by)
    per_session = (trailing(ev, as_of, days).where(is_page_view())
                   .groupBy(*by, "session_id").agg(F.count(F.lit(1)).alias("n")))
    out = per_session.groupBy(*by).agg(F.count(F.lit(1)).alias("sessions"),
                                       F.count_if(F.col("n") == 1).alias("bounced"))
    return out.withColumn("bounce_rate", F.lit(100.0) * F.col("bounced") / F.col("sessions"))


def daily_page_views(ev: DataFrame, as_of: dt.datetime,
                     by: Sequence[str] | None = None) -> DataFrame:
    """Page views on the UTC day of ``as_of`` and on the day before."""
    by = keys_or_default(by)
    as_of = utc(as_of)
    today = as_of.date()
    yesterday = today - dt.timedelta(days=1)
    start = dt.datetime.combine(yesterday, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(today, dt.time(23, 59, 59, 999999), tzinfo=dt.timezone.utc)
    day = F.to_date("ts")
    return (scope(ev, start, end).where(is_page_view()).groupBy(*by).agg(
        F.count_if(day == F.lit(today)).alias("today"),
        F.count_if(day == F.lit(yesterday)).alias("yesterday")))


def _change() -> Column:
    """Change of page views against the day before, in percent; null if there were none."""
    return F.when(F.col("yesterday") > 0, F.lit(100.0) * (F.col("today") - F.col("yesterday")) / F.col("yesterday"))


def _severity(change: Column, spike: float, drop: float) -> Column:
    return F.when(change > spike, F.lit("success")).when(change < drop, F.lit("warning"))


def traffic_anomalies(ev: DataFrame, as_of: dt.datetime, spike: float = 50.0, drop: float = -30.0,
                      by: Sequence[str] | None = None) -> DataFrame:
    """Page-view change, as_of day against the day before; spikes and drops only."""
    counts = daily_page_views(ev, as_of, by).withColumn("change_percent", _change())
    return (counts.withColumn("severity", _severity(F.col("change_percent"), spike, drop)).where("severity is not null")
            .select(*keys_or_default(by), F.lit("anomaly").alias("insight_type"), "severity",
                    F.col("today").cast("long").alias("today"),
                    F.col("yesterday").cast("long").alias("yesterday"), "change_percent"))


def generate_insights(ev: DataFrame, as_of: dt.datetime, bounce_days: int = 7,
                      bounce_threshold: float = 70.0, by: Sequence[str] | None = None,
                      spike: float = 50.0, drop: float = -30.0) -> DataFrame:
    """Union of the anomaly, high-bounce and daily-trend rules for every group in ``ev``."""
    by = keys_or_default(by)

    def insight(kind: str, severity: Column, metric: str, value: Column, change: Column) -> Column:
        return F.struct(F.lit(kind).alias("insight_type"), severity.alias("severity"), F.lit(metric).alias("metric_name"),
                        value.cast("double").alias("metric_value"), change.cast("double").alias("change_percent"))

    # Both rules on daily page views come from one row per group.
    groups = ev.groupBy(*by).agg(F.lit(1).alias("_one")).select(*by)
    days = groups.join(daily_page_views(ev, as_of, by), by, "left")
    today = F.coalesce(F.col("today"), F.lit(0))
    daily = days.select(*by, F.inline(F.array(
        insight("trend", F.lit("info"), "page_views", today, F.lit(None)),
        insight("anomaly", _severity(_change(), spike, drop), "page_views", today, _change())))).where("severity is not null")
    bounce = bounce_rate(ev, as_of, bounce_days, by).where(F.col("bounce_rate") > bounce_threshold).select(
        *by, F.inline(F.array(insight("recommendation", F.lit("warning"), "bounce_rate", F.col("bounce_rate"), F.lit(None)))))
    return daily.unionByName(bounce)
