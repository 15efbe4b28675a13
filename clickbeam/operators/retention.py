"""Cohort retention: who comes back, per cohort period and offset.

A visitor's cohort is the period of their first start event inside the
range; return events count from the cohort's first day on, also after the
range.  Both sides are reduced to one row per visitor (and period)
before they meet, so the join is by visitor and never sees raw events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import utc, week_start_sunday
from clickbeam.operators.scope import keys_or_default, scope


def period_start(col: str | Column, period: str) -> Column:
    """First day of the day, Sunday-started week or month containing a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    if period == "day":
        return F.to_date(c)
    if period == "week":
        return week_start_sunday(c)
    if period == "month":
        return F.trunc(F.to_date(c), "month")
    raise ValueError(f"unknown retention period: {period!r}")


def period_offset(start: Column, later: Column, period: str) -> Column:
    """Whole periods between two period starts."""
    if period == "day":
        return F.datediff(later, start)
    if period == "week":
        return F.floor(F.datediff(later, start) / 7).cast("int")
    return ((F.year(later) * 12 + F.month(later)) - (F.year(start) * 12 + F.month(start))).cast("int")


def cohort_activity(events: DataFrame, start: dt.datetime, end: dt.datetime,
                    start_event: str = "page_view", return_event: str | None = None,
                    period: str = "day", periods: int = 8,
                    by: Sequence[str] | None = None) -> DataFrame:
    """Distinct returning visitors per (by, cohort_date, offset), 0 <= offset < periods.

    ``events`` is the tenant's table over all times; the range bounds only
    the cohort-defining start events.
    """
    by = keys_or_default(by)
    return_event = return_event or start_event
    keys = [*by, "anon_id"]
    starts = scope(events, start, end).where(F.col("event_name") == start_event)
    cohorts = (starts.groupBy(*keys).agg(F.min("ts").alias("first_ts"))
               .select(*keys, period_start("first_ts", period).alias("cohort_date")))
    # Returns count from the first cohort's start to the end of the last cohort's last period.
    first, last = utc(_earliest_period_start(start, period)), utc(_period_after(_earliest_period_start(end, period), period, periods))
    returns = (scope(events, first, last - dt.timedelta(microseconds=1)).where(F.col("event_name") == return_event)
               .select(*keys, period_start("ts", period).alias("return_period"))
               .groupBy(*keys, "return_period").agg(F.lit(1).alias("_one")))
    joined = (cohorts.join(returns, keys)
              .where(F.col("return_period") >= F.col("cohort_date"))
              .withColumn("offset", period_offset(F.col("cohort_date"), F.col("return_period"), period))
              .where((F.col("offset") >= 0) & (F.col("offset") < periods)))
    return (joined.groupBy(*by, "cohort_date", "offset")
            .agg(F.count(F.lit(1)).alias("users"))
            .select(*by, "cohort_date", F.col("offset").cast("int").alias("offset"), "users"))


def _earliest_period_start(start: dt.datetime, period: str) -> dt.date:
    day = start.date()
    if period == "week":
        return day - dt.timedelta(days=(day.weekday() + 1) % 7)
    if period == "month":
        return day.replace(day=1)
    return day


def _period_after(day: dt.date, period: str, periods: int) -> dt.date:
    """The start of the period that many periods later."""
    if period == "month":
        months = day.year * 12 + day.month - 1 + periods
        return dt.date(months // 12, months % 12 + 1, 1)
    return day + dt.timedelta(days=periods * (7 if period == "week" else 1))


def cohort_starters(events: DataFrame, start: dt.datetime, end: dt.datetime,
                    start_event: str = "page_view", period: str = "day",
                    by: Sequence[str] | None = None) -> DataFrame:
    """Visitors whose first start event in the range falls in each cohort period."""
    by = keys_or_default(by)
    keys = [*by, "anon_id"]
    firsts = (scope(events, start, end).where(F.col("event_name") == start_event)
              .groupBy(*keys).agg(F.min("ts").alias("first_ts")))
    return (firsts.groupBy(*by, period_start("first_ts", period).alias("cohort_date"))
            .agg(F.count(F.lit(1)).alias("starters")))


def retention_matrix(activity: DataFrame, periods: int = 8, by: Sequence[str] | None = None,
                     starters: DataFrame | None = None) -> DataFrame:
    """Per cohort: its size and zero-filled return percentages.

    By default the size is the number of visitors returning at offset 0
    (everyone, when start and return events are the same).  With
    ``starters`` (from ``cohort_starters``) the size is the number of
    visitors who started in the cohort instead.
    """
    by = keys_or_default(by)
    per_cohort = activity.groupBy(*by, "cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("offset", "users"))).alias("m"))
    if starters is not None:
        per_cohort = per_cohort.join(starters, [*by, "cohort_date"], "left")
        size = F.coalesce(F.col("starters"), F.lit(0)).cast("long")
    else:
        size = F.coalesce(F.col("m")[0], F.lit(0)).cast("long")
    rates = F.transform(
        F.sequence(F.lit(0), F.lit(periods - 1)),
        lambda i: F.when((F.col("cohort_size") > 0) & F.col("m")[i].isNotNull(),
                         F.lit(100.0) * F.col("m")[i] / F.col("cohort_size")).otherwise(F.lit(0.0)))
    return (per_cohort.withColumn("cohort_size", size)
            .select(*by, "cohort_date", "cohort_size", rates.alias("rates"))
            .orderBy(*by, "cohort_date"))


def retention_summary(matrix: DataFrame, periods: int = 8,
                      by: Sequence[str] | None = None) -> DataFrame:
    """Mean curve over cohorts with a non-zero rate, cohort count, size, mean and last value."""
    by = keys_or_default(by)
    def rate(i: int) -> Column:
        return F.col("rates")[i]

    agg = matrix.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_size").cast("long").alias("total_users"),
        *[F.coalesce(F.avg(F.when(rate(i) > 0, rate(i))), F.lit(0.0)).alias(f"p{i}")
          for i in range(periods)])
    curve = F.array(*[F.col(f"p{i}") for i in range(periods)])
    return agg.select(*by, curve.alias("curve"), "cohorts", "total_users",
                      (sum(F.col(f"p{i}") for i in range(periods)) / F.lit(float(periods)))
                      .alias("average_retention"),
                      F.col(f"p{periods - 1}").alias("final_period"))
