"""Reports that compare: a period with the one before it, and the values of a property over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import bucket_start, utc
from clickbeam.operators.reports import MONEY_SUM, summary_totals
from clickbeam.operators.scope import keys_or_default, scope
from clickbeam.operators.sessions import session_metrics

FIGURES = ("unique_users", "sessions", "page_views", "bounce_rate", "revenue")


def compare_periods(ev: DataFrame, start: dt.datetime, end: dt.datetime, previous_start: dt.datetime,
                    by: Sequence[str] | None = None) -> DataFrame:
    """Overview figures from ``start`` to ``end``, those from ``previous_start`` to ``start``, and the changes in percent.

    A session that spans both periods counts in each, with its rows there. A period without rows
    gives 0; a change from 0 is null.
    """
    by = keys_or_default(by)
    rows = scope(ev, previous_start, end).withColumn("_current", F.col("ts") >= F.lit(utc(start)))
    periods = [*by, "_current"]
    both = summary_totals(rows, periods).join(session_metrics(rows, periods).select(*periods, "bounce_rate"), periods).withColumns({
        "unique_users": F.col("visitors"), "revenue": F.col("total_revenue")})

    def figure(name: str, current: bool) -> Column:
        value = F.coalesce(F.max(F.when(F.col("_current") == current, F.col(name))), F.lit(0))
        return value.cast("double" if name == "bounce_rate" else MONEY_SUM if name == "revenue" else "long").alias(name if current else f"previous_{name}")

    found = both.groupBy(*by).agg(*(figure(name, current) for current in (True, False) for name in FIGURES))
    number = lambda name: F.col(name).cast("double")
    return found.withColumns({f"{name}_change": F.try_divide(100.0 * (number(name) - number(f"previous_{name}")), number(f"previous_{name}")) for name in FIGURES})


def segmented_trend(ev: DataFrame, interval: str, prop: str, by: Sequence[str] | None = None) -> DataFrame:
    """Events and visitors per time bucket, with the number of events for each value of a string property."""
    by = keys_or_default(by)
    value = F.coalesce(F.col("props_string")[prop], F.lit(""))
    # Counted per visitor and value first, so both totals come from few rows.
    counts = ev.groupBy(*by, bucket_start("ts", interval).alias("bucket"), "anon_id", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*by, "bucket").agg(F.sum("n").alias("events"), F.count_distinct("anon_id").alias("unique_users"))
    values = counts.groupBy(*by, "bucket", "value").agg(F.sum("n").alias("n")).groupBy(*by, "bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("breakdown"))
    return totals.join(values, [*by, "bucket"])
