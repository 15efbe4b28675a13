"""How visitors come, stay, return and leave, week by week, and what those who buy have in common."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import bucket_start, utc
from clickbeam.operators.scope import keys_or_default, scope

STATES = {"new_visitors": "new", "retained": "retained", "resurrected": "resurrected", "dormant": "dormant"}
PROPERTIES = ("country", "locale", "ua_device_type", "ua_browser", "ref_source_category")


def visitor_lifecycle(ev: DataFrame, first_week: dt.date, last_week: dt.date, by: Sequence[str] | None = None) -> DataFrame:
    """Visitors per week who are new, were here the week before, came back after a pause, or stayed away.

    Weeks start on Monday and are named by that day. All earlier events count as earlier
    activity. Weeks without active or newly absent visitors have no row.
    """
    by = keys_or_default(by)
    end = utc(last_week) + dt.timedelta(days=7) - dt.timedelta(microseconds=1)
    # A visitor shrinks to the set of their weeks before the only shuffle of events.
    visitors = (scope(ev, None, end).groupBy(*by, "anon_id")
                .agg(F.array_sort(F.collect_set(bucket_start("ts", "week").cast("date"))).alias("weeks")))
    states = F.expr("""concat(
        transform(weeks, (w, i) -> struct(w as week, case when i = 0 then 'new' when get(weeks, i - 1) = date_sub(w, 7) then 'retained' else 'resurrected' end as state)),
        transform(filter(weeks, w -> not array_contains(weeks, date_add(w, 7))), w -> struct(date_add(w, 7) as week, 'dormant' as state)))""")
    counts = {name: F.count_if(F.col("state") == state).alias(name) for name, state in STATES.items()}
    return (visitors.select(*by, F.inline(states)).where(F.col("week").between(F.lit(first_week), F.lit(last_week)))
            .groupBy(*by, "week").agg(F.count_if(F.col("state") != "dormant").alias("active"), *counts.values()))


def conversion_drivers(ev: DataFrame, goal: str = "purchase", min_visitors: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """For each property value, the conversion of visitors who have it against all others of the group.

    A visitor's value of a property is the first that isn't null or ''. Properties are
    ``PROPERTIES`` and the traits in ``user_props``, named 'user.' and their key. ``z_score``
    is that of a test of two proportions; figures without a meaning are null.
    """
    by = keys_or_default(by)
    keys = [*by, "anon_id"]
    at = F.struct("ts", "event_id")
    # Events shrink to a row per visitor before each property gets a row of its own.
    visitors = ev.groupBy(*keys).agg(F.max(F.col("event_name") == goal).alias("converts"), *(F.min_by(c, F.when(F.col(c) != "", at)).alias(c) for c in PROPERTIES))
    # Every visitor also has the property '' with one value, which gives the totals of the group.
    fixed = F.array(*(F.struct(F.lit(name).alias("property"), value.alias("value")) for name, value in [("", F.lit("all")), *((c, F.col(c)) for c in PROPERTIES)]))
    traits = (ev.select(*keys, "ts", "event_id", F.explode("user_props").alias("trait", "value")).where("value != ''")
              .groupBy(*keys, "trait").agg(F.min_by("value", at).alias("value")))
    named = F.array(F.struct(F.concat(F.lit("user."), "trait").alias("property"), "value"))
    first = (visitors.select(*keys, "converts", fixed.alias("values")).union(traits.select(*keys, F.lit(None).cast("boolean"), named))
             .groupBy(*keys).agg(F.max("converts").alias("converts"), F.flatten(F.collect_list("values")).alias("values"))
             .select(*keys, "converts", F.inline("values")).where("value != ''"))
    found = first.groupBy(*by, "property", "value").agg(F.count(F.lit(1)).alias("visitors"), F.count_if("converts").alias("converted"))
    totals = found.where("property = ''").select(*by, F.col("visitors").alias("all_visitors"), F.col("converted").alias("all_converted"))
    others, share = F.col("all_visitors") - F.col("visitors"), F.col("all_converted") / F.col("all_visitors")
    here, there = F.col("converted") / F.col("visitors"), F.try_divide(F.col("all_converted") - F.col("converted"), others)
    spread = F.sqrt(share * (1 - share) * (1 / F.col("visitors") + F.try_divide(F.lit(1), others)))
    return found.where((F.col("property") != "") & (F.col("visitors") >= min_visitors)).join(totals, by).select(
        *by, "property", "value", "visitors", "converted", (100.0 * here).alias("conversion_rate"),
        (100.0 * there).alias("others_rate"), F.try_divide(here - there, spread).alias("z_score"))
