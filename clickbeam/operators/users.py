"""Visitors: lifetime profiles, list-page figures and signed-in identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.operators.reports import MONEY_SUM, is_page_view
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sessions import round_half_up
from clickbeam.operators.sequence import with_last_marker

IDENTITY_SETTERS = ("identify", "sign_up", "login")
LOGOUT = "logout"


def user_profiles(ev: DataFrame, by: Sequence[str] | None = None,
                  with_contact: bool = False) -> DataFrame:
    """One row per (by, anon_id) over the given events.

    ``user_id`` is the earliest non-null one by (ts, event_id).  Sessions
    are counted after a first aggregation per (visitor, session), so the
    distinct count never expands raw rows.  With ``with_contact`` the
    latest 'email' trait and the latest row's city are added.
    """
    by = keys_or_default(by)
    keys = [*by, "anon_id"]
    first_user = F.min(F.when(F.col("user_id").isNotNull(),
                              F.struct("ts", "event_id", "user_id")))
    aggs = [first_user.alias("_u"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
            F.count(F.lit(1)).alias("events"), F.count_if(is_page_view()).alias("page_views"),
            F.sum("revenue").alias("revenue")]
    if with_contact:
        has_email = F.map_contains_key("user_props", F.lit("email"))
        aggs += [F.max(F.when(has_email, F.struct("ts", "event_id",
                                                  F.col("user_props")["email"].alias("v"))))
                 .alias("_email"),
                 F.max(F.struct("ts", "event_id", "city")).alias("_city")]
    per_session = ev.groupBy(*keys, "session_id").agg(*aggs)
    final = [F.min("_u").alias("_u"), F.min("first_seen").alias("first_seen"),
             F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("sessions"),
             F.sum("events").cast("long").alias("events"),
             F.sum("page_views").cast("long").alias("page_views"),
             F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")]
    if with_contact:
        final += [F.max("_email").alias("_email"), F.max("_city").alias("_city")]
    out = per_session.groupBy(*keys).agg(*final)
    cols = [*keys, F.col("_u.user_id").alias("user_id"), "first_seen", "last_seen", "sessions",
            "events", "page_views", "revenue"]
    if with_contact:
        cols += [F.col("_email.v").alias("email"), F.col("_city.city").alias("city")]
    return out.select(*cols)


def user_stats(profiles: DataFrame, search: str = "", by: Sequence[str] | None = None) -> DataFrame:
    """Visitor count, identified visitors, rounded mean events and the searched list size.

    ``profiles`` must carry ``email`` and ``city`` (``user_profiles(with_contact=True)``).
    """
    by = keys_or_default(by)
    needle = F.lit(search.lower())
    identified = (((F.col("user_id").isNotNull()) & (F.col("user_id") != ""))
                  | ((F.col("email").isNotNull()) & (F.col("email") != "")))
    listed = (F.contains(F.lower("anon_id"), needle) | F.contains(F.lower("user_id"), needle)
              | F.contains(F.lower("email"), needle) | F.contains(F.lower("city"), needle))
    return profiles.groupBy(*by).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(identified).alias("identified"),
        round_half_up(F.avg("events")).alias("avg_events"),
        F.count_if(F.coalesce(listed, F.lit(False))).alias("listed"))


def propagate_identity(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Carry a signed-in user id forward through each browser's events.

    identify, sign_up and login with a non-empty user id set the current id;
    logout keeps it on itself and clears it afterwards.  Earlier events are
    not back-filled.  One row per distinct event.
    """
    by = keys_or_default(by)
    keys = [*by, "anon_id"]
    name = F.col("event_name")
    setter = name.isin(list(IDENTITY_SETTERS)) & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    rows = ev.select(*keys, "ts", "event_id", "event_name", "user_id").withColumn(
        "_state", F.struct(F.when(setter, F.col("user_id")).alias("uid")))
    rows = rows.withColumn("_setter", setter)
    marked = with_last_marker(rows, keys, setter | (name == LOGOUT), "_state", "_before",
                              dedupe=True)
    resolved = F.when(F.col("_setter"), F.col("user_id")).otherwise(F.col("_before.uid"))
    return marked.select("event_id", *by, "anon_id", resolved.alias("resolved_user_id"))
