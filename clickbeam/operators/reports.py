"""Trend, overview and breakdown reports over scoped events.

Every report takes events already narrowed by ``scope`` and groups by
``by`` (default ``project_id``), so one job answers every tenant at once.
Distinct counts are computed after a pre-aggregation to one row per
distinct key, which keeps Spark from expanding the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.functions.time import bucket_start, whole_seconds
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sequence import with_next

PAGE_VIEW = "page_view"
PURCHASE = "purchase"
MONEY_SUM = "decimal(38,4)"


def is_page_view() -> Column:
    return F.col("event_name") == PAGE_VIEW


def money_sum(col: Column) -> Column:
    """Decimal sum that is 0 (not null) when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], limit: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``limit`` rows per ``by`` group, numbered 1..limit."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= limit)


def event_timeseries(ev: DataFrame, interval: str = "day",
                     by: Sequence[str] | None = None) -> DataFrame:
    """Events and exact distinct visitors per time bucket; empty buckets are absent."""
    by = keys_or_default(by)
    per_visitor = (ev.groupBy(*by, bucket_start("ts", interval).alias("bucket"), "anon_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_visitor.groupBy(*by, "bucket")
            .agg(F.sum("n").cast("long").alias("events"),
                 F.count(F.lit(1)).alias("unique_users")))


def event_totals(ev: DataFrame, interval: str = "day", by: Sequence[str] | None = None) -> DataFrame:
    """Total events, exact visitors, events per visitor and the sum of per-bucket visitors."""
    by = keys_or_default(by)
    per_bucket_visitor = (ev.groupBy(*by, bucket_start("ts", interval).alias("bucket"), "anon_id")
                          .agg(F.count(F.lit(1)).alias("n")))
    per_visitor = (per_bucket_visitor.groupBy(*by, "anon_id")
                   .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("buckets")))
    out = per_visitor.groupBy(*by).agg(
        F.sum("n").cast("long").alias("total_events"),
        F.count(F.lit(1)).alias("total_users"),
        F.sum("buckets").cast("long").alias("sum_bucket_users"))
    return out.select(*by, "total_events", "total_users",
                      (F.col("total_events") / F.col("total_users")).alias("events_per_user"),
                      "sum_bucket_users")


def _per_session(ev: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per (by, session_id, anon_id) with the additive event figures."""
    return ev.groupBy(*by, "session_id", "anon_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_page_view()).alias("page_views"),
        F.count_if(is_page_view() & F.col("is_new_session")).alias("new_sessions"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.when(F.col("event_name") == PURCHASE, F.col("revenue"))).alias("purchase_revenue"))


def summary_totals(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Events, page views, exact sessions, exact visitors, all and purchase revenue."""
    by = keys_or_default(by)
    s = _per_session(ev, by)
    # One aggregation over the (small) per-session rows; Spark expands only those rows
    # for the two distinct counts, and the event table is scanned once.
    out = s.groupBy(*by).agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("page_views").cast("long").alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("anon_id").alias("visitors"),
        money_sum(F.col("total_revenue")).alias("total_revenue"),
        money_sum(F.col("purchase_revenue")).alias("purchase_revenue"))
    return out.select(*by, "events", "page_views", "sessions", "visitors", "total_revenue",
                      "purchase_revenue")


def new_user_share(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """100 x page views flagged as a new session / distinct visitors (may pass 100)."""
    by = keys_or_default(by)
    per_visitor = ev.groupBy(*by, "anon_id").agg(
        F.count_if(is_page_view() & F.col("is_new_session")).alias("n"))
    out = per_visitor.groupBy(*by).agg(F.sum("n").cast("long").alias("new_sessions"),
                                       F.count(F.lit(1)).alias("visitors"))
    return out.withColumn("new_user_share",
                          F.lit(100.0) * F.col("new_sessions") / F.col("visitors"))


def page_view_share(ev: DataFrame, label: Column, label_name: str, limit: int | None,
                    by: Sequence[str] | None = None, extra_order: Sequence[Column] = ()) -> DataFrame:
    """Page views per label with the percentage of all page views of the group.

    Labels are relabelled before grouping, so a blank and its display name
    merge into one row.  The group total is a window over the (small)
    aggregated rows, not a second scan.
    """
    by = keys_or_default(by)
    pv = ev.where(is_page_view()).select(*by, label.alias(label_name))
    counts = pv.groupBy(*by, label_name).agg(F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy(*by))
    counts = counts.withColumn("percent", F.lit(100.0) * F.col("views") / total)
    if limit is None:
        return counts.select(*by, label_name, "views", "percent")
    ranked = top_n(counts, by, [F.col("views").desc(), F.col(label_name).asc(), *extra_order], limit)
    return ranked


def blank_as(col: str, label: str) -> Column:
    return F.when(F.col(col) == "", F.lit(label)).otherwise(F.col(col))


def top_sources(ev: DataFrame, limit: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Page views by stored (source, category), blanks shown as Direct / direct."""
    by = keys_or_default(by)
    pv = ev.where(is_page_view()).select(
        *by, blank_as("ref_source", "Direct").alias("source"),
        blank_as("ref_source_category", "direct").alias("category"))
    counts = pv.groupBy(*by, "source", "category").agg(F.count(F.lit(1)).alias("views"))
    totals = counts.groupBy(*by).agg(F.sum("views").alias("_total"))
    ranked = top_n(counts, by, [F.col("views").desc(), F.col("source").asc(),
                                F.col("category").asc()], limit)
    ranked = ranked.join(totals, by).withColumn("percent", F.lit(100.0) * F.col("views") / F.col("_total"))
    return ranked.select(*by, "rank", "source", "category", "views", "percent")


def by_device(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Page views and percent per device type; blank is 'unknown'; no limit."""
    return page_view_share(ev, blank_as("ua_device_type", "unknown"), "device", None, by)


def by_country(ev: DataFrame, limit: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Top countries by page views; blank is 'Unknown'."""
    by = keys_or_default(by)
    out = page_view_share(ev, blank_as("country", "Unknown"), "country", limit, by)
    return out.select(*by, "rank", "country", "views", "percent")


def by_browser(ev: DataFrame, limit: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Top browsers by page views; blank is 'Unknown'."""
    by = keys_or_default(by)
    out = page_view_share(ev, blank_as("ua_browser", "Unknown"), "browser", limit, by)
    return out.select(*by, "rank", "browser", "views", "percent")


def top_pages(ev: DataFrame, limit: int = 10, by: Sequence[str] | None = None) -> DataFrame:
    """Per path: views, distinct sessions, mean seconds to the next page view, entry bounce.

    Time on page is the whole-second gap to the session's next page view
    (page views without a next one are left out; 0 when none remain).  The
    bounce rate is the share, among sessions whose first page view is this
    path, of sessions with at most one page view.
    """
    by = keys_or_default(by)
    pv = ev.where(is_page_view()).select(*by, "session_id", "path", "ts", "event_id")
    with_gap = with_next(pv, [*by, "session_id"], ["ts"])
    gap = whole_seconds("next_ts") - whole_seconds("ts")
    per_session_path = with_gap.groupBy(*by, "path", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(gap).alias("gap_sum"), F.count(gap).alias("gap_n"),
        F.min(F.struct("ts", "event_id")).alias("first"))
    per_path = per_session_path.groupBy(*by, "path").agg(
        F.sum("n").cast("long").alias("views"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("gap_sum").alias("gap_sum"), F.sum("gap_n").alias("gap_n"))
    per_path = per_path.withColumn(
        "avg_time_seconds",
        F.when(F.col("gap_n") > 0, F.col("gap_sum") / F.col("gap_n")).otherwise(F.lit(0.0)))
    sessions = per_session_path.groupBy(*by, "session_id").agg(
        F.min_by("path", "first").alias("path"), F.sum("n").alias("pages"))
    entry = sessions.groupBy(*by, "path").agg(
        (F.lit(100.0) * F.count_if(F.col("pages") <= 1) / F.count(F.lit(1))).alias("bounce_rate"))
    joined = per_path.join(entry, [*by, "path"], "left").withColumn(
        "bounce_rate", F.coalesce("bounce_rate", F.lit(0.0)))
    ranked = top_n(joined, by, [F.col("views").desc(), F.col("path").asc()], limit)
    return ranked.select(*by, "rank", "path", "views", "sessions", "avg_time_seconds",
                         "bounce_rate")


CAMPAIGN_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def _param_counts(ev: DataFrame, by: Sequence[str], keys: Sequence[str] | None) -> DataFrame:
    pairs = ev.select(*by, F.explode("utm").alias("key", "value")).where(F.col("value") != "")
    if keys is not None:
        pairs = pairs.where(F.col("key").isin(list(keys)))
    return pairs.groupBy(*by, "key", "value").agg(F.count(F.lit(1)).alias("count"))


def top_url_params(ev: DataFrame, limit: int = 20, by: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-empty (key, value) pairs of the stored URL-parameter map."""
    by = keys_or_default(by)
    ranked = top_n(_param_counts(ev, by, None), by,
                   [F.col("count").desc(), F.col("key").asc(), F.col("value").asc()], limit)
    return ranked.select(*by, "rank", "key", "value", "count")


def top_campaign_params(ev: DataFrame, limit: int = 20, by: Sequence[str] | None = None) -> DataFrame:
    """Value counts of utm_source, utm_medium and utm_campaign, combined, top ``limit``.

    The three per-key counts are disjoint by key, so one filtered explode
    equals their union and reads the table once.
    """
    by = keys_or_default(by)
    ranked = top_n(_param_counts(ev, by, CAMPAIGN_KEYS), by,
                   [F.col("count").desc(), F.col("key").asc(), F.col("value").asc()], limit)
    return ranked.select(*by, "rank", "key", "value", "count")


def project_overview(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The overview page for every group from one scan of the scoped events.

    One grouping-sets aggregation produces per-session, per-visitor,
    per-path and per-source rows together; the page figures are then
    folded from those small results.
    """
    by = keys_or_default(by)
    pv = is_page_view()
    src = blank_as("ref_source", "Direct")
    cat = blank_as("ref_source_category", "direct")
    base = ev.select(*by, "session_id", "anon_id", "path", src.alias("source"),
                     cat.alias("category"), "event_name", "is_new_session", "revenue",
                     whole_seconds("ts").alias("sec"))
    sets = [[*by, "session_id"], [*by, "anon_id"], [*by, "path"], [*by, "source", "category"]]
    grouping_cols = [*by, "session_id", "anon_id", "path", "source", "category"]
    g = base.groupingSets(sets, *grouping_cols).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(pv).alias("page_views"),
        F.count_if(pv & F.col("is_new_session")).alias("new_sessions"),
        F.sum("revenue").alias("revenue"),
        F.min("sec").alias("first_sec"), F.max("sec").alias("last_sec"))
    # grouping_id sets a bit for every grouping column left out of a set.
    n = len(grouping_cols)

    def gid_of(cols: Sequence[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(grouping_cols) if c not in cols)

    # Fold all four row kinds in one aggregation, so the scan and the grouping-sets
    # exchange run once (separate filtered branches would each rescan the table).
    is_s, is_v = F.col("gid") == gid_of(sets[0]), F.col("gid") == gid_of(sets[1])
    is_p = (F.col("gid") == gid_of(sets[2])) & (F.col("page_views") > 0)
    is_src = (F.col("gid") == gid_of(sets[3])) & (F.col("page_views") > 0)
    out = g.groupBy(*by).agg(
        F.sum(F.when(is_s, F.col("events"))).cast("long").alias("events"),
        F.sum(F.when(is_s, F.col("page_views"))).cast("long").alias("page_views"),
        F.count_if(is_s).alias("sessions"),
        F.count_if(is_v).alias("visitors"),
        money_sum(F.when(is_s, F.col("revenue"))).alias("total_revenue"),
        (F.lit(100.0) * F.count_if(is_s & (F.col("page_views") <= 1)) / F.count_if(is_s))
        .alias("bounce_rate"),
        F.avg(F.when(is_s, (F.col("last_sec") - F.col("first_sec")).cast("double")))
        .alias("avg_duration_seconds"),
        F.sum(F.when(is_s, F.col("new_sessions"))).alias("new_sessions"),
        F.min_by("path", F.when(is_p, F.struct((-F.col("page_views")).alias("v"), "path")))
        .alias("top_path"),
        F.min_by("source", F.when(is_src, F.struct((-F.col("page_views")).alias("v"), "source",
                                                   "category"))).alias("top_source"))
    return out.where(F.col("sessions") > 0).select(
        *by, "events", "page_views", "sessions", "visitors", "total_revenue", "bounce_rate",
        "avg_duration_seconds",
        (F.lit(100.0) * F.col("new_sessions") / F.col("visitors")).alias("new_user_share"),
        "top_path", "top_source")
