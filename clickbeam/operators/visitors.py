"""What is known of each visitor: a stored state that later events are merged into, and traits over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickbeam.operators.reports import MONEY_SUM, is_page_view
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sequence import CHUNK, ORDER, chunked
from clickbeam.sources.store import Store, add_folders, replace_folders

VISITOR = ["workspace_id", "project_id", "anon_id"]
# Latest known values: column of the state and of the events.
LATEST = {"user_id": "user_id", "last_country": "country", "last_city": "city", "last_browser": "ua_browser", "last_os": "ua_os", "last_device": "ua_device"}
# Tables of the stored state and their partition column, a part of the visitors.
SESSION_PARTS, TRAIT_PARTS, STATE, SHARD, SHARDS = "visitor_sessions", "visitor_traits", "visitor_state", "shard", 64


def session_parts(ev: DataFrame) -> DataFrame:
    """Each visitor's sessions, in values that merge in any order."""
    at = [F.col(c) for c in ORDER]
    return ev.groupBy(*VISITOR, "session_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("events"),
        F.count_if(is_page_view()).alias("page_views"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.min(F.struct(*at, "referrer", F.array_sort(F.map_entries("utm")).alias("utm"))).alias("first"),
        *(F.max(F.when(F.col(c) != "", F.struct(*at, F.col(c).alias("value")))).alias(name) for name, c in LATEST.items()))


def trait_parts(ev: DataFrame) -> DataFrame:
    """The latest value of each of a visitor's traits."""
    traits = ev.select(*VISITOR, *ORDER, F.explode("user_props").alias("trait", "value"))
    return traits.groupBy(*VISITOR, "trait").agg(F.max(F.struct(*ORDER, "value")).alias("latest"))


def merge_session_parts(parts: DataFrame) -> DataFrame:
    sums, lows = ("events", "page_views"), ("first_seen", "first")
    merged = {c: F.sum(c) if c in sums else F.sum(c).cast(MONEY_SUM) if c == "revenue" else F.min(c) if c in lows else F.max(c)
              for c in parts.columns if c not in (*VISITOR, "session_id")}
    return parts.groupBy(*VISITOR, "session_id").agg(*(value.alias(c) for c, value in merged.items()))


def visitor_rows(sessions: DataFrame, traits: DataFrame) -> DataFrame:
    """One row per visitor from merged parts."""
    totals = sessions.groupBy(*VISITOR).agg(
        *(F.max(name).alias(name) for name in LATEST), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("total_sessions"), F.sum("events").alias("total_events"), F.sum("page_views").alias("total_page_views"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"), F.min("first").alias("first"))
    props = traits.groupBy(*VISITOR).agg(F.map_from_entries(F.collect_list(F.struct("trait", "latest.value"))).alias("user_props"))
    latest = {name: F.col(f"{name}.value") if name == "user_id" else F.coalesce(F.col(f"{name}.value"), F.lit("")) for name in LATEST}
    return totals.join(props, VISITOR, "left").select(
        *VISITOR, latest["user_id"].alias("user_id"), "first_seen", "last_seen", "total_sessions", "total_events", "total_page_views", "total_revenue",
        F.col("first.referrer").alias("first_referrer"), F.map_from_entries("first.utm").alias("first_utm"),
        *(latest[name].alias(name) for name in LATEST if name != "user_id"),
        F.coalesce("user_props", F.create_map().cast("map<string,string>")).alias("user_props"))


def update_visitor_state(spark: SparkSession, root: str, ev: DataFrame) -> DataFrame:
    """Merge events into the visitor state of the store at ``root``, and return the whole state.

    The result doesn't depend on how events are split into batches or on their order.
    Sessions and traits are stored with it, since totals alone don't merge: one
    session may span batches. All three tables change in one step.
    """
    store = Store(spark, root)
    known = store.version()["tables"]
    sessions, traits = session_parts(ev), trait_parts(ev)
    if SESSION_PARTS in known:
        sessions = merge_session_parts(store.read(SESSION_PARTS, known[SESSION_PARTS]).drop(SHARD).unionByName(sessions))
        traits = (store.read(TRAIT_PARTS, known[TRAIT_PARTS]).drop(SHARD).unionByName(traits)
                  .groupBy(*VISITOR, "trait").agg(F.max("latest").alias("latest")))
    written = {}

    def write(rows: DataFrame, name: str) -> DataFrame:
        sharded = rows.withColumn(SHARD, F.pmod(F.hash(*VISITOR), F.lit(SHARDS)))
        written[name] = sharded.schema, store.write(sharded.repartition(SHARD, F.pmod(F.hash(*rows.columns[:4]), F.lit(8))), name, SHARD)
        return store.read_new(name, *written[name]).drop(SHARD)

    state = write(visitor_rows(write(sessions, SESSION_PARTS), write(traits, TRAIT_PARTS)), STATE)

    def publish(version: dict) -> None:
        for name, (schema, new) in written.items():
            add_folders(version, name, schema, {})
            if version["tables"][name] != known.get(name, {}):
                raise RuntimeError("another run has updated the visitor state meanwhile; run this update again")
            replace_folders(version, name, known.get(name, {}), new)

    store.commit(publish)
    return state


def merge_maps(maps: Column, kind: str = "map<string,string>") -> Column:
    """Fold a list of maps; later values replace earlier ones, null values included."""
    empty = F.create_map().cast(kind)
    return F.aggregate(maps, empty, lambda known, new: F.map_concat(F.map_filter(known, lambda k, _: ~F.map_contains_key(new, k)), new))


def _known_before(found: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and hour, the traits known from all earlier hours.

    ``found`` has a row per key and hour with the hour's own ``traits`` (or null). Hours are merged
    within days, days within months of 32 days and these within the whole time, so no
    list of maps is longer than 32, or than the number of such months.
    """
    spans = {"_day": F.floor(F.col(CHUNK) / 24), "_month": F.floor(F.col(CHUNK) / (24 * 32))}
    rows = found.withColumns(spans)
    levels = [([*keys, "_month", "_day"], CHUNK), ([*keys, "_month"], "_day"), (keys, "_month")]
    result, finer = rows, rows
    for number, (group, unit) in enumerate(levels):
        before = Window.partitionBy(*group).orderBy(unit).rowsBetween(Window.unboundedPreceding, -1)
        finer = finer.withColumn(f"_before{number}", merge_maps(F.collect_list("traits").over(before)))
        result = finer if number == 0 else result.join(finer.drop("traits"), [*group, unit])
        in_order = F.array_sort(F.collect_list(F.when(F.col("traits").isNotNull(), F.struct(unit, F.map_entries("traits").alias("entries")))))
        merged = merge_maps(F.transform(in_order, lambda x: F.map_from_entries(x["entries"])))
        finer = finer.groupBy(*group).agg(merged.alias("traits"))
    return result.select(*keys, CHUNK, merge_maps(F.array("_before2", "_before1", "_before0")).alias("_carried"))


def carry_traits(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """The traits known of each event's browser at that moment, as a map.

    Traits come from ``user_props`` of this event and earlier ones by (ts, event_id); later
    values replace earlier ones, '' and null too, and no trait is ever forgotten.
    One row per distinct event. A busy browser is split into hours.
    """
    keys = [*keys_or_default(by), "anon_id"]
    d = chunked(ev.select(*keys, *ORDER, "user_props"), keys, 3600, dedupe=True)
    hour = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER)
    upto, before = hour.rowsBetween(Window.unboundedPreceding, 0), hour.rowsBetween(Window.unboundedPreceding, -1)
    # Only events that bring something new are merged; all others know what the last one of these knew.
    entries = F.when(F.size("user_props") > 0, F.array_sort(F.map_entries("user_props")))
    d = d.withColumn("_entries", entries)
    news = F.col("_entries").isNotNull() & ~F.col("_entries").eqNullSafe(F.last("_entries", ignorenulls=True).over(before))
    d = d.withColumn("_news", F.when(news, F.col("user_props")))
    d = d.withColumn("_heard", F.when(F.col("_news").isNotNull(), F.collect_list("_news").over(upto)))
    d = d.withColumn("_known", F.last(F.when(F.col("_heard").isNotNull(), merge_maps(F.col("_heard"))), ignorenulls=True).over(upto))
    hours = d.groupBy(*keys, CHUNK).agg(F.max_by("_known", F.struct(*ORDER)).alias("traits"))
    carried = _known_before(hours, keys)
    known = F.coalesce("_known", F.create_map().cast("map<string,string>"))
    return d.join(carried, [*keys, CHUNK]).select("event_id", *keys, merge_maps(F.array("_carried", known)).alias("traits"))
