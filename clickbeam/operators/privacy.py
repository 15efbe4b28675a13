"""Privacy: requests to see or erase one person's events, and each tenant's privacy settings.

Both change stored tables in a single step. A run that stops before it leaves all
tables as they were, so the next one starts over and ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.masking import mask_text
from clickbeam.functions.network import anonymous_ip
from clickbeam.functions.time import utc
from clickbeam.schema import PARTITION_COLUMN
from clickbeam.session import checkpoint_root
from clickbeam.sources.maintenance import rewrite_events
from clickbeam.sources.sinks import EVENTS
from clickbeam.sources.store import Store, add_folders, replace_folders

BROWSER = ["workspace_id", "project_id", "anon_id"]
# Names of the other tables in a store, and their partition columns.
REQUESTS, SESSIONS, EXPORTS = "privacy_requests", "sessions", "exports"
REQUEST_PARTITION, SESSION_PARTITION = "created_month", "started_month"
DEFAULT_RETENTION_DAYS = 365


def subjects(ev: DataFrame, requests: DataFrame) -> DataFrame:
    """The browsers (``request_id`` and browser key) that each request is about.

    A browser belongs to a request if any of its events in the request's workspace
    carries the identifier. Blank identifiers and unknown types match nothing.
    """
    carried = F.array(*[F.struct(F.lit(kind).alias("identifier_type"), value.alias("identifier_value")) for kind, value in (
        ("anon_id", F.col("anon_id")), ("user_id", F.col("user_id")), ("email", F.col("user_props")["email"]))])
    known = ev.select(*BROWSER, F.inline(F.filter(carried, lambda x: x["identifier_value"] != "")))
    wanted = requests.select("request_id", "workspace_id", "identifier_type", "identifier_value")
    return known.join(wanted, ["workspace_id", "identifier_type", "identifier_value"]).select("request_id", *BROWSER).distinct()


def process_requests(spark: SparkSession, root: str, completed_at: dt.datetime) -> DataFrame:
    """Work off all pending requests of the store at ``root``.

    Events of export and access requests are written to the table ``exports``, a folder
    for each request. Deletion removes the person's events and sessions. Then the
    requests are completed, all in one step. Returns one row per request with what
    was found and what is left.
    """
    store = Store(spark, root)
    checkpoint_root(spark)
    before, sessions, requests = (store.folders(name) for name in (EVENTS, SESSIONS, REQUESTS))
    ev, all_requests = store.read(EVENTS, before), store.read(REQUESTS, requests)
    pending = all_requests.where("status = 'pending'")
    deletes = F.col("request_type") == "deletion"
    found = subjects(ev, pending).join(pending.select("request_id", "request_type"), "request_id").checkpoint()
    erased = found.where(deletes).select(*BROWSER).distinct()

    # Repeated rows of an event share its month, so months of one browser add up.
    events = (ev.join(found.select(*BROWSER).distinct(), BROWSER, "left_semi").select(*BROWSER, PARTITION_COLUMN, "event_id", "ts").distinct()
              .groupBy(*BROWSER, PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first"), F.max("ts").alias("last"))
              .join(erased.withColumn("erased", F.lit(True)), BROWSER, "left").checkpoint())
    months = {f"{PARTITION_COLUMN}={row[0]}" for row in events.where("erased").select(PARTITION_COLUMN).distinct().collect()}  # a row a month
    old = {name: folders for name, folders in before.items() if name in months}
    new = rewrite_events(store, old, lambda rows: rows.join(erased, BROWSER, "left_anti").select(*rows.columns)) if old else {}
    new_sessions = store.write(store.read(SESSIONS, sessions).join(erased, BROWSER, "left_anti"), SESSIONS, SESSION_PARTITION) if sessions else {}
    exported = ev.join(found.where(~deletes).select("request_id", *BROWSER), BROWSER).select(*ev.columns, "request_id")
    new_exports = store.write(exported, EXPORTS, "request_id")
    was_pending = F.col("status") == "pending"
    done = all_requests.withColumns({"completed_at": F.when(was_pending, F.lit(utc(completed_at))).otherwise(F.col("completed_at")),
                                     "status": F.when(was_pending, "completed").otherwise(F.col("status"))}).select(*all_requests.columns)
    new_requests = store.write(done, REQUESTS, REQUEST_PARTITION)

    def publish(version: dict) -> None:
        replace_folders(version, EVENTS, old, new)
        if sessions:
            replace_folders(version, SESSIONS, sessions, new_sessions)
        replace_folders(version, REQUESTS, requests, new_requests)
        add_folders(version, EXPORTS, exported.schema, new_exports)

    per_request = (found.join(events, BROWSER, "left").groupBy("request_id").agg(
        F.count_distinct("project_id", "anon_id").alias("browsers"), F.sum("events").alias("events"), F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"), F.sum(F.when(F.col("erased").isNull(), F.col("events"))).alias("events_left")))
    report = pending.select("request_id", "request_type").join(per_request, "request_id", "left").select(
        "request_id", "request_type", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("browsers", "events")), "first_seen", "last_seen",
        F.coalesce("events_left", F.lit(0)).cast("long").alias("events_left")).checkpoint()
    store.commit(publish)
    return report


def govern_events(ev: DataFrame, workspaces: DataFrame, projects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Events as the settings of their workspace and project allow: in time, and without personal data.

    Without a setting, events stay for 365 days, all kinds of personal data in
    properties are masked, and addresses are kept.
    """
    def flag(name: str):
        return F.coalesce(F.col(f"_settings.{name}"), F.lit(True))

    rows = (ev.join(workspaces.select("workspace_id", F.struct(*workspaces.columns).alias("_settings")), "workspace_id", "left")
            .join(projects.select("project_id", F.coalesce("anonymize_ip", F.lit(False)).alias("_anonymous")), "project_id", "left"))
    days = F.when(F.col("_settings.data_retention_days") >= 1, F.col("_settings.data_retention_days")).otherwise(DEFAULT_RETENTION_DAYS)
    kept = rows.where(F.unix_micros("ts") >= F.unix_micros(F.lit(utc(as_of))) - days.cast("long") * 86_400_000_000)
    masked = flag("pii_masking_enabled")
    kinds = [masked & flag(name) for name in ("pii_mask_emails", "pii_mask_credit_cards", "pii_mask_phones")]
    return kept.withColumns({
        "ip": F.when(F.col("_anonymous"), anonymous_ip(F.col("ip"))).otherwise(F.col("ip")),
        **{c: F.transform_values(c, lambda _, value: mask_text(value, *kinds)) for c in ("props_string", "user_props")}}).select(*ev.columns)


def apply_settings(spark: SparkSession, root: str, workspaces: DataFrame, projects: DataFrame, as_of: dt.datetime) -> None:
    """Rewrite the event table of a store under all privacy settings, in one step. Doing so again changes nothing."""
    store = Store(spark, root)
    old = store.folders(EVENTS)
    if old:
        new = rewrite_events(store, old, lambda rows: govern_events(rows, workspaces, projects, as_of))
        store.commit(lambda version: replace_folders(version, EVENTS, old, new))
