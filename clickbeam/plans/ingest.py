"""Ingestion jobs over the collector request log, and attribution jobs over stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.devices import device_fields
from clickbeam.functions.referrers import with_attribution
from clickbeam.functions.urls import url_params
from clickbeam.operators import ingest as IG
from clickbeam.operators.places import with_places
from clickbeam.sources import collect, sinks
from clickbeam.sources.tables import Tables
from clickbeam.session import work_dir

OUTPUT_COLUMNS = ["request_id", "position", "project_id", "workspace_id", "event_name", "event_type",
                  "ts", "anon_id", "session_id", "path", "ip"]


def read_collect_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded POST events."""
    return collect.read_collect_batches(Tables(spark, folder).requests())


def read_pixel_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded GET pixel hits."""
    return collect.read_pixel_hits(Tables(spark, folder).requests())


def _post_events(spark: SparkSession, folder: str) -> DataFrame:
    return collect.explode_events(collect.decode_posts(Tables(spark, folder).requests()))


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical id, event time and event type of each decoded POST event."""
    ev = _post_events(spark, folder)
    return ev.select(
        "request_id", F.col("position").cast("int").alias("position"),
        IG.event_id(F.col("request_id"), F.col("position")).alias("event_id"),
        IG.event_time(F.col("event.ts"), F.col("received_at")).alias("ts"), "received_at",
        IG.event_type(F.col("event.type"), F.coalesce(F.col("event.event"), F.lit("")))
        .alias("event_type"))


def split_props(spark: SparkSession, folder: str) -> DataFrame:
    """Property maps by JSON type of each decoded POST event."""
    ev = _post_events(spark, folder).withColumn("_p", IG.split_props(F.col("event.props")))
    return ev.select("request_id", F.col("position").cast("int").alias("position"),
                     "_p.props_string", "_p.props_number", "_p.props_bool")


def resolve_client_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Client address of every request."""
    return IG.request_addresses(Tables(spark, folder).requests())


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Client address and its country, region and city of every request."""
    t = Tables(spark, folder)
    return with_places(IG.request_addresses(t.requests()), t.dim("geo_ip"))


def enrich_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Browser, OS, model and device type of every request's user agent."""
    r = Tables(spark, folder).requests()
    return r.select("request_id", "user_agent", device_fields(F.col("user_agent")).alias("d")) \
        .select("request_id", "user_agent", "d.*")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return IG.classify_requests(t.requests(), t.dim("projects"), t.dim("project_settings"))


def attach_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Requests resolved to an active project with its settings."""
    return IG.attach_projects(_classified(spark, folder))


def filter_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Origin decision per resolved request."""
    return IG.filter_origins(_classified(spark, folder))


def split_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests with their raw data and first failing check, written beside the events."""
    letters = IG.dead_letters(_classified(spark, folder))
    return sinks.store_table(spark, letters, "dead_letters")


def ingest_rows(spark: SparkSession, folder: str) -> IG.Ingested:
    """The enriched events and the dead letters of the whole request log."""
    t = Tables(spark, folder)
    return IG.ingest(t.requests(), t.dim("projects"), t.dim("project_settings"), ranges=t.dim("geo_ip"))


def append_log(spark: SparkSession, folder: str, root: str) -> IG.Ingested:
    """Append the events of the whole request log to the store ``root``/events, and write its dead letters.

    The enriched rows are written once to a staging table, from which all outputs
    are read. The batch is named by the log's content: the same log is added once.
    """
    requests = Tables(spark, folder).requests()
    size, mark = requests.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("request_id", "received_at")), F.lit(0))).first()
    batch = f"{size}-{mark & (1 << 64) - 1:016x}"
    staged = IG.Ingested(sinks.store_table(spark, ingest_rows(spark, folder).rows, "ingest-staging", root=f"{root}/staging/{batch}"))
    sinks.write_events(staged.events.drop("request_id", "position"), f"{root}/events", batch)
    sinks.write_dead_letters(staged.dead_letters, f"{root}/dead_letters", batch)
    return staged


def ingest_collect_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, admit and enrich the whole request log; append events, write dead letters."""
    return append_log(spark, folder, work_dir(spark, "ingest")).events.select(*OUTPUT_COLUMNS)


def attribute_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer-only attribution of every stored event."""
    ev = Tables(spark, folder).events().select("event_id", "project_id", "referrer")
    return with_attribution(ev, "referrer", None)


def apply_campaign_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer attribution overridden by campaign parameters, for every stored event."""
    ev = Tables(spark, folder).events().select("event_id", "project_id", "referrer", "utm")
    return with_attribution(ev, "referrer", "utm")


def extract_url_params(spark: SparkSession, folder: str) -> DataFrame:
    """Every valued URL parameter of each distinct stored event."""
    ev = Tables(spark, folder).events().select("event_id", "url").dropDuplicates(["event_id"])
    return ev.select("event_id", url_params(F.col("url")).alias("params"))


def reattribute_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the event table with recomputed attribution; return its summary.

    Months whose attribution changed are rewritten whole; the result
    counts rows per month and source category.
    """
    from clickbeam.sources import maintenance

    root = work_dir(spark, "events")
    sinks.write_events(Tables(spark, folder).events(), root, batch_id=0)
    maintenance.reattribute(spark, root)
    stored = sinks.read_stored_events(spark, root)
    return stored.groupBy("event_month", "ref_source_category", "ref_medium").agg(
        F.count(F.lit(1)).alias("rows"))
