"""Streaming jobs built on ``readStream`` / ``writeStream``.

Outputs that must survive replays are written with ``foreachBatch`` into a
folder per batch id (``batch_id=<n>``) in overwrite mode: a replayed
micro-batch rewrites its own folder instead of adding rows, and the
checkpoint records which batches are done.  Stateful results (sessions,
daily rollups) are stored as mergeable partials per batch and merged on
read, so late rows always count and no state grows without bound.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickbeam.functions.time import whole_seconds
from clickbeam.operators import ingest as IG
from clickbeam.operators.rollups import daily_metrics_states, merge_daily_metrics
from clickbeam.operators.sessions import latest_version
from clickbeam.schema import COLLECT_REQUEST_SCHEMA, STORED_EVENT_SCHEMA
from clickbeam.session import keep_state_on_disk
from clickbeam.sources import sinks
from clickbeam.sources.files import Files

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet input with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_stream(spark, path, COLLECT_REQUEST_SCHEMA, files_per_batch)


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_stream(spark, path, STORED_EVENT_SCHEMA, files_per_batch)


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.start()


def ingest_stream(requests: DataFrame, load_dimensions: Callable[[], tuple[DataFrame, ...]],
                  out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode, admit, enrich and append each micro-batch of the request log.

    The enriched rows (with request id and position) of each batch go to a
    folder of their own in ``staged/``, rejected requests likewise to
    ``dead_letters/``, and the canonical rows to the store ``events/``.  The project and
    settings tables are reread every batch so key and origin changes apply
    without a restart; a table of address ranges may follow them.  No
    watermark: late requests always count.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        projects, settings, *ranges = load_dimensions()
        out = IG.ingest(batch, projects, settings, ranges=ranges[0] if ranges else None)
        # The id in the checkpoint outlives restarts, and a fresh checkpoint has another.
        stream = json.loads(Files(batch.sparkSession).read_text(f"{checkpoint}/metadata"))["id"]
        name = f"batch_id={stream}-{batch_id}"
        staged_path = f"{out_root}/staged/{name}"
        out.rows.write.mode("overwrite").parquet(staged_path)
        staged = IG.Ingested(batch.sparkSession.read.schema(out.rows.schema).parquet(staged_path))
        sinks.write_events(staged.events.drop("request_id", "position"), f"{out_root}/events",
                           batch_id, stream)
        sinks.write_dead_letters(staged.dead_letters, f"{out_root}/dead_letters", f"{stream}-{batch_id}")

    return _start(requests, handle, checkpoint, trigger)


def session_partials(ev: DataFrame) -> DataFrame:
    """Mergeable per-session partials of one batch (min/max by (ts, event_id))."""
    first = F.min(F.struct("ts", "event_id", "anon_id", "path"))
    last = F.max(F.struct("ts", "event_id", "path"))
    return ev.groupBy("workspace_id", "project_id", "session_id").agg(
        first.alias("first"), last.alias("last"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count(F.lit(1)).alias("events_count"),
        F.sum("revenue").alias("revenue"),
        F.max(F.col("event_name") == "purchase").alias("has_purchase"))


def merge_session_partials(partials: DataFrame) -> DataFrame:
    """Fold partials from any number of batches into final session rows."""
    merged = partials.groupBy("workspace_id", "project_id", "session_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("page_views").cast("long").alias("page_views"),
        F.sum("events_count").cast("long").alias("events_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,4)").alias("revenue"),
        F.max("has_purchase").alias("has_purchase"))
    duration = whole_seconds("last.ts") - whole_seconds("first.ts")
    return merged.select(
        "workspace_id", "project_id", "session_id", F.col("first.anon_id").alias("anon_id"),
        F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"),
        duration.alias("duration_seconds"), F.col("first.path").alias("entry_path"),
        F.col("last.path").alias("exit_path"), "page_views", "events_count",
        ((F.col("page_views") <= 1) & (duration < 10)).alias("is_bounce"), "revenue",
        "has_purchase")


def stream_sessions(events: DataFrame, out_root: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Write session partials per micro-batch; read them with ``read_sessions``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        session_partials(batch).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    return _start(events, handle, checkpoint, trigger)


def read_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    partials = spark.read.option("basePath", out_root).parquet(f"{out_root}/batch_id=*")
    return merge_session_partials(partials.drop("batch_id"))


def stream_daily_metrics(events: DataFrame, out_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write daily rollup states per micro-batch; read them with ``read_daily_metrics``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        daily_metrics_states(batch).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")

    return _start(events, handle, checkpoint, trigger)


def read_daily_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    states = spark.read.option("basePath", out_root).parquet(f"{out_root}/batch_id=*")
    return merge_daily_metrics(states.drop("batch_id"), "day")


LIVE_FIELDS = ["channel", "event_id", "event_name", "event_type", "timestamp", "project_id",
               "anon_id", "url", "country", "city", "browser", "os", "device_type"]

LIVE_SOURCES = ["event_id", "event_name", "event_type", "ts", "project_id", "anon_id", "url", "country", "city",
                "ua_browser", "ua_os", "ua_device_type"]


def live_messages(events: DataFrame) -> DataFrame:
    """The 12-field live message of each event, its channel and its compact JSON text."""
    msg = events.select(
        F.concat(F.lit("live:"), F.col("project_id")).alias("channel"),
        "event_id", "event_name", "event_type",
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        "project_id", "anon_id", "url", "country", "city",
        F.col("ua_browser").alias("browser"), F.col("ua_os").alias("os"),
        F.col("ua_device_type").alias("device_type"))
    return msg.withColumn("message", F.to_json(F.struct(*[c for c in LIVE_FIELDS if c != "channel"])))


def live_feed(events: DataFrame, out_root: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """Stateless projection to the file sink, which commits each batch exactly once.

    Each project's events are gathered first, or else every task would sort its whole
    input by channel and write a file for each.
    """
    gathered = events.select(*LIVE_SOURCES).hint("rebalance", "project_id")
    writer = (live_messages(gathered).writeStream.format("parquet").partitionBy("channel")
              .option("path", out_root).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def active_user_windows(events: DataFrame, window: str = "5 minutes", slide: str = "1 minute",
                        watermark: str = "10 minutes") -> DataFrame:
    """Approximate distinct visitors per project in sliding windows (bounded state).

    The sketch of a window grows with its visitors, from a few bytes up to 16 KB (1% error).
    """
    # A sketch skips empty text, but not its hash.
    visitor = F.when(F.col("anon_id").isNotNull(), F.xxhash64("anon_id"))
    return (bounded_clock(events).withWatermark("ts", watermark)
            .groupBy("project_id", F.window("ts", window, slide).alias("window"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(visitor, 14)).alias("active_visitors"))
            .select("project_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "active_visitors"))


def bounded_clock(events: DataFrame) -> DataFrame:
    """Event times no later than their receipt, so that one fast client clock can't close the windows of all others."""
    return events.withColumn("ts", F.least("ts", "received_at"))


def stream_active_users(events: DataFrame, out_root: str, checkpoint: str,
                        trigger: dict | None = None, **kwargs) -> StreamingQuery:
    """Sliding-window visitor counts; each batch writes the windows it updated."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_root}/batch_id={batch_id}")

    keep_state_on_disk(events.sparkSession)
    writer = (active_user_windows(events, **kwargs).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_latest_windows(spark: SparkSession, out_root: str, keys: list[str]) -> DataFrame:
    """The most recent value written for each window key."""
    rows = spark.read.option("basePath", out_root).parquet(f"{out_root}/batch_id=*").drop("batch_id")
    return latest_version(rows, keys, "version").drop("version")


def mark_end(spark: SparkSession, path: str, ended: bool) -> None:
    """Tell a stream that reads ``path`` beside its events whether its input has ended.

    The end is an event without a visitor, later than all others, which closes
    every open window when the stream runs on.
    """
    at = F.lit("9999-01-01").cast("timestamp")
    rows = sinks.with_event_month(sinks.canonical_columns(spark.range(int(ended)).select(at.alias("ts"), at.alias("received_at"))))
    rows.write.mode("append").parquet(path)


def stream_sessionize(events: DataFrame, out_root: str, checkpoint: str,
                      timeout_minutes: int = 30, watermark: str = "10 minutes",
                      trigger: dict | None = None) -> StreamingQuery:
    """Inactivity sessions per visitor for streams without session ids.

    ``session_window`` joins events exactly one gap apart, so the gap is the
    timeout minus one millisecond: a gap of exactly the timeout splits.
    Sessions are emitted once the watermark passes their end; ``mark_end`` closes
    those that are open when a finite input ends.
    """
    gap = f"{timeout_minutes * 60_000 - 1} milliseconds"
    sessions = (bounded_clock(events).withWatermark("ts", watermark)
                .groupBy("project_id", "anon_id", F.session_window("ts", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("started_at"),
                     F.max("ts").alias("ended_at"))
                .select("project_id", "anon_id", "started_at", "ended_at", "events"))
    writer = (sessions.writeStream.format("parquet").outputMode("append")
              .option("path", out_root).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
