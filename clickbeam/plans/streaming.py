"""Streaming jobs run over a folder's tables until all present input is processed.

Each job reads its table as a file stream, runs with an ``availableNow``
trigger (process what is there, then stop) and returns the merged output.
Output and checkpoints live in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.plans.ingest import OUTPUT_COLUMNS
from clickbeam.session import work_dir
from clickbeam.sources.tables import Tables
from clickbeam.streaming import jobs

ONCE = {"availableNow": True}


def _glob(folder: str, table: str) -> str:
    # A one-character class turns the table file into a glob, which file streams accept.
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingestion of the request log; returns the stored event lineage rows."""
    t = Tables(spark, folder)
    root = work_dir(spark, "ingest-stream")
    source = jobs.request_stream(spark, _glob(folder, "collect_requests"))
    _run(jobs.ingest_stream(source, lambda: (t.dim("projects"), t.dim("project_settings"), t.dim("geo_ip")),
                            root, f"{root}/_checkpoint", ONCE))
    staged = spark.read.option("basePath", f"{root}/staged").parquet(f"{root}/staged/batch_id=*")
    return staged.where(F.col("kind") == "event").select(*OUTPUT_COLUMNS)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions kept current from the event stream, merged from batch partials."""
    root = work_dir(spark, "stream-sessions")
    source = jobs.event_stream(spark, _glob(folder, "web_events"))
    _run(jobs.stream_sessions(source, root, f"{root}/_checkpoint", ONCE))
    return jobs.read_sessions(spark, root)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup kept current from the event stream, merged from batch states."""
    root = work_dir(spark, "stream-daily")
    source = jobs.event_stream(spark, _glob(folder, "web_events"))
    _run(jobs.stream_daily_metrics(source, root, f"{root}/_checkpoint", ONCE))
    return jobs.read_daily_metrics(spark, root)


def live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Live messages for every stored event."""
    root = work_dir(spark, "live-feed")
    source = jobs.event_stream(spark, _glob(folder, "web_events"))
    _run(jobs.live_feed(source, root, f"{root}/_checkpoint", ONCE))
    return spark.read.parquet(root).select(*jobs.LIVE_FIELDS)


def stream_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding five-minute visitor counts per project."""
    root = work_dir(spark, "active-users")
    source = jobs.event_stream(spark, _glob(folder, "web_events"))
    _run(jobs.stream_active_users(source, root, f"{root}/_checkpoint", ONCE))
    return jobs.read_latest_windows(spark, root, ["project_id", "window_start", "window_end"])


def stream_sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor sessions from the event stream by a 30-minute gap."""
    root, ends = work_dir(spark, "stream-sessionize"), work_dir(spark, "stream-end")
    for ended in (False, True):
        jobs.mark_end(spark, ends, ended)
        source = jobs.event_stream(spark, _glob(folder, "web_events")).unionByName(jobs.event_stream(spark, ends))
        _run(jobs.stream_sessionize(source, root, f"{root}/_checkpoint", 30, "10 minutes", ONCE))
    return spark.read.schema(
        "project_id string, anon_id string, started_at timestamp, ended_at timestamp, events long"
    ).parquet(root)


