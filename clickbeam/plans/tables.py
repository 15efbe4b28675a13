"""Table-level jobs: scans, scoping, sampling, writes, compaction and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.time import end_of_day, month_number, utc
from clickbeam.operators import scope as SC
from clickbeam.operators.sampling import sample_flag
from clickbeam.plans.common import AS_OF, RANGE_END, RANGE_START
from clickbeam.sources import export, maintenance, sinks
from clickbeam.session import work_dir
from clickbeam.sources.tables import Tables


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first and last time per project in February-March, months pruned."""
    ev = Tables(spark, folder).events(utc("2026-02-01 00:00:00"), utc("2026-03-31 23:59:59"))
    return ev.groupBy("project_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def scope_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events per project of every workspace for March ('all' scope, date-only end)."""
    t = Tables(spark, folder)
    ev = SC.scope(t.events(), utc("2026-03-01"), end_of_day("2026-03-31"), project_id="all")
    return SC.events_per_project(ev, t.dim("projects"))


def filter_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks on buttons matching 'btn_1' whose text is not 'Add', per project."""
    ev = SC.scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    kept = SC.filter_events(ev, "click", [("button_id", "contains", "btn_1"), ("text", "neq", "Add")])
    return kept.groupBy("project_id").agg(F.count(F.lit(1)).alias("events"))


def restrict_to_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and events per workspace by project ownership."""
    t = Tables(spark, folder)
    return SC.workspace_event_counts(t.events(), t.dim("projects"), t.dim("workspaces"))


def sample_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events and sampled-in events per project."""
    t = Tables(spark, folder)
    flagged = sample_flag(t.events(), t.dim("project_settings"), "42")
    return flagged.groupBy("project_id").agg(F.count(F.lit(1)).alias("events"),
                                             F.count_if("kept").alias("kept"))


def _month_summary(ev: DataFrame) -> DataFrame:
    return ev.groupBy("event_month").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("event_id").alias("events"))


def write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append every stored row to a fresh event table and summarise it per month."""
    root = work_dir(spark, "events")
    sinks.write_events(Tables(spark, folder).events(), root, batch_id=0)
    return _month_summary(sinks.read_stored_events(spark, root))


def compact_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows as three arrival batches, compact every month, summarise."""
    root = work_dir(spark, "events")
    ev = Tables(spark, folder).events()
    cuts = [None, utc("2026-02-01"), utc("2026-03-01"), None]
    for batch, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = ev
        if lo is not None:
            part = part.where(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_at") < F.lit(hi))
        sinks.write_events(part, root, batch_id=batch)
    maintenance.compact_months(spark, root)
    return _month_summary(sinks.read_stored_events(spark, root))


def expire_old_data(spark: SparkSession, folder: str) -> DataFrame:
    """Expire data older than 25 months from written event, session and daily tables.

    Returns the remaining event rows per month.
    """
    from clickbeam.operators.rollups import daily_metrics_states
    from clickbeam.operators.sessions import sessions_table

    ev = Tables(spark, folder).events()
    root = work_dir(spark, "events")
    sinks.write_events(ev, root, batch_id=0)
    sinks.add_rows(sessions_table(ev).withColumn("started_month", month_number("started_at")), root, "sessions", "started_month")
    sinks.add_rows(daily_metrics_states(ev).withColumn("day_month", month_number("day")), root, "daily_metrics", "day_month")
    maintenance.expire_table(spark, root, AS_OF)
    maintenance.expire_table(spark, root, AS_OF, table="sessions", is_expired=sinks.expired("started_at", AS_OF))
    maintenance.expire_table(spark, root, AS_OF, table="daily_metrics", is_expired=sinks.expired_days("day", AS_OF))
    stored = sinks.read_stored_events(spark, root)
    return stored.groupBy("event_month").agg(F.count(F.lit(1)).alias("rows"))


def export_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write all events as CSV files for each project, and read them back."""
    out = work_dir(spark, "export")
    export.export_events(Tables(spark, folder).events(), out)
    return export.read_export(spark, out)
