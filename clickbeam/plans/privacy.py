"""Privacy jobs, each over a store that it fills with the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.functions.time import month_number
from clickbeam.operators import privacy
from clickbeam.operators.sessions import sessions_table
from clickbeam.plans.common import AS_OF
from clickbeam.session import work_dir
from clickbeam.sources import sinks
from clickbeam.sources.tables import Tables


def fill_store(spark: SparkSession, folder: str, root: str) -> None:
    """Store the events, their sessions and all privacy requests."""
    t = Tables(spark, folder)
    sinks.write_events(t.events(), root, batch_id=0)
    sessions = sessions_table(t.events()).withColumn(privacy.SESSION_PARTITION, month_number("started_at"))
    sinks.add_rows(sessions, root, privacy.SESSIONS, privacy.SESSION_PARTITION)
    requests = t.dim("privacy_requests").withColumn(privacy.REQUEST_PARTITION, month_number("created_at"))
    sinks.add_rows(requests, root, privacy.REQUESTS, privacy.REQUEST_PARTITION)


def process_privacy_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write out or erase the events of everyone with a pending request; what was found and is left."""
    root = work_dir(spark, "privacy")
    fill_store(spark, folder, root)
    return privacy.process_requests(spark, root, AS_OF)


def apply_privacy_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Expire, anonymise and mask stored events by each tenant's settings; what each event holds then."""
    t, root = Tables(spark, folder), work_dir(spark, "governed")
    sinks.write_events(t.events(), root, batch_id=0)
    privacy.apply_settings(spark, root, t.dim("workspace_settings"), t.dim("project_privacy"), AS_OF)
    stored = sinks.read_stored_events(spark, root)
    return stored.select("event_id", "ip", "props_string", "user_props").dropDuplicates(["event_id"])
