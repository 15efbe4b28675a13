"""Narrowing events before a report: tenant, time range, name and property filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import ts_lit, utc
from clickbeam.sources.tables import month_predicate

NIL_UUID = "00000000-0000-0000-0000-000000000000"


def is_workspace_scope(project_id: str | None) -> bool:
    """'all', an empty id and the nil UUID select every project of a workspace."""
    return project_id is None or project_id in ("", "all", NIL_UUID)


def in_range(start: dt.datetime | str | None, end: dt.datetime | str | None,
             col: str = "ts") -> Column:
    """Inclusive time-range test on ``col``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= ts_lit(end))
    return cond


def scope(ev: DataFrame, start: dt.datetime | str | None, end: dt.datetime | str | None,
          project_id: str | None = None, workspace_id: str | None = None) -> DataFrame:
    """Keep one project (or a whole workspace) and an inclusive time range.

    The month predicate is redundant with the ``ts`` test but lets Parquet
    skip partitions and row groups outside the range.
    """
    start_dt = utc(start) if start is not None else None
    end_dt = utc(end) if end is not None else None
    months = month_predicate(start_dt, end_dt)
    out = ev if months is None or "event_month" not in ev.columns else ev.where(months)
    out = out.where(in_range(start_dt, end_dt))
    if not is_workspace_scope(project_id):
        out = out.where(F.col("project_id") == project_id)
    if workspace_id is not None:
        out = out.where(F.col("workspace_id") == workspace_id)
    return out


FILTER_OPERATORS = {"eq", "=", "neq", "!=", "contains"}


def property_filter(key: str, op: str, value: str) -> Column:
    """One string-property filter; a missing key reads as ''."""
    prop = F.coalesce(F.try_element_at(F.col("props_string"), F.lit(key)), F.lit(""))
    if op in ("eq", "="):
        return prop == F.lit(value)
    if op in ("neq", "!="):
        return prop != F.lit(value)
    if op == "contains":
        # '%' and '_' inside the value keep their LIKE meaning.
        escaped = value.replace("\\", "\\\\")
        return prop.like(f"%{escaped}%")
    raise ValueError(f"unknown filter operator: {op!r}")


def filter_events(ev: DataFrame, event_name: str | None = None,
                  filters: Iterable[tuple[str, str, str]] = ()) -> DataFrame:
    """Optional exact event name, then ANDed property filters."""
    out = ev
    if event_name:
        out = out.where(F.col("event_name") == event_name)
    for key, op, value in filters:
        out = out.where(property_filter(key, op, value))
    return out


def restrict_to_workspace(ev: DataFrame, projects: DataFrame, workspace_id: str) -> DataFrame:
    """Events of the projects a workspace owns, by the project table.

    A semi join against that workspace's project ids; the id list is as
    small as the workspace's project count.
    """
    owned = projects.where(F.col("workspace_id") == workspace_id).select("project_id")
    return ev.join(owned, "project_id", "left_semi")


def workspace_event_counts(ev: DataFrame, projects: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per workspace: owned projects and their events (all times).

    Events are counted per project first (partial aggregation before the
    shuffle), so only one row per project meets the project table.
    """
    per_project = ev.groupBy("project_id").agg(F.count(F.lit(1)).alias("events"))
    owned = (projects.select("project_id", "workspace_id")
             .join(per_project, "project_id", "left")
             .groupBy("workspace_id")
             .agg(F.count(F.lit(1)).alias("projects"),
                  F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events")))
    return (workspaces.select("workspace_id").join(owned, "workspace_id", "left")
            .select("workspace_id",
                    F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def events_per_project(ev: DataFrame, projects: DataFrame) -> DataFrame:
    """Per known project: its workspace and its number of (already scoped) events."""
    counts = ev.groupBy("project_id").agg(F.count(F.lit(1)).alias("events"))
    return (projects.select("workspace_id", "project_id")
            .join(counts, "project_id", "left")
            .select("workspace_id", "project_id",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def number_filter(key: str, op: str, value: float) -> Column:
    """One number-property filter, 'lt' or 'gt', both strict; a missing, null or NaN number never passes."""
    prop = F.try_element_at(F.col("props_number"), F.lit(key))
    if op not in ("lt", "gt"):
        raise ValueError(f"unknown number filter operator: {op!r}")
    return F.coalesce(~F.isnan(prop) & (prop < value if op == "lt" else prop > value), F.lit(False))


def keys_or_default(by: Sequence[str] | None) -> list[str]:
    return list(by) if by is not None else ["project_id"]
