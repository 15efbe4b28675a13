"""Navigation graph: most viewed paths and consecutive page-view pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.operators.reports import is_page_view, top_n
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sequence import with_following, with_previous


def path_nodes(ev: DataFrame, min_count: int = 10, limit: int = 20,
               by: Sequence[str] | None = None) -> DataFrame:
    """Paths with at least ``min_count`` page views, the ``limit`` largest per group."""
    by = keys_or_default(by)
    counts = (ev.where(is_page_view()).groupBy(*by, "path")
              .agg(F.count(F.lit(1)).alias("views"))
              .where(F.col("views") >= min_count))
    ranked = top_n(counts, by, [F.col("views").desc(), F.col("path").asc()], limit)
    return ranked.select(*by, "rank", "path", "views")


def path_edges(ev: DataFrame, min_count: int = 10, limit: int = 50,
               by: Sequence[str] | None = None) -> DataFrame:
    """Counts of (previous path -> path) over each visitor's page views, across sessions.

    First views, empty sources and self-loops are dropped; edges with at
    least ``min_count // 2`` occurrences are kept, the ``limit`` largest.
    """
    by = keys_or_default(by)
    pv = ev.where(is_page_view()).select(*by, "anon_id", "ts", "event_id", "path")
    steps = with_previous(pv, [*by, "anon_id"], ["path"])
    edges = (steps.where(F.col("prev_path").isNotNull() & (F.col("prev_path") != "")
                         & (F.col("prev_path") != F.col("path")))
             .groupBy(*by, F.col("prev_path").alias("source"), F.col("path").alias("target"))
             .agg(F.count(F.lit(1)).alias("count"))
             .where(F.col("count") >= min_count // 2))
    ranked = top_n(edges, by, [F.col("count").desc(), F.col("source").asc(),
                               F.col("target").asc()], limit)
    return ranked.select(*by, "rank", "source", "target", "count")


def journey_paths(ev: DataFrame, start: str, end: str, max_steps: int = 5, min_count: int = 10,
                  by: Sequence[str] | None = None) -> DataFrame:
    """How often visitors take each transition on the way from a start event to the next end event.

    Every start event begins a journey of at most ``max_steps`` events, both ends
    included; without an end event by then it doesn't count. Step k leads from the
    k-th event to the next one. Transitions with at least ``min_count // 2`` journeys are kept.
    """
    by = keys_or_default(by)
    names = ev.select(*by, "anon_id", "ts", "event_id", "event_name")
    ahead = with_following(names, [*by, "anon_id"], "event_name", max_steps - 1, "_ahead", dedupe=True)
    length = F.array_position("_ahead", end).cast("int")  # 0 if the end is too far away
    journeys = ahead.where((F.col("event_name") == start) & (length > 0)).select(
        *by, F.concat(F.array("event_name"), F.slice("_ahead", 1, length)).alias("_names"))
    steps = F.transform(F.sequence(F.lit(1), F.size("_names") - 1), lambda k: F.struct(
        k.alias("step"), F.get("_names", k - 1).alias("source"), F.get("_names", k).alias("target")))
    return (journeys.select(*by, F.inline(steps)).groupBy(*by, "step", "source", "target")
            .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count // 2))
