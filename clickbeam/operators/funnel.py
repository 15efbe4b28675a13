"""Ordered funnels: how far each visitor gets through a list of steps in a window.

Rule: a chain is rows r1..rk, each strictly later in (ts, event_id) order,
with ri named step i and t(rk) <= t(r1) + window (t in whole seconds).
Of all chains that reach a step, the one with the latest start leaves the most
room, so a visitor's whole past comes down to one start per step.

Each hour of a visitor is read once and summed up in a few times that say what the
hour does to any past: the latest start of chains that begin in it, and the
earliest moment at which it completes the steps i..k for chains that came before.
Hours are then gone through in order, so no task holds a visitor's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.functions.time import whole_seconds
from clickbeam.operators.scope import keys_or_default
from clickbeam.operators.sequence import CHUNK, DEFAULT_CHUNK_SECONDS, with_chunk


def _through_hour(steps: Sequence[str], window: int) -> Column:
    """What an hour does to a visitor's chains, from its ``rows`` (ts, event_id, event_name, t) in order.

    ``s<k>`` is the latest start of a chain within the hour that reaches step k,
    ``e<i>_<k>`` the earliest time at which steps i..k were taken in it.
    """
    n = len(steps)
    unknown = F.lit(None).cast("long")
    pairs = [(i, k) for i in range(2, n + 1) for k in range(i, n + 1)]
    start = F.struct(*(unknown.alias(f"s{k}") for k in range(1, n + 1)), *(unknown.alias(f"e{i}_{k}") for i, k in pairs))

    def step(known: Column, row: Column) -> Column:
        is_step, t = [row["event_name"] == name for name in steps], row["t"]
        starts = [F.when(is_step[0], t).otherwise(known["s1"]).alias("s1")]
        for k in range(2, n + 1):
            came = known[f"s{k - 1}"]
            starts.append(F.when(is_step[k - 1] & (t <= came + window), F.greatest(known[f"s{k}"], came)).otherwise(known[f"s{k}"]).alias(f"s{k}"))
        ends = []
        for i, k in pairs:
            ready = is_step[k - 1] if i == k else is_step[k - 1] & known[f"e{i}_{k - 1}"].isNotNull()
            ends.append(F.coalesce(known[f"e{i}_{k}"], F.when(ready, t)).alias(f"e{i}_{k}"))
        return F.struct(*starts, *ends)

    return F.aggregate("rows", start, step)


def _through_hours(n: int, window: int) -> Column:
    """The latest start of a chain to each step, from a visitor's ``hours`` in order."""
    start = F.struct(*(F.lit(None).cast("long").alias(f"s{k}") for k in range(1, n + 1)))

    def step(known: Column, hour: Column) -> Column:
        def latest(k: int) -> Column:
            went_on = [F.when(hour["did"][f"e{i}_{k}"] <= known[f"s{i - 1}"] + window, known[f"s{i - 1}"]) for i in range(2, k + 1)]
            return F.greatest(known[f"s{k}"], hour["did"][f"s{k}"], *went_on)
        return F.struct(*(latest(k).alias(f"s{k}") for k in range(1, n + 1)))

    return F.aggregate("hours", start, step)


def funnel_levels(ev: DataFrame, steps: Sequence[str], window_hours: float = 168,
                  by: Sequence[str] | None = None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per (by, anon_id): the highest step reached (rows with level >= 1 only).

    Repeated rows count once. Events are shuffled once, by visitor and hour
    (``chunk_seconds``); after that a visitor has one row per hour with steps.
    """
    if len(steps) < 1:
        raise ValueError("a funnel needs at least one step")
    keys, window = [*keys_or_default(by), "anon_id"], int(window_hours * 3600)
    rows = with_chunk(ev.where(F.col("event_name").isin(list(steps))), chunk_seconds)
    row = F.struct("ts", "event_id", "event_name", whole_seconds("ts").alias("t"))
    hours = rows.groupBy(*keys, CHUNK).agg(F.array_sort(F.collect_set(row)).alias("rows")).select(*keys, CHUNK, _through_hour(steps, window).alias("did"))
    visitors = hours.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(CHUNK, "did"))).alias("hours")).select(*keys, _through_hours(len(steps), window).alias("latest"))
    level = F.coalesce(*(F.when(F.col(f"latest.s{k}").isNotNull(), k) for k in range(len(steps), 0, -1)))
    return visitors.select(*keys, level.alias("level")).where("level is not null")


def funnel_report(levels: DataFrame, steps: Sequence[str],
                  by: Sequence[str] | None = None) -> DataFrame:
    """Per group and step: visitors reaching it, conversion, drop-off and visitors lost.

    Step k counts visitors whose level is k or more.  Only one row per step
    and group leaves the aggregation, so the step arithmetic runs on a
    handful of rows.
    """
    by = keys_or_default(by)
    n = len(steps)
    counts = levels.groupBy(*by).agg(*[F.count_if(F.col("level") >= k).alias(f"c{k}")
                                       for k in range(1, n + 1)])
    stacked = counts.select(*by, F.explode(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(steps[k - 1]).alias("event_name"),
                 F.col(f"c{k}").alias("visitors")) for k in range(1, n + 1)])).alias("s"))
    stacked = stacked.select(*by, "s.step", "s.event_name", "s.visitors")
    prev = F.lag("visitors").over(Window.partitionBy(*by).orderBy("step"))
    stacked = stacked.withColumn("_prev", prev)
    first = F.col("step") == 1
    has_prev = F.col("_prev") > 0
    conversion = (F.when(first, F.lit(100.0))
                  .when(has_prev, F.lit(100.0) * F.col("visitors") / F.col("_prev"))
                  .otherwise(F.lit(0.0)))
    drop = (F.when(first, F.lit(0.0))
            .when(has_prev, F.lit(100.0) - F.lit(100.0) * F.col("visitors") / F.col("_prev"))
            .otherwise(F.lit(0.0)))
    lost = (F.when(first, F.lit(0)).when(has_prev, F.col("_prev") - F.col("visitors"))
            .otherwise(F.lit(0)))
    return stacked.select(*by, F.col("step").cast("int").alias("step"), "event_name",
                          F.col("visitors").cast("long").alias("visitors"),
                          conversion.alias("conversion_rate"), drop.alias("drop_off_rate"),
                          lost.cast("long").alias("lost"))


def funnel_summary(report: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Add to each row of a funnel report its funnel's ``overall_conversion`` and ``biggest_drop_off``."""
    by = keys_or_default(by)
    whole = Window.partitionBy(*by)
    first, last = F.max(F.when(F.col("step") == 1, F.col("visitors"))).over(whole), F.min_by("visitors", -F.col("step")).over(whole)
    return report.withColumns({
        "overall_conversion": F.coalesce(F.try_divide(100.0 * last, first), F.lit(0.0)),
        "biggest_drop_off": F.coalesce(F.max(F.when(F.col("step") > 1, F.col("drop_off_rate"))).over(whole), F.lit(0.0))})


def segmented_funnel(ev: DataFrame, steps: dict[str, Column | None], segment: str, window_hours: float = 168,
                     by: Sequence[str] | None = None) -> DataFrame:
    """A funnel whose steps may have filters, for each value of a column at the visitor's first step-1 event.

    ``steps`` maps event names in order to a filter or None. The segment is taken before
    filters apply; '' is 'unknown'. Each visitor counts in one segment.
    """
    by = keys_or_default(by)
    keys, names = [*by, "anon_id"], list(steps)
    passed = F.lit(True)
    for name, condition in steps.items():
        if condition is not None:
            passed = passed & ((F.col("event_name") != name) | condition)
    first = ev.where(F.col("event_name") == names[0]).groupBy(*keys).agg(F.min(F.struct("ts", "event_id", segment))[segment].alias("_first"))
    segments = first.select(*keys, F.when(F.col("_first") != "", F.col("_first")).otherwise("unknown").alias("segment"))
    levels = funnel_levels(ev.where(passed), names, window_hours, by).join(segments, keys)
    return funnel_summary(funnel_report(levels, names, [*by, "segment"]), [*by, "segment"])
