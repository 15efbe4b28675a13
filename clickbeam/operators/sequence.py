"""Ordered per-key scans that stay parallel when one key is huge.

Sequence reports (sessions, paths, identity, funnels) walk each visitor's
events in (ts, event_id) order.  A plain window partitioned by visitor
sends all rows of a visitor to one task, so a crawler holding a third of
the table would serialise the job.  These helpers cut every key's timeline
into fixed time chunks, run the window per (key, chunk) and repair the
chunk boundaries from a small per-chunk summary table (one row per key and
chunk).  The big input is shuffled once, by (key, chunk); the summary is
derived from the same partitioning and joined back on the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("ts", "event_id")
CHUNK = "_chunk"
DEFAULT_CHUNK_SECONDS = 3600


def with_chunk(df: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the time-chunk number of each row."""
    return df.withColumn(CHUNK, F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)))


def chunked(df: DataFrame, keys: Sequence[str], chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
            dedupe: bool = False) -> DataFrame:
    """Add the chunk column and, if asked, keep one copy of each repeated event.

    Copies of an event share ts and therefore their chunk, so the copies are
    removed inside the (key, chunk) partitioning the windows use anyway:
    the input is shuffled once for both steps.
    """
    d = with_chunk(df, chunk_seconds)
    if dedupe:
        d = d.repartition(*keys, CHUNK).dropDuplicates([*keys, CHUNK, "event_id"])
    return d


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def with_previous(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  prefix: str = "prev_", chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                  dedupe: bool = False) -> DataFrame:
    """Add ``prev_<v>``: the value on the key's previous row in (ts, event_id) order.

    Exact across chunk boundaries: a chunk's first row takes the last row of
    the key's nearest earlier non-empty chunk.  Returns the input columns plus
    the previous values (null on the key's first row).
    """
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER)
    d = d.withColumn("_rn", F.row_number().over(w))
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    last = (d.groupBy(*keys, CHUNK)
            .agg(F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct()).alias("_last")))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = last.select(*keys, CHUNK, F.lag("_last").over(wc).alias("_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v])
                         .otherwise(F.col(prefix + v)))
    return d.drop("_rn", "_carry", CHUNK)


def with_next(df: DataFrame, keys: Sequence[str], values: Sequence[str],
              prefix: str = "next_", chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
              dedupe: bool = False) -> DataFrame:
    """Add ``next_<v>``: the value on the key's next row in (ts, event_id) order."""
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER)
    # The last row is found with the same ordering as lead, so that tied
    # copies of one event are told apart consistently.
    d = d.withColumn("_is_last", F.lead(F.lit(True)).over(w).isNull())
    for v in values:
        d = d.withColumn(prefix + v, F.lead(v).over(w))
    first = (d.groupBy(*keys, CHUNK)
             .agg(F.min_by(F.struct(*[F.col(v) for v in values]), _order_struct()).alias("_first")))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = first.select(*keys, CHUNK, F.lead("_first").over(wc).alias("_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_is_last"), F.col("_carry")[v])
                         .otherwise(F.col(prefix + v)))
    return d.drop("_is_last", "_carry", CHUNK)


def sessionize_gaps(df: DataFrame, keys: Sequence[str], timeout_col: str,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS, dedupe: bool = False) -> DataFrame:
    """Inactivity sessions per key.

    A row starts a session when it is the key's first row or when its ts is
    at least ``timeout_col`` minutes after the previous row's ts.  Adds
    ``is_session_start`` and ``session_number`` (1-based per key).

    The running count is local to each (key, chunk); the count of starts in
    all earlier chunks comes from a per-chunk summary (first ts, last ts,
    local starts after the first row) scanned in chunk order.
    """
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER)
    gap_us = F.col(timeout_col).cast("long") * F.lit(60_000_000)
    prev_ts = F.lag("ts").over(w)
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_local_start",
                     (prev_ts.isNotNull()
                      & (F.unix_micros("ts") - F.unix_micros(prev_ts) >= gap_us)).cast("int")))
    summary = (d.groupBy(*keys, CHUNK)
               .agg(F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
                    F.sum("_local_start").alias("_inner"), F.first(timeout_col).alias("_timeout")))
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    prev_last = F.lag("_last_ts").over(wc)
    summary = summary.withColumn(
        "_first_start",
        (prev_last.isNull()
         | (F.unix_micros("_first_ts") - F.unix_micros(prev_last)
            >= F.col("_timeout").cast("long") * F.lit(60_000_000))).cast("int"))
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_inner") + F.col("_first_start"))
                   .over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    d = d.join(summary.select(*keys, CHUNK, "_first_start", "_offset"), [*keys, CHUNK], "left")
    start = F.when(F.col("_rn") == 1, F.col("_first_start")).otherwise(F.col("_local_start"))
    d = d.withColumn("is_session_start", start == 1)
    d = d.withColumn("session_number",
                     (F.col("_offset")
                      + F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    return d.drop("_rn", "_local_start", "_first_start", "_offset", CHUNK)


def with_last_marker(df: DataFrame, keys: Sequence[str], marker: Column, value: str,
                     out: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                     dedupe: bool = False, forward: bool = True) -> DataFrame:
    """Add ``out``: the ``value`` struct of the latest marked row strictly before each row.

    ``marker`` selects the rows that carry state; ``value`` names a struct
    column holding that state.  Rows with no earlier marked row get null.
    If not ``forward``, time runs backwards: the earliest marked row strictly
    after each row counts.
    """
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe).withColumn("_mark", F.when(marker, F.col(value)))
    order, chunk = (ORDER, F.col(CHUNK)) if forward else ([F.desc(c) for c in ORDER], F.desc(CHUNK))
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_local", F.last("_mark", ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, -1)))
    outermost = F.max_by if forward else F.min_by
    summary = (d.where(F.col("_mark").isNotNull()).groupBy(*keys, CHUNK)
               .agg(outermost("_mark", _order_struct()).alias("_chunk_last")))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    # Each chunk inherits the last marker of the nearest earlier chunk that has one.
    chunks = d.select(*keys, CHUNK).distinct()
    carry = (chunks.join(summary, [*keys, CHUNK], "left")
             .withColumn("_carry", F.last("_chunk_last", ignorenulls=True)
                         .over(wc.rowsBetween(Window.unboundedPreceding, -1)))
             .select(*keys, CHUNK, "_carry"))
    d = d.join(carry, [*keys, CHUNK], "left")
    d = d.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
    return d.drop("_mark", "_local", "_carry", CHUNK)


def with_following(df: DataFrame, keys: Sequence[str], value: str, n: int, out: str,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS, dedupe: bool = False) -> DataFrame:
    """Add ``out``: the ``value`` of the key's next ``n`` rows in (ts, event_id) order, as an array.

    A row near the end of its chunk goes on with the first rows of the chunks after it.
    """
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER)
    d = d.withColumn("_local", F.collect_list(value).over(w.rowsBetween(1, n))).withColumn("_rn", F.row_number().over(w))
    first = (d.groupBy(*keys, CHUNK)
             .agg(F.array_sort(F.collect_list(F.when(F.col("_rn") <= n, F.struct("_rn", value)))).alias("_first")))
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(1, n)
    after = first.select(*keys, CHUNK, F.flatten(F.collect_list(F.col(f"_first.{value}")).over(wc)).alias("_after"))
    return (d.join(after, [*keys, CHUNK], "left")
            .withColumn(out, F.slice(F.concat("_local", "_after"), 1, n)).drop("_local", "_rn", "_after", CHUNK))


def with_later_sums(df: DataFrame, keys: Sequence[str], values: dict[str, str],
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS, dedupe: bool = False) -> DataFrame:
    """Add for each (new column: column) of ``values`` its sum over the key's rows strictly after each row."""
    keys = list(keys)
    d = chunked(df, keys, chunk_seconds, dedupe)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*ORDER).rowsBetween(1, Window.unboundedFollowing)
    wc = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(1, Window.unboundedFollowing)
    local = {out: F.coalesce(F.sum(c).over(w), F.lit(0)) for out, c in values.items()}
    sums = d.groupBy(*keys, CHUNK).agg(*(F.sum(c).alias(out) for out, c in values.items()))
    later = sums.select(*keys, CHUNK, *(F.coalesce(F.sum(out).over(wc), F.lit(0)).alias(f"_{out}") for out in values))
    d = d.withColumns(local).join(later, [*keys, CHUNK], "left")
    return d.withColumns({out: F.col(out) + F.col(f"_{out}") for out in values}).drop(CHUNK, *(f"_{out}" for out in values))


def global_sequence(df: DataFrame, out: str = "seq",
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Number rows 1..n in (ts, event_id) order without a single-task sort.

    Rows are counted per time chunk, the small chunk table gets running
    offsets, and each chunk numbers its own rows.
    """
    d = with_chunk(df, chunk_seconds)
    counts = d.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        CHUNK, F.coalesce(F.sum("_n").over(Window.orderBy(CHUNK)
                                           .rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_offset"))
    w = Window.partitionBy(CHUNK).orderBy(*ORDER)
    d = d.join(offsets, CHUNK, "left")
    d = d.withColumn(out, (F.col("_offset") + F.row_number().over(w)).cast("int"))
    return d.drop("_offset", CHUNK)
