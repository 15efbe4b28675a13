"""Find all windows of a fixed length that occur more than once in a corpus.

Shipping one row for each window would move many times the corpus. Instead each
document is cut into *runs*: consecutive windows that share the same smallest
short sequence (their anchor). Equal windows have equal anchors, so they always
meet in one anchor group. Three refinements follow, each on what the one before
left undecided:

1. group runs by anchor; an anchor with a single occurrence decides all its windows;
2. runs of a group with equal content share the fate of all their windows;
3. only where different runs share an anchor are single windows compared.

Hashes have 64 bits. Steps 1 and 2 compare two of them, step 3 one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.llm.textscan import Piece, RangeHash, covered, listed, mixed, pieces
from clickbeam.session import checkpoint_root

#: Documents without an id come after all others.
LAST_KEY = (1 << 63) - 1

_HIGH = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` units with anchors of ``anchor`` units.

    ``units`` maps a piece to the values of its units and their document offsets.
    """

    units: Callable[[Piece], tuple[np.ndarray, np.ndarray]]
    size: int
    anchor: int


@dataclass
class Runs:
    """Runs of windows of a piece: document row, first window, number of windows, and hashes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    contexts: np.ndarray


def find_runs(hashes: RangeHash, offsets: np.ndarray, windows: Windows) -> Runs:
    """Cut the windows of each document into runs with a common smallest anchor."""
    size, span = windows.size, windows.size - windows.anchor + 1
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    anchors = hashes.windows(windows.anchor)
    # The order is by content; the rightmost of equal anchors comes first, so a run has one anchor place.
    order = (anchors & _HIGH) | np.arange(1 << 32, (1 << 32) - len(anchors), -1, dtype=np.uint64) & ~_HIGH
    smallest, width = order, 1
    while width < span:  # smallest of 1, 2, 4 ... span consecutive anchors
        step = min(width, span - width)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest[:0]
        width += step
    valid = covered(offsets[:-1][counts > 0], (offsets[:-1] + counts)[counts > 0], len(smallest))
    begins = valid.copy()
    begins[1:] &= smallest[1:] != smallest[:-1]
    begins[offsets[:-1][counts > 0]] = True
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(smallest)), (offsets[:-1] + counts)[rows])
    places = ((1 << 32) - (smallest[starts] & ~_HIGH).astype(np.int64)) & 0xFFFFFFFF
    return Runs(rows, starts, ends, mixed(anchors[places]), hashes(starts, ends + size - 1))


def window_starts(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document rows and places of all windows of the chosen runs."""
    starts, counts = runs.starts[chosen], (runs.ends - runs.starts)[chosen]
    before = np.cumsum(counts) - counts
    return np.repeat(runs.rows[chosen], counts), np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _belongs(rows: np.ndarray, values: np.ndarray, batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Whether each value is in the list that its document carries."""
    own = mixed(np.arange(batch.num_rows, dtype=np.uint64) + np.uint64(1))
    list_rows, list_values = listed(batch, column)
    return np.isin(values ^ own[rows], list_values ^ own[list_rows]) if len(list_rows) else np.zeros(len(rows), dtype=bool)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _keys(piece: Piece) -> np.ndarray:
    return piece.batch.column(piece.batch.schema.get_field_index("key")).to_numpy(zero_copy_only=False)


def mark_repeats(docs: DataFrame, windows: Windows, only_earlier: bool) -> DataFrame:
    """Attach to each document what it takes to tell its repeated windows.

    ``docs`` has just ``key`` (long) and ``text``. With ``only_earlier`` a window is
    repeated if it also occurs in a document with a smaller key, otherwise if it
    occurs anywhere else. The result adds the long lists ``whole_runs`` (contents
    of runs that are repeated throughout), ``open_runs`` (runs to judge by window)
    and ``single_windows`` (repeated windows of the latter), for ``repeated_mask``.
    """
    checkpoint_root(docs.sparkSession)

    def runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, offsets = windows.units(piece)
            runs = find_runs(RangeHash(values), offsets, windows)
            # Text of one repeated word or phrase has the same run again and again: one row counts them.
            changes = np.flatnonzero(np.append(True, (runs.contexts[1:] != runs.contexts[:-1]) | (runs.rows[1:] != runs.rows[:-1]))[:len(runs.rows)])
            times = np.diff(np.append(changes, len(runs.rows))).astype(np.int32)
            columns = [_longs(x[changes]) for x in (_keys(piece)[runs.rows], runs.anchors, runs.contexts)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times)], ["key", "anchor", "context", "times"])

    def open_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            if not len(listed(piece.batch, "open_runs")[0]):
                continue
            values, offsets = windows.units(piece)
            hashes = RangeHash(values)
            runs = find_runs(hashes, offsets, windows)
            rows, starts = window_starts(runs, _belongs(runs.rows, runs.contexts, piece.batch, "open_runs"))
            yield pa.RecordBatch.from_arrays([_longs(_keys(piece)[rows]), _longs(hashes(starts, starts + windows.size))], ["key", "window"])

    def repeated(group: Window, times: Column) -> Column:
        return F.min("key").over(group) < F.col("key") if only_earlier else F.sum(times).over(group) > 1

    anchor = Window.partitionBy("anchor").orderBy("context").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("anchor", "context")
    runs = docs.select("key", "text").mapInArrow(runs_of, "key long, anchor long, context long, times int")
    judged = (runs.withColumn("branching", F.first("context").over(anchor) != F.last("context").over(anchor))
              .withColumn("whole", repeated(same, F.col("times"))).withColumn("first_key", F.min("key").over(same)))
    # One document of each run content shows its windows to the other runs of the anchor.
    judged = judged.withColumn("open", F.col("branching") & (F.col("key") == F.col("first_key")))
    marks = (judged.where("whole or open").groupBy("key")
             .agg(F.collect_set(F.when(F.col("whole"), F.col("context"))).alias("whole_runs"),
                  F.collect_set(F.when(F.col("open"), F.col("context"))).alias("open_runs")).checkpoint())

    # Both joins below read the same shuffled texts.
    marked = docs.join(marks, "key", "left")
    singles = marked.select("key", "text", "open_runs").mapInArrow(open_windows, "key long, window long")
    singles = (singles.withColumn("repeated", repeated(Window.partitionBy("window"), F.lit(1))).where("repeated")
               .groupBy("key").agg(F.collect_set("window").alias("single_windows")))
    return marked.join(singles, "key", "left")


def keyed(docs: DataFrame) -> DataFrame:
    """The key and text of each document; an id that is null becomes the last key."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_KEY)).alias("key"), "text")


def ids(piece: Piece) -> pa.Array:
    """The document ids behind the keys."""
    keys = _keys(piece)
    return pa.array(keys, mask=keys == LAST_KEY)


def repeated_mask(piece: Piece, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of a piece of marked documents, whether a repeated window covers it; and the unit offsets."""
    values, offsets = windows.units(piece)
    if not len(listed(piece.batch, "whole_runs")[0]) and not len(listed(piece.batch, "single_windows")[0]):
        return np.zeros(len(values), dtype=bool), offsets
    hashes = RangeHash(values)
    runs = find_runs(hashes, offsets, windows)
    whole = _belongs(runs.rows, runs.contexts, piece.batch, "whole_runs")
    rows, starts = window_starts(runs, ~whole & _belongs(runs.rows, runs.contexts, piece.batch, "open_runs"))
    starts = starts[_belongs(rows, hashes(starts, starts + windows.size), piece.batch, "single_windows")]
    starts, ends = np.append(runs.starts[whole], starts), np.append(runs.ends[whole] - 1, starts) + windows.size
    return covered(starts, ends, len(values)), offsets
