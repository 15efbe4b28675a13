"""Maintenance of stored tables: compaction, expiry and new attribution.

Months are rewritten into new folders, then published in one step (see ``store``), so
readers see the old rows or the new ones. Events that arrive meanwhile are kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.schema import PARTITION_COLUMN
from clickbeam.sources.sinks import BLOOM_OPTIONS, EVENTS, SORT_KEY, expired
from clickbeam.sources.store import Folders, Store, replace_folders

# Rewritten files aim at this size, with at most about so many rows. One task sorts all rows of a
# file, and the more alike they are, the more of them fit into its compressed columns.
TARGET_FILE_BYTES = 64 * 1024 * 1024
TARGET_FILE_ROWS = 500_000


def month_of(folder: str) -> int:
    """The month of a partition folder such as ``event_month=202601``."""
    return int(folder.split("=", 1)[1])


def files_wanted(store: Store, old: Folders, target_bytes: int) -> int:
    """How many files the events of some months call for, by their size and number."""
    size = sum(store.files.size(f"{store.root}/{EVENTS}/{folder}") for folders in old.values() for folder in folders)
    return max(1, -(-size // target_bytes), -(-store.read(EVENTS, old).count() // TARGET_FILE_ROWS))


def rewrite_events(store: Store, old: Folders, change: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                   target_bytes: int = TARGET_FILE_BYTES) -> Folders:
    """Write the changed rows of some months to sorted files of the target size."""
    rows = change(store.read(EVENTS, old))
    ordered = rows.repartitionByRange(files_wanted(store, old, target_bytes), PARTITION_COLUMN, *SORT_KEY).sortWithinPartitions(PARTITION_COLUMN, *SORT_KEY)
    return store.write(ordered, EVENTS, PARTITION_COLUMN, BLOOM_OPTIONS)


def compact_months(spark: SparkSession, root: str, months: list[int] | None = None,
                   target_bytes: int = TARGET_FILE_BYTES) -> list[int]:
    """Rewrite each month that has more files than its events call for into few sorted ones."""
    store, done = Store(spark, root), []
    for name, folders in sorted(store.folders(EVENTS).items()):
        files = sum(store.files.count(f"{store.root}/{EVENTS}/{folder}") for folder in folders)
        if (months is None or month_of(name) in months) and files > 1 and files > files_wanted(store, {name: folders}, target_bytes):
            new = rewrite_events(store, {name: folders}, target_bytes=target_bytes)
            store.commit(lambda version: replace_folders(version, EVENTS, {name: folders}, new))
            done.append(month_of(name))
    return done


def month_bounds(month: int) -> tuple[dt.datetime, dt.datetime]:
    year, mon = divmod(month, 100)
    start = dt.datetime(year, mon, 1, tzinfo=dt.timezone.utc)
    nxt = dt.datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, nxt - dt.timedelta(microseconds=1)


def add_months(when: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month shift with the day clamped to the target month's end."""
    total = when.year * 12 + when.month - 1 + months
    year, mon = divmod(total, 12)
    _, last = month_bounds((year * 100) + mon + 1)
    return when.replace(year=year, month=mon + 1, day=min(when.day, last.day))


def expire_table(spark: SparkSession, root: str, as_of: dt.datetime, months: int = 25, table: str = EVENTS,
                 is_expired: Column | None = None) -> dict:
    """Drop rows older than ``months`` months, by ``ts`` or as ``is_expired`` says.

    Months that are entirely expired leave the table without being read; the
    month on the boundary is rewritten with its remaining rows; younger months
    aren't touched.
    """
    store, as_of = Store(spark, root), utc(as_of)
    is_expired = expired("ts", as_of, months) if is_expired is None else is_expired
    live = store.folders(table)
    bounds = {name: month_bounds(month_of(name)) for name in live}
    dropped = {name: live[name] for name, (_, end) in bounds.items() if add_months(end, months) <= as_of}
    edge = {name: live[name] for name, (start, _) in bounds.items() if name not in dropped and add_months(start, months) <= as_of}
    new: Folders = {}
    if edge:
        keep = lambda rows: rows.where(~is_expired)
        partition = next(iter(edge)).split("=")[0]
        new = rewrite_events(store, edge, keep) if table == EVENTS else store.write(keep(store.read(table, edge)), table, partition)
    if dropped or edge:
        store.commit(lambda version: replace_folders(version, table, dropped | edge, new))
    return {"dropped": sorted(map(month_of, dropped)), "rewritten": sorted(map(month_of, edge))}


def reattribute(spark: SparkSession, root: str, rules=None) -> list[int]:
    """Recompute source, category and medium of every stored event.

    Only months where some row's attribution changes are rewritten.
    """
    from clickbeam.functions.referrers import DOMAIN_RULES, with_attribution

    store, rules = Store(spark, root), rules or DOMAIN_RULES
    months, fields = store.folders(EVENTS), ("ref_source", "ref_source_category", "ref_medium")
    if not months:
        return []
    stored = store.read(EVENTS, months).select(PARTITION_COLUMN, "referrer", "utm", F.struct(*fields).alias("_old"))
    fresh = with_attribution(stored, "referrer", "utm", rules)
    # One row per month that needs a rewrite: a handful of small values.
    changed = {f"{PARTITION_COLUMN}={row[0]}" for row in fresh.where(F.col("_old") != F.struct(*fields)).select(PARTITION_COLUMN).distinct().collect()}
    old = {name: folders for name, folders in months.items() if name in changed}
    if old:
        new = rewrite_events(store, old, lambda rows: with_attribution(rows.drop(*fields), "referrer", "utm", rules).select(*rows.columns))
        store.commit(lambda version: replace_folders(version, EVENTS, old, new))
    return sorted(map(month_of, old))
