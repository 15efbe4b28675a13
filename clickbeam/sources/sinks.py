"""Writers for the event table, derived tables and dead letters.

Events are partitioned by ``event_month`` (yyyymm) in a store, which remembers the
batches it holds, so replaying one adds no copies.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.functions.time import month_number, utc
from clickbeam.schema import EVENT_FIELDS, PARTITION_COLUMN, STORED_EVENT_SCHEMA
from clickbeam.session import work_dir
from clickbeam.sources.store import Folders, Store, add_folders

SORT_KEY = ["workspace_id", "project_id", "event_name", "ts", "anon_id"]
# Point lookups (one visitor, one session, one path) skip row groups by bloom filter.
BLOOM_OPTIONS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("anon_id", "session_id", "path")}
# The event table's name in a store.
EVENTS = "events"


def _default(dtype) -> Column:
    name = dtype.simpleString()
    if name.startswith("map"):
        return F.create_map().cast(dtype)
    if name == "string":
        return F.lit("")
    if name == "boolean":
        return F.lit(False)
    if name in ("int", "bigint"):
        return F.lit(0).cast(dtype)
    return F.lit(None).cast(dtype)


def canonical_columns(ev: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """The 53 canonical columns in table order, non-null columns defaulted.

    Null maps become empty maps, absent strings '', flags false and sizes 0;
    nullable columns (user, commerce, banner, vitals, scroll) keep nulls.
    ``extra`` columns are appended after them.
    """
    cols = []
    present = set(ev.columns)
    for name, dtype, nullable in EVENT_FIELDS:
        value = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if not nullable and name not in ("ts", "received_at"):
            value = F.coalesce(value, _default(dtype))
        cols.append(value.alias(name))
    return ev.select(*cols, *(extra or []))


def with_event_month(ev: DataFrame) -> DataFrame:
    return ev.withColumn(PARTITION_COLUMN, month_number("ts"))


def _checksum(ev: DataFrame) -> list[int]:
    """Rows and a checksum of their ids."""
    row = ev.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("event_id")), F.lit(0))).first()
    return [row[0], row[1]]


def write_events(ev: DataFrame, root: str, batch_id: str | int, stream: str | None = None) -> bool:
    """Add one batch of events to the store at ``root``, once; False if it is stored already.

    A batch that is written again must hold the same events, or else its id
    was used twice and ValueError is raised. Batches of a ``stream``, named by an id
    of its own, are numbered; only its last one can be replayed, with the same input.

    Rows are range-partitioned by month and tenant and sorted by the table's
    clustering key inside each file, so Parquet min/max statistics on
    tenant, name and time stay selective.
    """
    store = Store(ev.sparkSession, root)
    rows = with_event_month(canonical_columns(ev))
    key = str(batch_id) if stream is None else f"stream {stream}"
    known = store.version()["batches"].get(key)
    if known is not None and stream is None:
        if known != _checksum(rows):
            raise ValueError(f"batch {batch_id} was written before with other events")
        return False
    if known is not None and int(batch_id) <= known:
        return False
    # Ranges over the whole clustering key, so one very busy tenant is still
    # split over many writers instead of landing in one task.
    ordered = (rows.repartitionByRange(PARTITION_COLUMN, *SORT_KEY)
               .sortWithinPartitions(PARTITION_COLUMN, *SORT_KEY))
    new = store.write(ordered, EVENTS, PARTITION_COLUMN, BLOOM_OPTIONS)
    written = int(batch_id) if stream is not None else _checksum(store.read_new(EVENTS, STORED_EVENT_SCHEMA, new))

    def add(version: dict) -> None:
        if version["batches"].get(key) != known:
            raise RuntimeError(f"batch {batch_id} is being written by another run")
        version["batches"][key] = written
        add_folders(version, EVENTS, STORED_EVENT_SCHEMA, new)

    store.commit(add)
    return True


def read_stored_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the event table written by ``write_events`` with the fixed schema."""
    return Store(spark, root).read(EVENTS)


def add_rows(rows: DataFrame, root: str, table: str, partition: str) -> None:
    """Add rows to a derived table of the store at ``root``."""
    store = Store(rows.sparkSession, root)
    new = store.write(rows, table, partition)
    store.commit(lambda version: add_folders(version, table, rows.schema, new))


def store_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing the target) and return it read back."""
    target = root or work_dir(spark, name)
    # Rows of a partition are gathered first, or else each task would write a file for every partition.
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def store_sessions(spark: SparkSession, sessions: DataFrame, root: str | None = None) -> DataFrame:
    """Write the sessions table partitioned by month of start; a rerun replaces it."""
    keyed = sessions.withColumn("started_month", month_number("started_at"))
    stored = store_table(spark, keyed, "sessions", ["started_month"], root)
    return stored.drop("started_month")


def store_daily_states(spark: SparkSession, states: DataFrame, root: str | None = None) -> DataFrame:
    """Write daily rollup states partitioned by month of day."""
    keyed = states.withColumn("day_month", month_number("day"))
    return store_table(spark, keyed, "daily_metrics", ["day_month"], root).drop("day_month")


def write_dead_letters(rejected: DataFrame, root: str, batch_id: str | int) -> str:
    """Write one batch of dead letters ``(id, data, error)`` beside the event table."""
    target = f"{root.rstrip('/')}/batch_id={batch_id}"
    rejected.select("id", "data", "error").write.mode("overwrite").parquet(target)
    return target


def expiry_cutoff_months(as_of: dt.datetime, months: int = 25) -> int:
    """The newest event_month that is entirely expired at ``as_of``.

    A row expires when ts + ``months`` calendar months <= as_of, so every
    month ending more than ``months`` months before as_of is gone whole.
    """
    as_of = utc(as_of)
    total = as_of.year * 12 + (as_of.month - 1) - months - 1
    return (total // 12) * 100 + total % 12 + 1


def expired(col: str, as_of: dt.datetime, months: int = 25) -> Column:
    """True when ``col`` + ``months`` calendar months (day clamped to month end) <= as_of."""
    shifted = F.col(col) + F.make_ym_interval(F.lit(0), F.lit(months))
    return shifted <= F.lit(utc(as_of))


def expired_days(col: str, as_of: dt.datetime, months: int = 25) -> Column:
    """The same for a date."""
    return F.add_months(F.col(col), months) <= F.lit(utc(as_of).date())
