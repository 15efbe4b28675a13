"""Event table writes, compaction, expiry and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickbeam.functions.time import month_number
from clickbeam.sources import maintenance, sinks
from clickbeam.sources.files import Files
from clickbeam.sources.store import Store, replace_folders
from clickbeam.sources.tables import Tables, read_events
from tests.jobs import JOBS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def month_counts(df):
    return {r[0]: (r[1], r[2]) for r in df.groupBy("event_month").agg(
        F.count(F.lit(1)), F.count_distinct("event_id")).collect()}


def test_write_round_trip_and_replay(spark, folder, tmp_path):
    ev = Tables(spark, folder).events()
    root = str(tmp_path / "events")
    sinks.write_events(ev, root, batch_id=7)
    sinks.write_events(ev, root, batch_id=7)  # a replayed batch adds nothing
    stored = sinks.read_stored_events(spark, root)
    assert month_counts(stored) == month_counts(ev)
    cols = [c for c in ev.columns if c not in ("utm", "props_string", "props_number", "props_bool",
                                               "user_props")]
    assert stored.select(*cols).exceptAll(ev.select(*cols)).count() == 0


def test_compaction_keeps_rows(spark, folder, tmp_path):
    ev = Tables(spark, folder).events()
    root = str(tmp_path / "events")
    for i, part in enumerate(ev.randomSplit([1.0, 1.0, 1.0], seed=3)):
        sinks.write_events(part, root, batch_id=i)
    before = month_counts(sinks.read_stored_events(spark, root))
    done = maintenance.compact_months(spark, root)
    assert done
    assert month_counts(sinks.read_stored_events(spark, root)) == before == month_counts(ev)


def test_expiry_drops_only_old_rows(spark, folder, tmp_path):
    ev = Tables(spark, folder).events()
    root = str(tmp_path / "events")
    sinks.write_events(ev, root, batch_id=0)
    as_of = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    maintenance.expire_table(spark, root, as_of, 25)
    kept = sinks.read_stored_events(spark, root)
    want = ev.where(~sinks.expired("ts", as_of, 25))
    assert month_counts(kept) == month_counts(want)


def test_month_pruning_reaches_the_scan(spark, folder, tmp_path):
    root = str(tmp_path / "events")
    sinks.write_events(Tables(spark, folder).events(), root, batch_id=0)
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    stored = sinks.read_stored_events(spark, root)
    pruned = stored.where((F.col("event_month") >= 202602) & (F.col("event_month") <= 202603))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_month" in plan
    scan = read_events(spark, f"{folder}/web_events.parquet", start, end)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_month" in plan


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.startswith("stream")
                                        and n not in ("ingest_stream", "live_feed")))
def test_no_python_in_plans(spark, folder, name):
    df = JOBS[name](spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_readers_see_a_change_whole_or_not_at_all(spark, folder, tmp_path, monkeypatch):
    ev = Tables(spark, folder).events()
    root = str(tmp_path / "events")
    for i, part in enumerate(ev.randomSplit([1.0, 1.0], seed=5)):
        sinks.write_events(part, root, batch_id=i)
    before = month_counts(ev)
    opened = sinks.read_stored_events(spark, root)
    commit = Store.commit

    def read_then_commit(store, change):
        assert month_counts(sinks.read_stored_events(spark, root)) == before  # all new folders are written
        return commit(store, change)

    monkeypatch.setattr(Store, "commit", read_then_commit)
    assert maintenance.compact_months(spark, root)
    assert month_counts(sinks.read_stored_events(spark, root)) == before == month_counts(opened)
    assert Store(spark, root).unused_folders()


def test_a_stopped_change_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "events")
    for batch in (0, 1):
        sinks.write_events(some_events(spark, "ab" if batch else "cd"), root, batch)
    monkeypatch.setattr(Store, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintenance.compact_months(spark, root)
    assert ids(spark, root) == list("abcd")
    monkeypatch.undo()
    assert maintenance.compact_months(spark, root) == [202601]
    assert ids(spark, root) == list("abcd")


def some_events(spark, names):
    return spark.createDataFrame([(i, dt.datetime(2026, 1, 3)) for i in names], "event_id string, ts timestamp").withColumn("received_at", F.col("ts"))


def ids(spark, root):
    return sorted(r.event_id for r in sinks.read_stored_events(spark, root).collect())


def test_no_event_is_lost_under_a_used_batch_id(spark, tmp_path):
    root = str(tmp_path / "events")
    for batch, names in ((7, "abc"), (8, "de")):
        assert sinks.write_events(some_events(spark, names), root, batch)
    maintenance.compact_months(spark, root)
    assert not sinks.write_events(some_events(spark, "abc"), root, 7)
    with pytest.raises(ValueError):
        sinks.write_events(some_events(spark, "xyz"), root, 7)
    assert sinks.write_events(some_events(spark, "f"), root, 0, "one") and sinks.write_events(some_events(spark, "g"), root, 1, "one")
    assert not sinks.write_events(some_events(spark, "g"), root, 1, "one")
    assert sinks.write_events(some_events(spark, "h"), root, 0, "another")
    assert ids(spark, root) == list("abcdefgh")


def test_writers_apply_their_changes_in_turn(spark, tmp_path):
    """A batch that arrives while a month is compacted stays; two compactions of one month don't both count."""
    root = str(tmp_path / "events")
    store = Store(spark, root)
    for batch in (0, 1):
        sinks.write_events(some_events(spark, "ab" if batch else "cd"), root, batch)
    old = store.folders("events")
    first, second = maintenance.rewrite_events(store, old), maintenance.rewrite_events(store, old)
    sinks.write_events(some_events(spark, "e"), root, 2)
    store.commit(lambda version: replace_folders(version, "events", old, first))
    with pytest.raises(RuntimeError):
        store.commit(lambda version: replace_folders(version, "events", old, second))
    assert ids(spark, root) == list("abcde")
    assert not store.files.create_text(f"{root}/_versions/{1:012}.json", "{}")


def test_derived_tables_expire_like_events(spark, folder, tmp_path):
    from clickbeam.operators.rollups import daily_metrics_states
    from clickbeam.operators.sessions import sessions_table
    ev = Tables(spark, folder).events()
    as_of, root = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc), str(tmp_path / "store")
    sessions, daily = sessions_table(ev), daily_metrics_states(ev)
    for rows, name, time, gone in ((sessions, "sessions", "started_at", sinks.expired("started_at", as_of)), (daily, "daily", "day", sinks.expired_days("day", as_of))):
        sinks.add_rows(rows.withColumn("month", month_number(time)), root, name, "month")
        maintenance.expire_table(spark, root, as_of, table=name, is_expired=gone)
        assert Store(spark, root).read(name).count() == rows.where(~gone).count() < rows.count()


def test_a_log_is_added_once(spark, data_root, tmp_path):
    from clickbeam.plans import ingest
    for _ in range(2):
        out = ingest.append_log(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert sinks.read_stored_events(spark, f"{tmp_path}/events").count() == out.events.count() > 0


def test_top_k_pages_limit_before_shuffle(spark, folder):
    from clickbeam.plans import explorer
    plan = explorer.raw_events_page(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_overview_reads_events_once(spark, folder):
    from clickbeam.plans import reports
    plan = reports.project_overview(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") >= 1
    assert plan.count("FileScan parquet") + plan.count("Scan parquet") <= 2


def live_files(spark, root):
    store = Store(spark, root)
    return [store.files.count(f"{root}/events/{folder}") for folders in store.folders("events").values() for folder in folders]


def test_large_months_are_rewritten_by_many_tasks(spark, data_root, tmp_path, monkeypatch):
    root = str(tmp_path / "events")
    sinks.write_events(Tables(spark, f"{data_root}/sf0.001").events().where("event_month = 202602"), root, 0)
    monkeypatch.setattr(Files, "size", lambda *_: 512 * 1024 * 1024)
    store = Store(spark, root)
    new = maintenance.rewrite_events(store, store.folders("events"))
    store.commit(lambda version: replace_folders(version, "events", store.folders("events"), new))
    assert live_files(spark, root) == [8]


def test_a_large_month_is_attributed_by_many_tasks(spark, data_root, tmp_path, monkeypatch):
    root = str(tmp_path / "events")
    events = Tables(spark, f"{data_root}/sf0.001").events().where("event_month = 202602")
    sinks.write_events(events.withColumn("ref_source", F.lit("outdated")), root, 0)
    monkeypatch.setattr(Files, "size", lambda *_: 512 * 1024 * 1024)
    assert maintenance.reattribute(spark, root) == [202602]
    assert live_files(spark, root) == [8]
    assert sinks.read_stored_events(spark, root).where("ref_source = 'outdated'").count() == 0


def test_many_events_in_a_small_file_are_attributed_by_many_tasks(spark, data_root, tmp_path, monkeypatch):
    root = str(tmp_path / "events")
    events = Tables(spark, f"{data_root}/sf0.001").events().where("event_month = 202602")
    sinks.write_events(events.withColumn("ref_source", F.lit("outdated")), root, 0)
    monkeypatch.setattr(maintenance, "TARGET_FILE_ROWS", -(-events.count() // 4))
    assert maintenance.reattribute(spark, root) == [202602]
    assert live_files(spark, root) == [4]
    assert maintenance.compact_months(spark, root) == []
