"""Streams fed in several micro-batches, with a restart, must equal the batch jobs."""

import datetime as dt

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickbeam.operators import ingest as IG
from clickbeam.operators import rollups, sessions
from clickbeam.sources.sinks import read_stored_events
from clickbeam.sources.tables import Tables
from clickbeam.streaming import jobs
from tests.compare import norm
from tests.golden import events_frame

ONCE = {"availableNow": True}


def split_files(source_file, target_dir, parts, sort_key="received_at"):
    table = pq.read_table(source_file)
    table = table.take(pc.sort_indices(table, [(sort_key, "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = target_dir / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def run(query):
    query.awaitTermination(600)
    assert query.exception() is None


def as_set(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_sessions_stream_with_restart_equals_batch(spark, folder, tmp_path):
    staging = tmp_path / "all"
    staging.mkdir()
    files = split_files(f"{folder}/web_events.parquet", staging, 4)
    src, out, ck = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck")
    src.mkdir()
    for f in files[:2]:
        f.rename(src / f.name)
    stream = jobs.event_stream(spark, str(src), files_per_batch=1)
    run(jobs.stream_sessions(stream, out, ck, ONCE))
    for f in files[2:]:
        f.rename(src / f.name)
    stream = jobs.event_stream(spark, str(src), files_per_batch=1)
    run(jobs.stream_sessions(stream, out, ck, ONCE))
    merged = jobs.read_sessions(spark, out)
    batch = sessions.sessions_table(Tables(spark, folder).events())
    cols = merged.columns
    assert as_set(merged, cols) == as_set(batch, cols)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 4


def test_daily_metrics_stream_exact_columns(spark, folder, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    split_files(f"{folder}/web_events.parquet", src, 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(jobs.stream_daily_metrics(jobs.event_stream(spark, str(src), 1), out, ck, ONCE))
    merged = jobs.read_daily_metrics(spark, out)
    batch = rollups.daily_metrics(Tables(spark, folder).events())
    exact = ["workspace_id", "project_id", "day", "page_views", "events", "total_revenue",
             "transactions", "event_counts", "page_counts"]
    assert as_set(merged, exact) == as_set(batch, exact)
    ev = Tables(spark, folder).events()
    truth = {(r[0], r[1], r[2]): r[3] for r in ev.groupBy(
        "workspace_id", "project_id", F.to_date("ts")).agg(F.count_distinct("anon_id")).collect()}
    for r in merged.collect():
        exact_count = truth[(r["workspace_id"], r["project_id"], r["day"])]
        assert abs(r["unique_users_est"] - exact_count) <= max(1.0, 0.05 * exact_count)


def test_ingest_stream_equals_batch(spark, folder, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    split_files(f"{folder}/collect_requests.parquet", src, 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    t = Tables(spark, folder)
    run(jobs.ingest_stream(jobs.request_stream(spark, str(src), 1),
                           lambda: (t.dim("projects"), t.dim("project_settings")), out, ck, ONCE))
    staged = spark.read.parquet(f"{out}/staged").where(F.col("kind") == "event")
    batch = IG.ingest(t.requests(), t.dim("projects"), t.dim("project_settings"))
    cols = ["request_id", "position", "event_id", "event_name", "event_type", "ts", "anon_id",
            "path", "ip", "ref_source", "ref_source_category", "ref_medium", "ua_device_type"]
    assert as_set(staged, cols) == as_set(batch.events, cols)
    dead = spark.read.parquet(f"{out}/dead_letters")
    assert as_set(dead, ["id", "error"]) == as_set(batch.dead_letters, ["id", "error"])
    events = read_stored_events(spark, f"{out}/events")
    assert events.count() == staged.count()


def test_stream_sessionize_splits_at_exact_gap(spark, tmp_path):
    # Made-up visitor rows; the last one only moves the watermark past the others.
    rows = [("z1", "v", "", "2024-01-01 00:00:00", "page_view", "/", None, True),
            ("z2", "v", "", "2024-01-01 00:10:00", "page_view", "/", None, False),
            ("z3", "v", "", "2024-01-01 00:40:00", "page_view", "/", None, False),
            ("z4", "w", "", "2024-01-02 00:00:00", "page_view", "/", None, True)]
    src = tmp_path / "src"
    events_frame(spark, rows).write.parquet(str(src))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(jobs.stream_sessionize(jobs.event_stream(spark, str(src)), out, ck, 30, "10 minutes", ONCE))
    got = sorted((r["anon_id"], r["events"], r["started_at"].replace(tzinfo=None))
                 for r in spark.read.parquet(out).collect())
    assert ("v", 2, dt.datetime(2024, 1, 1, 0, 0)) in got
    assert ("v", 1, dt.datetime(2024, 1, 1, 0, 40)) in got


def test_live_feed_messages(spark, tmp_path):
    from tests.golden import GOLDEN
    src = tmp_path / "src"
    events_frame(spark, GOLDEN[:3]).write.parquet(str(src))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(jobs.live_feed(jobs.event_stream(spark, str(src)), out, ck, ONCE))
    rows = spark.read.parquet(out).orderBy("event_id").collect()
    assert [r["timestamp"] for r in rows] == ["2024-01-01T10:00:00Z", "2024-01-01T10:00:31Z",
                                              "2024-01-01T10:01:00Z"]
    assert rows[0]["channel"] == "live:p1" and '"event_id":"e01"' in rows[0]["message"]


def test_sessions_open_at_the_end_are_closed(spark, data_root):
    from clickbeam.plans import streaming
    folder = f"{data_root}/odd"
    ev = Tables(spark, folder).events()
    gap = sessions.sessionize(jobs.bounded_clock(ev)).where("is_session_start")
    found = streaming.stream_sessionize(spark, folder)
    assert found.agg(F.sum("events")).first()[0] == ev.count()
    assert found.count() == gap.count()


def test_active_visitors_per_window(spark, tmp_path):
    """Made-up page views: two visitors within five minutes, one of them again later."""
    rows = [("a1", "v", "", "2024-01-01 00:00:30", "page_view", "/", None, True), ("a2", "w", "", "2024-01-01 00:02:10", "page_view", "/", None, True),
            ("a3", "v", "", "2024-01-01 00:02:20", "page_view", "/", None, False), ("a4", "v", "", "2024-01-01 00:09:00", "page_view", "/", None, False)]
    src = tmp_path / "src"
    events_frame(spark, rows).write.parquet(str(src))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(jobs.stream_active_users(jobs.event_stream(spark, str(src)), out, ck, ONCE))
    got = {r.window_start.strftime("%H:%M"): r.active_visitors for r in jobs.read_latest_windows(spark, out, ["project_id", "window_start", "window_end"]).collect()}
    assert got == {"23:56": 1, "23:57": 1, "23:58": 2, "23:59": 2, "00:00": 2, "00:01": 2, "00:02": 2, **{f"00:{m:02}": 1 for m in range(5, 10)}}


def test_a_fresh_checkpoint_loses_no_events(spark, data_root, tmp_path):
    """Batch ids begin at 0 again, also after the first events were compacted."""
    from clickbeam.sources.maintenance import compact_months
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    t, src = Tables(spark, folder), tmp_path / "src"
    src.mkdir()
    files = split_files(f"{folder}/collect_requests.parquet", tmp_path, 2)
    counts = []
    for i, file in enumerate(files):
        place = src / str(i)
        place.mkdir()
        file.rename(place / file.name)
        run(jobs.ingest_stream(jobs.request_stream(spark, str(place)), lambda: (t.dim("projects"), t.dim("project_settings"), t.dim("geo_ip")), out, str(tmp_path / f"ck{i}"), ONCE))
        compact_months(spark, f"{out}/events")
        counts.append(read_stored_events(spark, f"{out}/events").count())
    batch = IG.ingest(t.requests(), t.dim("projects"), t.dim("project_settings")).events.count()
    assert 0 < counts[0] < counts[1] == batch


def test_few_visitors_need_little_state(spark, tmp_path):
    # Made-up page views; '' is a visitor too.
    rows = [(f"a{i}", v, "", f"2024-01-01 00:0{i}:30", "page_view", "/", None, True) for i, v in enumerate(["v", "w", "", "v"])]
    events_frame(spark, rows).write.parquet(str(tmp_path / "src"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run(jobs.stream_active_users(jobs.event_stream(spark, str(tmp_path / "src")), out, ck, ONCE))
    assert jobs.read_latest_windows(spark, out, ["project_id", "window_start"]).agg(F.max("active_visitors")).first()[0] == 3
    state = spark.read.format("statestore").load(ck).select(F.length(F.to_json("value")).alias("size")).collect()
    assert len(state) == 8 and max(r.size for r in state) < 500


def test_live_feed_writes_a_channel_once_per_batch(spark, tmp_path):
    from tests.golden import GOLDEN
    for i in range(4):
        events_frame(spark, GOLDEN[i:i + 1]).coalesce(1).write.mode("append").parquet(str(tmp_path / "src"))
    out = tmp_path / "out"
    run(jobs.live_feed(jobs.event_stream(spark, str(tmp_path / "src")), str(out), str(tmp_path / "ck"), ONCE))
    assert spark.read.parquet(str(out)).count() == 4
    assert [len(list(channel.glob("*.parquet"))) for channel in out.glob("channel=*")] == [1]
