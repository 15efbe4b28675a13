"""The chunked per-visitor scans must equal plain whole-visitor windows for any chunk size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickbeam.operators import sequence
from tests.golden import events_frame


@pytest.fixture(scope="module")
def noisy(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        visitor = rng.choice(["hot", "hot", "hot", "b", "c", "d"])
        minute = rng.choice([0, 0, 1, 5, 29, 30, 31, 61, 200, 1500, 3000])
        sec = rng.randint(0, 59)
        ts = f"2024-01-{1 + minute // 1440:02d} {(minute // 60) % 24:02d}:{minute % 60:02d}:{sec:02d}"
        name = rng.choice(["page_view", "page_view", "identify", "logout", "login", "click"])
        rows.append((f"e{i:04d}", visitor, "", ts, name, rng.choice(["/", "/a", "/b", ""]),
                     None, False))
    rows += rows[:40]  # repeated copies of some events
    df = events_frame(spark, rows)
    return df.withColumn("user_id", F.when(F.col("event_name").isin("identify", "login"),
                                           F.concat(F.lit("u"), F.col("anon_id")))).cache()


def plain_previous(df):
    w = Window.partitionBy("project_id", "anon_id").orderBy("ts", "event_id")
    return df.select("event_id", "ts", F.lag("path").over(w).alias("prev_path"))


@pytest.mark.parametrize("chunk", [1, 60, 3600, 86400 * 10])
def test_previous_matches_plain_window(noisy, chunk):
    got = sequence.with_previous(noisy, ["project_id", "anon_id"], ["path"], chunk_seconds=chunk)
    a = sorted((r["event_id"], r["prev_path"]) for r in got.select("event_id", "prev_path").collect())
    b = sorted((r["event_id"], r["prev_path"]) for r in plain_previous(noisy).collect())
    assert a == b


@pytest.mark.parametrize("chunk", [1, 3600, 86400 * 10])
def test_next_matches_plain_window(noisy, chunk):
    w = Window.partitionBy("project_id", "anon_id").orderBy("ts", "event_id")
    plain = noisy.select("event_id", F.lead("ts").over(w).alias("n"))
    got = sequence.with_next(noisy, ["project_id", "anon_id"], ["ts"], chunk_seconds=chunk)
    assert sorted(got.select("event_id", F.col("next_ts").alias("n")).collect()) == \
        sorted(plain.collect())


@pytest.mark.parametrize("chunk", [1, 600, 3600, 86400 * 10])
def test_sessions_match_plain_window(noisy, chunk):
    dedup = noisy.dropDuplicates(["event_id"]).withColumn("timeout", F.lit(30))
    w = Window.partitionBy("project_id", "anon_id").orderBy("ts", "event_id")
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    plain = dedup.withColumn("start", F.lag("ts").over(w).isNull() | (gap >= 30 * 60_000_000)) \
        .withColumn("n", F.sum(F.col("start").cast("int")).over(w))
    got = sequence.sessionize_gaps(noisy.withColumn("timeout", F.lit(30)), ["project_id", "anon_id"],
                                   "timeout", chunk_seconds=chunk, dedupe=True)
    a = sorted((r["event_id"], r["session_number"], r["is_session_start"]) for r in got.collect())
    b = sorted((r["event_id"], r["n"], r["start"]) for r in plain.collect())
    assert a == b


@pytest.mark.parametrize("chunk", [1, 3600])
def test_global_sequence_is_dense_and_ordered(noisy, chunk):
    got = sequence.global_sequence(noisy, chunk_seconds=chunk).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, len(got) + 1))
    keys = [(r["ts"], r["event_id"]) for r in got]
    assert keys == sorted(keys)


def test_identity_matches_plain_window(noisy, spark):
    from clickbeam.operators.users import propagate_identity
    got = {r["event_id"]: r["resolved_user_id"] for r in propagate_identity(noisy).collect()}
    # Brute force over each visitor's ordered, de-duplicated events.
    seen, by_visitor = set(), {}
    for r in noisy.orderBy("ts", "event_id").collect():
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        by_visitor.setdefault(r["anon_id"], []).append(r)
    want = {}
    for events in by_visitor.values():
        current = None
        for r in events:
            if r["event_name"] in ("identify", "sign_up", "login") and r["user_id"]:
                current = r["user_id"]
                want[r["event_id"]] = current
            elif r["event_name"] == "logout":
                want[r["event_id"]] = current
                current = None
            else:
                want[r["event_id"]] = current
    assert got == want


def plain_level(events, steps, window):
    """The longest chain from any start, taking each next step as early as possible."""
    best = 0
    for first, start in enumerate(events):
        if start["event_name"] != steps[0]:
            continue
        level = 1
        for r in events[first + 1:]:
            if level < len(steps) and r["event_name"] == steps[level] and int(r["ts"].timestamp()) <= int(start["ts"].timestamp()) + window:
                level += 1
        best = max(best, level)
    return best


@pytest.mark.parametrize("chunk", [1, 60, 3600, 86400 * 30])
@pytest.mark.parametrize("steps", [["page_view", "identify", "click", "logout"], ["click", "click", "page_view", "click"], ["login"]])
def test_funnel_equals_plain_version(noisy, chunk, steps):
    from clickbeam.operators.funnel import funnel_levels
    visitors = {}
    for r in sorted({r["event_id"]: r for r in noisy.collect()}.values(), key=lambda r: (r["ts"], r["event_id"])):
        visitors.setdefault((r["project_id"], r["anon_id"]), []).append(r)
    want = {(*v, plain_level(events, steps, 3600)) for v, events in visitors.items()}
    got = {tuple(r) for r in funnel_levels(noisy, steps, 1, chunk_seconds=chunk).collect()}
    assert got == {w for w in want if w[2]} and got
