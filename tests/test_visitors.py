"""Visitor state and carried traits against plain versions, event by event."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clickbeam.operators import visitors
from clickbeam.plans import users
from clickbeam.sources.sinks import canonical_columns
from clickbeam.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def order(e):
    return e.ts, e.event_id


def plain_state(events):
    rows, own = [], defaultdict(list)
    for e in events:
        own[e.workspace_id, e.project_id, e.anon_id].append(e)
    for key, mine in own.items():
        mine.sort(key=order)
        latest = lambda c: next((e[c] for e in reversed(mine) if e[c]), None)
        props = {k: v for e in mine for k, v in e.user_props.items()}
        rows.append((*key, latest("user_id"), mine[0].ts, mine[-1].ts, len({e.session_id for e in mine}), len(mine), sum(e.event_name == "page_view" for e in mine),
                     sum((e.revenue or Decimal(0) for e in mine), Decimal(0)), mine[0].referrer, mine[0].utm,
                     *(latest(c) or "" for c in ("country", "city", "ua_browser", "ua_os", "ua_device")), props))
    return sorted(rows, key=lambda r: r[:3])


def test_state_is_the_same_in_one_build_and_in_batches(spark, folder, tmp_path):
    ev = Tables(spark, folder).events()
    wanted = plain_state(ev.collect())
    by_key = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[:3])
    assert by_key(users.build_visitor_state(spark, folder)) == wanted
    root = str(tmp_path / "state")
    for part in ev.randomSplit([1.0, 1.0], seed=4):
        state = visitors.update_visitor_state(spark, root, part)
    assert by_key(state) == wanted == by_key(visitors.Store(spark, root).read("visitor_state").drop("shard"))


def plain_traits(events):
    found, own = {}, defaultdict(dict)
    for e in sorted({e.event_id: e for e in events}.values(), key=order):
        own[e.project_id, e.anon_id].update(e.user_props)
        found[e.event_id] = dict(own[e.project_id, e.anon_id])
    return found


def traits_of(df):
    rows = df.collect()
    assert max(Counter(r.event_id for r in rows).values()) == 1
    return {r.event_id: r.traits for r in rows}


def test_traits_of_stored_events(spark, folder):
    wanted = plain_traits(Tables(spark, folder).events().collect())
    assert any(wanted.values())
    assert traits_of(users.carry_traits(spark, folder)) == wanted


def test_traits_across_hours_days_and_months(spark):
    """Made-up traits that change, turn blank or null, and repeat, over more than a year."""
    rng, at, rows = random.Random(1), dt.datetime(2024, 12, 1), []
    for i in range(400):
        at += rng.choice([dt.timedelta(0), dt.timedelta(seconds=9), dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(days=9)])
        props = {k: rng.choice(["1", "2", "", None]) for k in rng.sample("abcAB", rng.choice([0, 0, 1, 2]))}
        rows.append((f"e{rng.random()}", "p", rng.choice("vvvw"), at, at, props))
    ev = canonical_columns(spark.createDataFrame([*rows, *rows[:50]], "event_id string, project_id string, anon_id string, ts timestamp, received_at timestamp, user_props map<string,string>"))
    assert traits_of(visitors.carry_traits(ev)) == plain_traits(ev.collect())
