"""People behind browsers, exports, forecasts and churn, each against a plain version or a promise it must keep."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from clickbeam.functions.time import utc
from clickbeam.operators.identities import stitch_identities
from clickbeam.operators.predictions import forecast_revenue, predict_churn
from clickbeam.plans import users
from clickbeam.schema import STORED_EVENT_SCHEMA
from clickbeam.sources.export import export_events, read_export
from clickbeam.sources.tables import Tables

SEEN = "project_id string, anon_id string, user_id string, user_props map<string,string>"


def people(rows):
    """Union-find over all rows."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for project, browser, user, props in rows:
        mine = root((project, "browser", browser))
        for kind, mark in (("user", user), ("email", props.get("email"))):
            if mark:
                parent[root((project, kind, mark))] = mine
                mine = root(mine)
    members = defaultdict(lambda: (set(), set()))
    for project, kind, name in parent:
        if kind != "email":
            members[root((project, kind, name))][kind == "user"].add(name)
    return {(project, name, min(members[root((project, kind, name))][0]), *map(len, members[root((project, kind, name))]))
            for project, kind, name in parent if kind == "browser"}


def test_browsers_are_joined_through_chains(spark):
    # A chain of 40 browsers in mixed order, a user id that looks like an email, and marks that link nothing.
    chain = [("p", f"b{i * 7 % 40:02}", f"u{i + side}", {}) for i in range(40) for side in (0, 1)]
    rows = chain + [("p", "x", "a@b.example", {}), ("p", "y", None, {"email": "a@b.example"}), ("p", "z", "", {"email": ""}), ("p", "w", "", {"email": None}),
                    ("q", "b01", "u1", {}), ("q", "y", None, {"email": "a@b.example"}), ("q", "c", None, {"email": "a@b.example"}), ("q", "c", "u1", {})]
    got = stitch_identities(spark.createDataFrame(rows + rows[:9], SEEN)).collect()
    assert len(got) == len({r[:2] for r in rows})
    assert {tuple(r) for r in got} == people(rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_people_equal_a_plain_version(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = [(r.project_id, r.anon_id, r.user_id, r.user_props) for r in Tables(spark, folder).events().select("project_id", "anon_id", "user_id", "user_props").collect()]
    assert {tuple(r) for r in users.stitch_identities(spark, folder).collect()} == people(rows)


def _event(**values):
    """A stored event with the given values and else the table's defaults."""
    default = {"string": "", "int": 0, "bigint": 0, "boolean": False, "timestamp": dt.datetime(2026, 1, 5, 10)}
    return tuple(values.get(f.name, {} if f.dataType.typeName() == "map" else default.get(f.dataType.simpleString())) for f in STORED_EVENT_SCHEMA.fields)


def test_exported_text_survives(spark, tmp_path):
    # Texts made up to break CSV files.
    texts = ['say "hi"', "a,b", "back\\slash\\", "two\nlines", "cr\r\nlf\r", "  outer  ", "Grüße 東京 🎈", '"', '\\"', "", "#x", "\t", "null", '""', "'", "\n"]
    rows = [_event(event_id=str(i), project_id=f"p/{i % 3}", title=t, url=t, referrer=t, event_name=t, user_id=None if i % 2 else "", revenue=Decimal("-1.2345") if i % 2 else None,
                   utm={"source": "", "utm_source": t}, props_string={"t": t, "k": "text"}, props_number={"k": 1.0, "n": 2.5, "bad": math.nan, "far": math.inf, "none": None},
                   props_bool={"k": True, "n": False, "b": True}) for i, t in enumerate(texts)]
    export_events(spark.createDataFrame([*rows, *rows[:3], _event(event_id="bare", project_id="")], STORED_EVENT_SCHEMA), str(tmp_path / "out"))
    got = {r.event_id: r for r in read_export(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(texts) + 1 and read_export(spark, str(tmp_path / "out")).count() == len(got)
    for i, t in enumerate(texts):
        row = got[str(i)]
        assert (row.project_id, row.page_url, row.referrer, row.event_name, row.utm_source) == (f"p/{i % 3}", t, t, t, t)
        assert (row.user_id, row.revenue, row.timestamp) == ((None, Decimal("-1.2345")) if i % 2 else ("", None)) + (dt.datetime(2026, 1, 5, 10),)
        assert json.loads(row.properties) == {"t": t, "k": "text", "n": 2.5, "bad": None, "far": None, "none": None, "b": True}
    assert (got["bare"].project_id, got["bare"].properties) == ("", "{}")
    heads = [next(f.open()) for f in (tmp_path / "out").glob("project=*/*.csv")]
    assert len(heads) >= 4 and all(h.startswith("event_id,project_id,") for h in heads)


SOLD = "project_id string, ts timestamp, event_name string, revenue decimal(18,4)"


def test_forecast_continues_a_weekly_pattern(spark):
    start, as_of = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1)
    week = [0, 3, 1, 0, 7, 2, 20]
    rows = [("p", start + dt.timedelta(days=d, minutes=i), "purchase", Decimal(10)) for d in range(120) for i in range(week[(start + dt.timedelta(days=d)).weekday()])]
    rows += [("idle", start, "page_view", None), ("later", as_of, "purchase", Decimal(5))]
    got = forecast_revenue(spark.createDataFrame(rows, SOLD), start, as_of).collect()
    assert len(got) == 60 and {r.project_id for r in got} == {"p", "idle"}
    for r in got:
        expected = week[r.day.weekday()] if r.project_id == "p" else 0
        assert r.purchases == pytest.approx(expected) and r.revenue == r.revenue_low == r.revenue_high == pytest.approx(10 * expected)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_encloses_what_followed(spark, data_root, tables):
    events, as_of = Tables(spark, f"{data_root}/{tables}").events(), utc("2026-03-01")
    sold = events.where("event_name = 'purchase'").selectExpr("project_id", "cast(ts as date) day", "cast(coalesce(revenue, 0) as double) r").groupBy("project_id", "day").sum("r").collect()
    true = {(r.project_id, r.day): r[2] for r in sold}
    got = forecast_revenue(events, utc("2026-01-01"), as_of).collect()
    inside = [r.revenue_low <= true.get((r.project_id, r.day), 0) <= r.revenue_high for r in got]
    ours, plain = 0, 0
    for project in {r.project_id for r in got}:
        total = sum(true.get((project, r.day), 0) for r in got if r.project_id == project)
        recent = sum(v for (p, day), v in true.items() if p == project and dt.date(2026, 2, 1) <= day < dt.date(2026, 3, 1))
        ours += abs(total - sum(r.revenue for r in got if r.project_id == project))
        plain += abs(total - recent / 28 * 30)
    print("inside", sum(inside) / len(inside), "error", ours, "against", plain)
    assert sum(inside) >= 0.7 * len(inside) and ours <= 1.2 * plain


def better_pairs(rows, score):
    """Share of pairs of a churned and a returning visitor in which the churned one scores higher; ties count half."""
    ranks, ordered = 0.0, defaultdict(lambda: [0, 0])
    for r in rows:
        ordered[score(r)][r.churned] += 1
    below = 0
    for key in sorted(ordered):
        stayed, left = ordered[key]
        ranks, below = ranks + left * (below + stayed / 2), below + stayed
    churned = sum(r.churned for r in rows)
    return ranks / (churned * (len(rows) - churned))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_churn_is_ranked_and_scaled_well(spark, data_root, tables):
    events, as_of = Tables(spark, f"{data_root}/{tables}").events(), utc("2026-03-01")
    rows = predict_churn(events, as_of).collect()
    share = sum(r.churned for r in rows) / len(rows)
    mean = sum(r.churn_probability for r in rows) / len(rows)
    ours, plain = better_pairs(rows, lambda r: r.churn_probability), better_pairs(rows, lambda r: -r.last_seen.timestamp())
    print("pairs", ours, "against", plain, "mean", mean, "share", share)
    assert ours >= plain - 0.02 and abs(mean - share) <= 0.1
    # What follows decides who churned, but no chance; repeated rows change nothing.
    cut = events.where("ts < '2026-03-01'")
    again = {(r.project_id, r.anon_id): r for r in predict_churn(cut.unionByName(cut.where("event_name = 'page_view'")), as_of).collect()}
    assert len(again) == len(rows) and all(r.churned for r in again.values())
    assert all(again[r.project_id, r.anon_id].churn_probability == r.churn_probability for r in rows)


def test_churn_of_few_visitors(spark):
    schema = "project_id string, anon_id string, ts timestamp"
    assert predict_churn(spark.createDataFrame([], schema), utc("2026-03-01")).count() == 0
    one = predict_churn(spark.createDataFrame([("p", "a", dt.datetime(2026, 2, 27))], schema), utc("2026-03-01")).first()
    assert one.churned and 0 < one.churn_probability < 1
