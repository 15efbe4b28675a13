"""Scoping: presets, inclusive bounds, workspace scope and property filters."""

import datetime as dt

import pytest

from clickbeam.functions.time import end_of_day, preset_range, utc
from clickbeam.operators.scope import filter_events, is_workspace_scope, scope
from tests.golden import events_frame

AS_OF = utc("2026-03-31 15:30:00")


def test_presets():
    assert preset_range("today", AS_OF) == (utc("2026-03-31 00:00:00"), AS_OF)
    assert preset_range("yesterday", AS_OF) == (utc("2026-03-30 00:00:00"), utc("2026-03-30 23:59:59"))
    assert preset_range("7d", AS_OF) == (AS_OF - dt.timedelta(days=7), AS_OF)
    assert preset_range("unknown", AS_OF) == (AS_OF - dt.timedelta(days=30), AS_OF)
    assert end_of_day("2026-03-31") == utc("2026-03-31 23:59:59")


def test_workspace_scope_words():
    assert all(is_workspace_scope(x) for x in ("", "all", "00000000-0000-0000-0000-000000000000", None))
    assert not is_workspace_scope("p1")


def test_bounds_are_inclusive(spark):
    ev = events_frame(spark)
    rows = scope(ev, "2024-01-01 10:00:00.900", "2024-01-02 09:00:00", project_id="p1").collect()
    assert sorted(r["event_id"] for r in rows) == ["e01", "e02", "e03", "e04", "e05", "e06", "e07"]
    assert scope(ev, None, None, project_id="other").count() == 0
    assert scope(ev, None, None, project_id="all", workspace_id="w1").count() == 12


def test_property_filters(spark):
    ev = events_frame(spark).selectExpr(
        "*", "map('button_id', concat('btn_', event_id)) AS props_string_new").drop("props_string") \
        .withColumnRenamed("props_string_new", "props_string")
    kept = filter_events(ev, "page_view", [("button_id", "contains", "btn_e0_"), ("text", "neq", "x")])
    assert sorted(r["event_id"] for r in kept.collect()) == ["e01", "e02", "e05", "e07", "e08", "e09"]
    with pytest.raises(ValueError):
        filter_events(ev, None, [("button_id", "gt", "1")])
