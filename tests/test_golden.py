"""Hand-worked answers on the golden event set, plus boundary cases."""

import datetime as dt
from decimal import Decimal

import pytest

from clickbeam.operators import funnel, paths, reports, retention, sessions
from clickbeam.operators import insights
from tests.golden import GOLDEN, events_frame, t


@pytest.fixture(scope="module")
def ev(spark):
    return events_frame(spark).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_timeseries(ev):
    out = reports.event_timeseries(ev, "day")
    got = [(r["bucket"].date().isoformat(), r["events"], r["unique_users"])
           for r in out.orderBy("bucket").collect()]
    assert got == [("2024-01-01", 6, 2), ("2024-01-02", 3, 2), ("2024-01-03", 1, 1),
                   ("2024-01-07", 2, 1)]


def test_totals(ev):
    r = reports.event_totals(ev, "day").first()
    assert (r["total_events"], r["total_users"], r["sum_bucket_users"]) == (12, 4, 6)


@pytest.mark.parametrize("hours,expected", [(168, [3, 2, 2]), (24, [3, 2, 1])])
def test_funnel(ev, hours, expected):
    steps = ["page_view", "add_to_cart", "purchase"]
    levels = funnel.funnel_levels(ev, steps, hours)
    report = funnel.funnel_report(levels, steps)
    assert [r["visitors"] for r in report.orderBy("step").collect()] == expected


def test_funnel_second_start_completes(spark):
    # Only the later page view starts a chain that fits in one hour.
    rows_ = [("x1", "v", "s", "2024-01-01 00:00:00", "page_view", "/", None, True),
             ("x2", "v", "s", "2024-01-01 05:00:00", "page_view", "/", None, False),
             ("x3", "v", "s", "2024-01-01 05:30:00", "purchase", "/", "1", False)]
    levels = funnel.funnel_levels(events_frame(spark, rows_), ["page_view", "purchase"], 1)
    assert rows(levels, "anon_id", "level") == [("v", 2)]


def test_funnel_step_at_window_end_counts(spark):
    rows_ = [("x1", "v", "s", "2024-01-01 00:00:00.700", "page_view", "/", None, True),
             ("x2", "v", "s", "2024-01-01 01:00:00.100", "purchase", "/", "1", False)]
    levels = funnel.funnel_levels(events_frame(spark, rows_), ["page_view", "purchase"], 1)
    assert rows(levels, "anon_id", "level") == [("v", 2)]


def test_funnel_never_rises(spark, data_root):
    from clickbeam.plans import behaviour
    report = behaviour.funnel_report(spark, f"{data_root}/sf0.01")
    by_project = {}
    for r in report.collect():
        by_project.setdefault(r["project_id"], {})[r["step"]] = r["visitors"]
    for steps in by_project.values():
        counts = [steps[k] for k in sorted(steps)]
        assert counts == sorted(counts, reverse=True)


def test_retention(ev):
    activity = retention.cohort_activity(ev, t("2024-01-01 00:00:00"), t("2024-01-31 23:59:59"),
                                         "page_view", "page_view", "day", 8)
    matrix = retention.retention_matrix(activity, 8)
    got = {r["cohort_date"].isoformat(): (r["cohort_size"], list(r["rates"])) for r in matrix.collect()}
    assert got == {"2024-01-01": (2, [100.0, 50.0, 0, 0, 0, 0, 50.0, 0]),
                   "2024-01-02": (1, [100.0, 0, 0, 0, 0, 0, 0, 0])}
    summary = retention.retention_summary(matrix, 8).first()
    assert list(summary["curve"]) == [100.0, 50.0, 0, 0, 0, 0, 50.0, 0]


def test_summary_and_new_users(ev):
    s = reports.summary_totals(ev).first()
    assert (s["page_views"], s["sessions"], s["total_revenue"], s["purchase_revenue"]) == \
        (7, 6, Decimal("50.0000"), Decimal("25.0000"))
    assert reports.new_user_share(ev).first()["new_user_share"] == 125.0


def test_session_durations_and_bounces(ev):
    details = sessions.session_details(ev)
    assert rows(details, "session_id", "duration_seconds") == [
        ("a1", 120), ("a2", 0), ("b1", 15), ("b2", 9), ("c1", 5), ("d1", 0)]
    assert sum(r["is_bounce"] for r in details.collect()) == 4
    table = sessions.sessions_table(ev)
    assert sum(r["is_bounce"] for r in table.collect()) == 3
    as_of = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    b = insights.bounce_rate(ev, as_of, 30).first()
    assert (b["bounced"], b["sessions"]) == (3, 5)


def test_path_edges(ev):
    edges = paths.path_edges(ev, min_count=2, limit=50)
    assert rows(edges, "source", "target", "count") == [("/", "/products", 3), ("/products", "/", 1)]


def test_sessions_split_at_exact_timeout(spark):
    rows_ = [("y1", "v", "", "2024-01-01 00:00:00", "page_view", "/", None, True),
             ("y2", "v", "", "2024-01-01 00:30:00", "page_view", "/", None, False),
             ("y3", "v", "", "2024-01-01 00:59:59.999", "page_view", "/", None, False)]
    out = sessions.sessionize(events_frame(spark, rows_), timeout_minutes=30)
    assert rows(out, "event_id", "session_number", "is_session_start") == [
        ("y1", 1, True), ("y2", 2, True), ("y3", 2, False)]


def test_golden_rows_are_twelve():
    assert len(GOLDEN) == 12


def test_retention_with_starter_sizes(spark):
    # b starts on Jan 1 with a page view but returns only through add_to_cart on Jan 7.
    rows_ = [("s1", "a", "a", "2024-01-01 10:00:00", "page_view", "/", None, True),
             ("s2", "b", "b", "2024-01-01 11:00:00", "page_view", "/", None, True),
             ("s3", "a", "a", "2024-01-02 10:00:00", "add_to_cart", "/", None, False)]
    ev = events_frame(spark, rows_)
    start, end = t("2024-01-01 00:00:00"), t("2024-01-31 23:59:59")
    activity = retention.cohort_activity(ev, start, end, "page_view", "add_to_cart", "day", 8)
    default = retention.retention_matrix(activity, 8).collect()
    assert [(r["cohort_size"], list(r["rates"])[:2]) for r in default] == [(0, [0.0, 0.0])]
    starters = retention.cohort_starters(ev, start, end, "page_view", "day")
    by_starters = retention.retention_matrix(activity, 8, starters=starters).collect()
    assert [(r["cohort_size"], list(r["rates"])[:2]) for r in by_starters] == [(2, [0.0, 50.0])]
