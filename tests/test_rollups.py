"""Rollups: exact columns equal plain SQL, sketch estimates stay within 5%."""

import pytest

from clickbeam.plans import rollups
from tests.compare import duck, norm

DAILY_SQL = """
WITH e AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM web_events),
names AS (SELECT workspace_id, project_id, day, event_name, count(*) AS n FROM e GROUP BY ALL),
paths AS (SELECT workspace_id, project_id, day, path,
                 count(*) FILTER (WHERE event_name = 'page_view') AS n FROM e GROUP BY ALL)
SELECT d.workspace_id, d.project_id, d.{grain} AS {grain},
       count(DISTINCT anon_id) AS users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views, count(*) AS events,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       count(*) FILTER (WHERE event_name = 'purchase') AS transactions,
       (SELECT map_from_entries(list((event_name, n))) FROM (
          SELECT event_name, sum(n) AS n FROM names x WHERE x.workspace_id = d.workspace_id
            AND x.project_id = d.project_id AND {pick_x} = d.{grain} GROUP BY event_name)) AS event_counts,
       (SELECT map_from_entries(list((path, n))) FROM (
          SELECT path, sum(n) AS n FROM paths x WHERE x.workspace_id = d.workspace_id
            AND x.project_id = d.project_id AND {pick_x} = d.{grain} GROUP BY path)) AS page_counts
FROM (SELECT *, {pick_d} AS {grain} FROM e) d GROUP BY 1, 2, 3
"""

EXACT = ["page_views", "events", "total_revenue", "transactions", "event_counts", "page_counts"]


def check(result, expected, grain):
    got = {(r["workspace_id"], r["project_id"], norm(r[grain])): r for r in result.collect()}
    assert set(got) == {(w, p, norm(g)) for w, p, g, *_ in expected}
    for w, p, g, users, sessions_, *exact in expected:
        r = got[(w, p, norm(g))]
        assert tuple(norm(r[c]) for c in EXACT) == tuple(norm(v) for v in exact)
        assert abs(r["unique_users_est"] - users) <= max(1.0, 0.05 * users)
        assert abs(r["sessions_est"] - sessions_) <= max(1.0, 0.05 * sessions_)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_daily_metrics(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected = duck(folder).sql(DAILY_SQL.format(grain="day", pick_x="x.day", pick_d="day")).fetchall()
    check(rollups.daily_metrics(spark, folder), expected, "day")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merged_months_equal_one_pass(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected = duck(folder).sql(DAILY_SQL.format(
        grain="month", pick_x="CAST(date_trunc('month', x.day) AS DATE)",
        pick_d="CAST(date_trunc('month', day) AS DATE)")).fetchall()
    check(rollups.merge_daily_metrics(spark, folder), expected, "month")


def test_platform_usage(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    exact = con.sql("""
        SELECT count(*) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-31'),
               count(*) FILTER (WHERE ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00'
                                            AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
               count(DISTINCT anon_id) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-31'),
               count(DISTINCT anon_id) FILTER (WHERE ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00'
                                                          AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
               (SELECT count(*) FROM workspaces), (SELECT count(*) FROM accounts),
               (SELECT count(*) FROM projects)
        FROM web_events""").fetchall()[0]
    r = rollups.platform_usage(spark, folder).first()
    assert (r["events_today"], r["events_month"], r["workspaces"], r["accounts"], r["projects"]) == \
        (exact[0], exact[1], exact[4], exact[5], exact[6])
    assert abs(r["visitors_today_est"] - exact[2]) <= max(1.0, 0.05 * exact[2])
    assert abs(r["visitors_month_est"] - exact[3]) <= max(1.0, 0.05 * exact[3])


def test_platform_usage_exact_mode(spark, data_root):
    from clickbeam.operators.rollups import platform_usage
    from clickbeam.plans.common import AS_OF
    from clickbeam.sources.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.01")
    args = (t.events(), t.dim("workspaces"), t.dim("accounts"), t.dim("projects"), AS_OF)
    exact = platform_usage(*args, exact=True).first()
    approx = platform_usage(*args).first()
    assert exact["events_today"] == approx["events_today"]
    assert exact["events_month"] == approx["events_month"]
    assert abs(exact["visitors_month_est"] - approx["visitors_month_est"]) <= \
        max(1.0, 0.05 * exact["visitors_month_est"])


def test_web_vitals_percentiles_close_to_exact(spark, data_root):
    from clickbeam.plans import commerce
    folder = f"{data_root}/sf0.01"
    exact = {(r[0], r[1], r[2]): r[3:] for r in duck(folder).sql("""
        SELECT project_id, path, CASE WHEN ua_device_type = '' THEN 'unknown' ELSE ua_device_type END,
               count(*), quantile_disc(lcp, 0.5), quantile_disc(lcp, 0.75)
        FROM web_events WHERE event_name = 'web_vitals'
          AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
        GROUP BY 1, 2, 3""").fetchall()}
    got = {(r["project_id"], r["path"], r["device_type"]): r
           for r in commerce.web_vitals_summary(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (samples, p50, p75) in exact.items():
        r = got[key]
        assert r["samples"] == samples
        if p50 is not None:
            # Far fewer samples than the sketch accuracy: the estimate is a sample value
            # within one rank of the exact discrete quantile.
            assert r["lcp_p50"] <= r["lcp_p75"]
            values = sorted(v[0] for v in duck(folder).sql(
                f"SELECT lcp FROM web_events WHERE event_name = 'web_vitals' AND lcp IS NOT NULL "
                f"AND project_id = '{key[0]}' AND path = '{key[1].replace(chr(39), chr(39) * 2)}' "
                f"AND CASE WHEN ua_device_type = '' THEN 'unknown' ELSE ua_device_type END = '{key[2]}' "
                f"AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' "
                f"AND TIMESTAMPTZ '2026-03-31 23:59:59+00'").fetchall())
            for estimate, q in ((r["lcp_p50"], p50), (r["lcp_p75"], p75)):
                assert estimate in values
                assert abs(values.index(estimate) - values.index(q)) <= 1
