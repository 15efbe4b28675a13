"""How often reports read the events: each further scan costs as much as the report itself on large tables."""

import re

import pytest

from clickbeam.plans import behaviour, campaigns, explorer, insights, reports, rollups, users


def event_scans(df):
    """File scans of the event table in the initial plan; reused exchanges aren't scanned again."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"FileScan parquet [^\n]*web_events", plan))


@pytest.mark.parametrize("job,most", [
    (reports.project_overview, 1), (reports.summary_totals, 1), (reports.top_pages, 3), (rollups.daily_metrics, 1),
    (behaviour.funnel_levels, 1), (behaviour.funnel_report, 1), (behaviour.cohort_activity, 2),
    (explorer.recent_activity, 2), (insights.generate_insights, 3), (campaigns.match_banners, 2)])
def test_event_scans(spark, data_root, job, most):
    assert event_scans(job(spark, f"{data_root}/sf0.001")) <= most


def test_returns_are_read_only_as_far_as_they_count(spark, data_root):
    plan = behaviour.cohort_activity(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"event_month#\d+ <= ", plan)) == 2


def test_visitors_are_gathered_before_each_property_gets_a_row(spark, data_root):
    plan = users.conversion_drivers(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.rindex("Generate inline"):]
