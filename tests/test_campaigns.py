"""Campaign targeting checked against a plain-Python version over the same tables."""

import datetime as dt
import hashlib
import json
import re

import duckdb
import pytest

from clickbeam.plans import campaigns

AS_OF = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def draw(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 4294967296


def table(folder, name):
    rel = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def python_audience(folder):
    banners, variants = table(folder, "banners"), table(folder, "banner_variants")
    events = table(folder, "web_events")
    by_banner = {}
    for v in variants:
        by_banner.setdefault(v["banner_id"], []).append(v)
    live = [b for b in banners if b["status"] == "active"
            and (b["start_at"] is None or b["start_at"] <= AS_OF)
            and (b["end_at"] is None or b["end_at"] >= AS_OF) and b["banner_id"] in by_banner]
    views = {}
    for e in events:
        if e["event_name"] == "page_view" and START <= e["ts"] <= AS_OF:
            views.setdefault((e["project_id"], e["anon_id"]), set()).add(e["url"])
    impressions = {}
    for e in events:
        if e["event_name"] == "banner_impression":
            banner = e["banner_id"] or (e["props_string"] or {}).get("banner_id")
            impressions.setdefault((banner, e["anon_id"]), []).append(e["ts"])
    matched, variant_of, kept = set(), {}, set()
    for b in live:
        try:
            t = json.loads(b["targeting"]) if b["targeting"] else {}
        except ValueError:
            t = {}
        t = t if isinstance(t, dict) else {}
        patterns = [p for p in (t.get("url_patterns") or []) if p is not None]
        pct = float(t.get("percentage") or 0)

        def hit(url, p):
            try:
                return re.search(p, url) is not None
            except re.error:
                return p in url

        for (project, anon), urls in views.items():
            if project != b["project_id"]:
                continue
            if patterns and not any(hit(u, p) for u in urls for p in patterns):
                continue
            if pct != 0 and draw(f"42:rollout:{anon}:{b['banner_id']}") * 100 > pct:
                continue
            matched.add((b["banner_id"], anon))
            vs = sorted(by_banner[b["banner_id"]], key=lambda v: v["variant_id"])
            total, running = sum(v["weight"] for v in vs), 0
            u = draw(f"42:variant:{anon}:{b['banner_id']}")
            for v in vs:
                running += v["weight"]
                if running >= u * total:
                    variant_of[(b["banner_id"], anon)] = v["variant_id"]
                    break
            cap = b["frequency_cap_per_user"] or 1
            days = b["frequency_cap_days"] if b["frequency_cap_days"] is not None else 7
            seen = sum(1 for ts in impressions.get((b["banner_id"], anon), [])
                       if AS_OF - dt.timedelta(days=days) < ts <= AS_OF)
            if seen < cap:
                kept.add((b["banner_id"], anon, seen))
    return matched, variant_of, kept


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, python_audience(folder)


def test_match_banners(spark, case):
    folder, (matched, _, _) = case
    got = {(r["banner_id"], r["anon_id"]) for r in campaigns.match_banners(spark, folder).collect()}
    assert got == matched


def test_assign_variants(spark, case):
    folder, (_, variant_of, _) = case
    got = {(r["banner_id"], r["anon_id"]): r["variant_id"]
           for r in campaigns.assign_variants(spark, folder).collect()}
    assert got == variant_of


def test_frequency_cap(spark, case):
    folder, (_, _, kept) = case
    got = {(r["banner_id"], r["anon_id"], r["impressions"])
           for r in campaigns.apply_frequency_cap(spark, folder).collect()}
    assert got == kept


def test_audience_is_stable_subset(spark, case):
    folder, (matched, variant_of, kept) = case
    first = {tuple(r) for r in campaigns.campaign_audience(spark, folder).collect()}
    again = {tuple(r) for r in campaigns.campaign_audience(spark, folder).collect()}
    assert first == again
    assert {(b, a) for b, a, _, _ in first} == {(b, a) for b, a, _ in kept}
    assert all(variant_of[(b, a)] == v for b, a, _, v in first)
