"""Pixel hits, event normalisation and admission checked against plain Python."""

import datetime as dt
import re
import urllib.parse

import duckdb
import pytest
from pyspark.sql import functions as F

from clickbeam.functions.urls import url_params
from clickbeam.plans import ingest
from tests.test_ingest import decode

EVENT_TYPES = {"page_view": "page", "click": "interaction", "form_submit": "interaction",
               "scroll_depth": "interaction", "add_to_cart": "ecommerce",
               "begin_checkout": "ecommerce", "purchase": "ecommerce", "sign_up": "auth",
               "login": "auth", "logout": "auth", "banner_impression": "banner",
               "banner_click": "banner", "banner_dismiss": "banner"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, table):
    rel = duckdb.sql(f"SELECT * FROM '{folder}/{table}.parquet'")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def decode_value(text):
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return text
    return urllib.parse.unquote_plus(text, errors="replace")


def pixel(query):
    fields = {}
    for part in (query or "").split("&"):
        name, _, value = part.partition("=")
        name, value = decode_value(name), decode_value(value)
        fields.setdefault(name, value)
    return fields


def test_pixel_hits(spark, folder):
    want = {}
    for r in rows(folder, "collect_requests"):
        if r["method"] != "GET":
            continue
        q = pixel(r["query"])
        if not q.get("k") or not q.get("e"):
            continue
        want[r["request_id"]] = (q["k"], q["e"], q.get("url", ""), q.get("path", ""),
                                 q.get("ref", ""), q.get("title", ""),
                                 q.get("aid") or "anon_*", q.get("sid") or "sess_*")
    got = {}
    for r in ingest.read_pixel_hits(spark, folder).collect():
        sent = want.get(r["request_id"], ())
        aid = "anon_*" if sent and sent[6] == "anon_*" and r["anon_id"].startswith("anon_") \
            else r["anon_id"]
        sid = "sess_*" if sent and sent[7] == "sess_*" and r["session_id"].startswith("sess_") \
            else r["session_id"]
        got[r["request_id"]] = (r["public_key"], r["event_name"], r["url"], r["path"],
                                r["referrer"], r["title"], aid, sid)
        assert r["event_type"] == "custom"
    assert got == want


def test_normalized_times_and_types(spark, folder):
    want = {}
    for r in rows(folder, "collect_requests"):
        if r["method"] != "POST":
            continue
        ok, _, events = decode(r["body"])
        for i, e in enumerate(events if ok else []):
            e = e or {}
            ts = e.get("ts")
            when = (dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc)
                    if ts is not None and ts > 0 else r["received_at"])
            sent = e.get("type")
            kind = sent if sent not in (None, "") else EVENT_TYPES.get(e.get("event") or "", "custom")
            want[(r["request_id"], i)] = (when.replace(tzinfo=None), str(kind))
    got = {}
    ids = set()
    for r in ingest.normalize_events(spark, folder).collect():
        got[(r["request_id"], r["position"])] = (r["ts"].replace(tzinfo=None), r["event_type"])
        ids.add(r["event_id"])
    assert got == want
    assert len(ids) == len(got)


def test_admission(spark, folder):
    projects = {p["public_key"]: p for p in rows(folder, "projects") if p["is_active"]}
    settings = {s["project_id"]: s for s in rows(folder, "project_settings")}
    want = {}
    for r in rows(folder, "collect_requests"):
        if r["method"] == "POST":
            ok, key, _ = decode(r["body"])
            if not ok:
                continue
        elif r["method"] == "GET":
            q = pixel(r["query"])
            if not q.get("k") or not q.get("e"):
                continue
            key = q["k"]
        else:
            continue
        project = projects.get(key)
        if project is None:
            continue
        origins = settings.get(project["project_id"], {}).get("allowed_origins", ["*"])
        header = r["origin"] if r["origin"] else r["referer"]
        h = (header or "").lower()
        allowed = (header in (None, "", "null") or len(origins) == 0
                   or any(a == "*" or a.lower() in h for a in origins)
                   or project["domain"].lower() in h)
        want[r["request_id"]] = (project["project_id"], allowed)
    got = {r["request_id"]: (r["project_id"], r["allowed"])
           for r in ingest.filter_origins(spark, folder).collect()}
    assert got == want
    attached = {r["request_id"] for r in ingest.attach_projects(spark, folder).collect()}
    assert attached == set(want)


def test_pixel_ids_are_stable(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = {tuple(r) for r in ingest.read_pixel_hits(spark, folder).collect()}
    again = {tuple(r) for r in ingest.read_pixel_hits(spark, folder).collect()}
    assert first == again


@pytest.mark.parametrize("url, wanted", [
    ("https://a.example/p#x?k=v", {}), ("https://a.example/p?a=1#x?k=v", {"a": "1"}), ("?a=1&a=&a=2?&b", {"a": "2?"}), ("https://a.example/p", {})])
def test_fragments_hold_no_parameters(spark, url, wanted):
    assert spark.createDataFrame([(url,)], "url string").select(url_params(F.col("url"))).first()[0] == wanted
