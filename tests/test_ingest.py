"""Ingestion checked against plain-Python decoding of the same request log."""

import ipaddress
import json
import re
import urllib.parse

import duckdb
import pytest
from pyspark.sql import functions as F
from clickbeam.plans import ingest

INT_FIELDS = {"ts", "screen_width", "screen_height", "quantity", "scroll_depth"}
FLOAT_FIELDS = {"revenue", "lcp", "fid", "cls", "ttfb", "fcp"}
MAP_FIELDS = {"utm", "user_props"}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def requests(folder):
    rel = duckdb.sql(f"SELECT * FROM '{folder}/collect_requests.parquet'")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def fits(event):
    if event is None:
        return True
    if not isinstance(event, dict):
        return False
    for key, value in event.items():
        if value is None:
            continue
        if key in INT_FIELDS and (isinstance(value, bool) or not isinstance(value, int)):
            return False
        if key in FLOAT_FIELDS and (isinstance(value, bool) or not isinstance(value, (int, float))):
            return False
        if key == "is_new_session" and not isinstance(value, bool):
            return False
        if key in MAP_FIELDS and not isinstance(value, dict):
            return False
        if key == "props" and not isinstance(value, dict):
            return False
    return True


def decode(body):
    """(ok, key, events) the way the collector reads a POST body."""
    if body is None or len(body.encode()) > 262_144:
        return False, None, []
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None, []
    if not isinstance(doc, dict):
        return False, None, []
    events = doc.get("events")
    if events is not None and (not isinstance(events, list) or not all(fits(e) for e in events)):
        return False, None, []
    key = doc.get("k")
    return True, None if key is None else str(key), (events or [])[:100]


def test_batches_match_python(spark, folder, requests):
    want = set()
    for r in requests:
        if r["method"] != "POST":
            continue
        ok, key, events = decode(r["body"])
        for i, e in enumerate(events if ok else []):
            e = e or {}
            want.add((r["request_id"], i, e.get("event") if e.get("event") is not None else "",
                      e.get("ts")))
    got = {(r["request_id"], r["position"], r["event_name"], r["client_ts"])
           for r in ingest.read_collect_batches(spark, folder).collect()}
    assert got == want


def test_dead_letters_and_admitted_cover_every_request(spark, folder, requests):
    dead = {r["id"]: r["error"] for r in ingest.split_dead_letters(spark, folder).collect()}
    admitted = {r["request_id"] for r in ingest.filter_origins(spark, folder).collect()
                if r["allowed"]}
    all_ids = {r["request_id"] for r in requests if r["method"] in ("POST", "GET")}
    assert not (set(dead) & admitted)
    assert set(dead) | admitted == all_ids
    for r in requests:
        if r["method"] == "POST" and r["body"] is not None and len(r["body"].encode()) > 262_144:
            assert dead[r["request_id"]] == "too_large"


def python_ip(r):
    def valid(s):
        try:
            ipaddress.ip_address(s)
            return "%" not in s
        except ValueError:
            return False

    first = (r["x_forwarded_for"] or "").split(",")[0].strip() if r["x_forwarded_for"] is not None else None
    real = r["x_real_ip"].strip() if r["x_real_ip"] is not None else None
    remote = r["remote_addr"]
    host = remote.rsplit(":", 1)[0] if remote is not None and ":" in remote else remote
    if host is not None and host.startswith("[") and host.endswith("]"):
        host = host[1:-1]
    for candidate in (first, real, host):
        if candidate is not None and valid(candidate):
            return candidate
    return "0.0.0.0"


def test_client_ip_matches_python(spark, folder, requests):
    got = {r["request_id"]: r["ip"] for r in ingest.resolve_client_ip(spark, folder).collect()}
    assert got == {r["request_id"]: python_ip(r) for r in requests}


def python_decode(text):
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return text
    return urllib.parse.unquote_plus(text, errors="replace")


def python_params(url):
    if "?" not in url:
        return {}
    query = url.split("?", 1)[1].split("#", 1)[0]
    out = {}
    for part in query.split("&"):
        if "=" not in part:
            continue
        name, value = part.split("=", 1)
        name, value = python_decode(name), python_decode(value)
        if name and value:
            out.pop(name, None)
            out[name] = value
    return out


def test_url_params_match_python(spark, folder):
    urls = {r[0]: r[1] for r in duckdb.sql(
        f"SELECT event_id, any_value(url) FROM '{folder}/web_events.parquet' GROUP BY 1").fetchall()}
    got = {r["event_id"]: dict(r["params"]) for r in ingest.extract_url_params(spark, folder).collect()}
    assert got == {e: python_params(u) for e, u in urls.items()}


def test_props_split_by_json_type(spark):
    # Made-up collect request for the test.
    body = json.dumps({"k": "key", "events": [{"event": "x", "props": {
        "a": "1", "b": 2, "c": True, "d": None, "e": {"z": 1, "a": [1, 2.5]}, "f": 1.5}}]})
    from clickbeam.operators.ingest import split_props
    from clickbeam.sources.collect import decode_posts, explode_events
    df = spark.createDataFrame([("r1", "POST", body)], "request_id string, method string, body string")
    out = explode_events(decode_posts(df)).select(split_props(F.col("event.props")).alias("p")).first()["p"]
    assert dict(out["props_string"]) == {"a": "1", "d": "", "e": '{"a":[1,2.5],"z":1}'}
    assert dict(out["props_number"]) == {"b": 2.0, "f": 1.5}
    assert dict(out["props_bool"]) == {"c": True}


ATTRIBUTION_CASES = [
    ("", {}, ("Direct", "direct", "none")),
    ("google.com", {}, ("Direct", "direct", "none")),
    ("https://www.google.com/search", {}, ("Google", "search", "organic")),
    ("https://google.co.uk/", {}, ("Google", "search", "organic")),
    ("https://mail.google.com/", {}, ("Gmail", "email", "email")),
    ("https://old.reddit.com/r/x", {}, ("Reddit", "social", "social")),
    ("https://www.bing.com/chat", {}, ("Bing", "search", "organic")),
    ("https://cn.bing.com/chat", {}, ("Bing", "search", "organic")),
    ("https://netflix.com/", {}, ("Netflix", "referral", "referral")),
    ("https://bbc.co.uk/", {}, ("Co", "referral", "referral")),
    ("https://amazon.de/", {}, ("Amazon", "shopping", "referral")),
    ("", {"source": "google", "medium": "cpc"}, ("Google", "advertising", "paid")),
    ("", {"utm_source": "fb"}, ("Facebook", "social", "none")),
    ("", {"source": "yandex"}, ("Yandex", "search", "none")),
    ("https://t.co/a", {"campaign": "May_Newsletter"}, ("X", "email", "email")),
    ("https://Example.com:8443/x", {}, ("Example", "referral", "referral")),
]


def test_ingest_matches_dead_letters_and_batches(spark, folder):
    rows = ingest.ingest_collect_log(spark, folder)
    assert rows.count() == rows.select("request_id", "position").distinct().count()
    admitted = {r["request_id"] for r in ingest.filter_origins(spark, folder).collect() if r["allowed"]}
    assert {r["request_id"] for r in rows.select("request_id").distinct().collect()} <= admitted
