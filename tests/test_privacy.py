"""Privacy requests and settings against plain versions, and runs that stop half-way."""

import datetime as dt
import hashlib
import ipaddress
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickbeam.functions.masking import mask_text
from clickbeam.functions.network import anonymous_ip
from clickbeam.operators import privacy
from clickbeam.plans import privacy as jobs
from clickbeam.plans.common import AS_OF
from clickbeam.sources import maintenance
from clickbeam.sources.files import Files
from clickbeam.sources.sinks import add_rows, read_stored_events, write_events
from clickbeam.sources.store import Store
from clickbeam.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def plain_report(events, requests):
    """Each request against each event, one at a time."""
    browsers, found = defaultdict(dict), {}
    for e in events:
        browsers[e.workspace_id, e.project_id, e.anon_id][e.event_id] = e
    for r in requests:
        if r.status == "pending":
            carries = {"anon_id": lambda e: e.anon_id, "user_id": lambda e: e.user_id, "email": lambda e: e.user_props.get("email")}.get(r.identifier_type, lambda e: None)
            found[r.request_id] = r, {b for b, own in browsers.items() if b[0] == r.workspace_id and r.identifier_value and any(carries(e) == r.identifier_value for e in own.values())}
    erased = {b for r, own in found.values() if r.request_type == "deletion" for b in own}
    rows = []
    for r, own in found.values():
        times = [e.ts for b in own for e in browsers[b].values()]
        rows.append((r.request_id, r.request_type, len(own), len(times), min(times, default=None), max(times, default=None), sum(len(browsers[b]) for b in own - erased)))
    return sorted(rows), erased, found


def test_requests_are_worked_off_in_one_step(spark, folder, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    jobs.fill_store(spark, folder, root)
    store = Store(spark, root)
    events = store.read("events").select(*privacy.BROWSER, "event_id", "user_id", "user_props", "ts").collect()
    requests, sessions = store.read("privacy_requests").collect(), store.read("sessions").count()
    wanted, erased, found = plain_report(events, requests)
    assert erased and any(r[3] for r in wanted if r[1] != "deletion")

    commit = Store.commit
    monkeypatch.setattr(Store, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        privacy.process_requests(spark, root, AS_OF)
    monkeypatch.setattr(Store, "commit", commit)
    assert store.read("events").count() == len(events) and store.read("privacy_requests").where("status = 'pending'").count() == len(wanted)

    assert sorted(map(tuple, privacy.process_requests(spark, root, AS_OF).collect())) == wanted
    browser = lambda r: (r.workspace_id, r.project_id, r.anon_id)
    left = [r.event_id for r in store.read("events").collect()]
    assert sorted(left) == sorted(e.event_id for e in events if browser(e) not in erased)
    remaining = store.read("sessions").collect()
    assert not {browser(r) for r in remaining} & erased and 0 < len(remaining) < sessions
    exported = defaultdict(set)
    for r in store.read("exports").collect():
        exported[r.request_id].add(r.event_id)
    for name, (request, own) in found.items():
        assert exported[name] == ({e.event_id for e in events if browser(e) in own} if request.request_type != "deletion" else set())
    assert {r.request_id: r.status for r in store.read("privacy_requests").collect()} == {r.request_id: "completed" if r.status == "pending" else r.status for r in requests}
    assert privacy.process_requests(spark, root, AS_OF).count() == 0
    assert sorted(r.event_id for r in store.read("events").collect()) == sorted(left)


def plain_mask(text, emails, cards, phones):
    if emails:
        text = re.sub(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", lambda m: hashlib.sha256(m[0].encode()).hexdigest(), text)
    if cards:
        text = re.sub(r"(?<![A-Za-z0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![A-Za-z0-9])", "[card]", text)
    return re.sub(r"\+[0-9]{8,15}(?![0-9])", "[phone]", text) if phones else text


def plain_ip(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return ""
    if address.version == 4 or re.match("(?i)::ffff:[^:]*$", text) and "." in text:
        return re.sub("[0-9]+$", "0", text)
    return ":".join(f"{int(x, 16):x}" for x in address.exploded.split(":")[:3]) + "::"


def test_masks(spark):
    """Made-up contact details among text that only looks like them."""
    texts = ["a@b.example, c.d+e@f-g.example!", "a@b", "@@x@y.zz@", "4111 1111-11111111.", "x4111111111111111", "4111  1111 1111 1111", "41111111111111112", "+4912345678 +1234567 +1234567890123456",
             "a@b.co 4111111111111111 +123456789", "", "élan@ünï.example", "plain"]
    flags = [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]
    rows = spark.createDataFrame([(t, *f) for t in texts for f in flags], "t string, a boolean, b boolean, c boolean")
    for r in rows.withColumn("m", mask_text(F.col("t"), F.col("a"), F.col("b"), F.col("c"))).collect():
        assert r.m == plain_mask(r.t, r.a, r.b, r.c), r
    ips = ["1.2.3.4", "::ffff:10.20.30.40", "2001:0DB8::1", "::1", "1:2:3:4:5:6:7:8", "::1.2.3.4", "fe80::", "x", "", "1.2.3"]
    for r in spark.createDataFrame([(x,) for x in ips], "ip string").withColumn("m", anonymous_ip(F.col("ip"))).collect():
        assert r.m == plain_ip(r.ip), r


def test_settings_are_applied_per_tenant(spark, folder):
    t = Tables(spark, folder)
    settings = {r.workspace_id: r for r in t.dim("workspace_settings").collect()}
    anonymous = {r.project_id for r in t.dim("project_privacy").collect() if r.anonymize_ip}
    wanted = {}
    for e in t.events().select("event_id", "workspace_id", "project_id", "ts", "ip", "props_string", "user_props").collect():
        own = settings.get(e.workspace_id)
        days = own.data_retention_days if own and own.data_retention_days and own.data_retention_days > 0 else 365
        if e.ts.replace(tzinfo=dt.timezone.utc) >= AS_OF - dt.timedelta(days=days):
            on = lambda name: own is None or getattr(own, name) is not False
            flags = [on("pii_masking_enabled") and on(x) for x in ("pii_mask_emails", "pii_mask_credit_cards", "pii_mask_phones")]
            mask = lambda props: {k: v if v is None else plain_mask(v, *flags) for k, v in props.items()}
            wanted[e.event_id] = (plain_ip(e.ip) if e.project_id in anonymous else e.ip, mask(e.props_string), mask(e.user_props))
    got = jobs.apply_privacy_settings(spark, folder).collect()
    assert len(got) == len(wanted)
    assert {r.event_id: tuple(r)[1:] for r in got} == wanted


@pytest.fixture
def one_month(spark, data_root, tmp_path):
    """A store with one month of events."""
    root = str(tmp_path / "store")
    write_events(Tables(spark, f"{data_root}/sf0.001").events().where("event_month = 202602"), root, 0)
    return root


@pytest.fixture
def large_month(one_month, monkeypatch):
    """A store with one month of events, which seems to take 512 MB."""
    monkeypatch.setattr(Files, "size", lambda *_: 512 * 1024 * 1024)
    return one_month


@pytest.fixture
def small_month_of_many_events(spark, one_month, monkeypatch):
    """A store with one month in a small file, which holds four times the events meant for one task."""
    monkeypatch.setattr(maintenance, "TARGET_FILE_ROWS", -(-read_stored_events(spark, one_month).count() // 4))
    return one_month


def event_files(spark, root):
    store = Store(spark, root)
    return [store.files.count(f"{root}/events/{folder}") for folders in store.folders("events").values() for folder in folders]


def erase_someone(spark, data_root, root):
    """Store a made-up request of one visitor to be deleted, and work it off."""
    event = read_stored_events(spark, root).first()
    made_up = {"request_type": "deletion", "status": "pending", "identifier_type": "anon_id", "identifier_value": event.anon_id, "workspace_id": event.workspace_id}
    request = Tables(spark, f"{data_root}/sf0.001").dim("privacy_requests").limit(1).withColumns({k: F.lit(v) for k, v in made_up.items()})
    add_rows(request.withColumn(privacy.REQUEST_PARTITION, F.lit(202602)), root, privacy.REQUESTS, privacy.REQUEST_PARTITION)
    assert privacy.process_requests(spark, root, AS_OF).first().events > 0


def test_a_large_month_is_erased_by_many_tasks(spark, data_root, large_month):
    erase_someone(spark, data_root, large_month)
    assert event_files(spark, large_month) == [8]


def test_many_events_in_a_small_file_are_erased_by_many_tasks(spark, data_root, small_month_of_many_events):
    erase_someone(spark, data_root, small_month_of_many_events)
    assert event_files(spark, small_month_of_many_events) == [4]


def test_settings_are_applied_to_a_large_month_by_many_tasks(spark, data_root, large_month):
    t = Tables(spark, f"{data_root}/sf0.001")
    privacy.apply_settings(spark, large_month, t.dim("workspace_settings"), t.dim("project_privacy"), AS_OF)
    assert event_files(spark, large_month) == [8]


def test_settings_are_applied_to_many_events_in_a_small_file_by_many_tasks(spark, data_root, small_month_of_many_events):
    t = Tables(spark, f"{data_root}/sf0.001")
    privacy.apply_settings(spark, small_month_of_many_events, t.dim("workspace_settings"), t.dim("project_privacy"), AS_OF)
    assert event_files(spark, small_month_of_many_events) == [4]
