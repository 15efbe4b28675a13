"""Awkward input: nothing fails or is taken for what it isn't."""

import datetime as dt
import ipaddress
import json

import pytest
from pyspark.sql import functions as F

from clickbeam.functions.devices import device_fields
from clickbeam.functions.network import is_ip
from clickbeam.operators.ingest import event_time
from clickbeam.operators.scope import property_filter
from clickbeam.sources.collect import decode_posts


def test_unusable_client_times_fall_back(spark):
    now = dt.datetime(2026, 1, 2)
    times = [1_767_312_000_000, 1_767_312_000_000_000, 1_767_312_000_000_000_000, 0, -5, None]
    rows = spark.createDataFrame([(i, t, now) for i, t in enumerate(times)], "i int, t long, received_at timestamp")
    got = [r[0] for r in rows.orderBy("i").select(event_time(F.col("t"), F.col("received_at"))).collect()]
    assert got == [dt.datetime(2026, 1, 2)] + [now] * 5


def test_addresses_agree_with_the_standard_library(spark):
    texts = ["::FFFF:192.0.2.1", "2001:db8::1:192.0.2.33", "::", "::1", "1::", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8", "::2:3:4:5:6:7:8", "1::3:4:5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.4",
             "1:2:3:4:5::1.2.3.4", "1:2:3:4:5:6:7", "1::2::3", "1:2:3:4:5:6:7:8::", "1:2:3:4:5:6::1.2.3.4", ":1", "1:", "12345::", "256.1.1.1", "1.2.3", "", "10.0.0.1"]

    def valid(text):
        try:
            return bool(ipaddress.ip_address(text))
        except ValueError:
            return False

    got = {r[0]: r[1] for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_ip(F.col("t"))).collect()}
    assert got == {t: valid(t) for t in texts}


@pytest.mark.parametrize("body, sound", [
    ('{"k":"a","events":[{"event":"e"}]}', True), (' {"k":"a"} ', True), ("{'k':'a'}", False), ('{"k":"a"}],"x":[1', False), ('{"k":"a"}],"bodies":[{"k":"b"}', False), ('{"k":"a"} more', False), ('{"k":"a"},{"k":"b"}', False),
    ('{"k":"a","events":[{"event":"e","revenue":NaN}]}', False), ('{"k":"a","events":5}', False), ("[]", False), ("", False), ("null", False),
    ('{"k":"a","events":[{"event":true}]}', False), ('{"k":"a","events":[{"event":"e","title":{"x":1}}]}', False), ('{"k":"a","events":[{"event":"e"},{"url":["x"]}]}', False),
    ('{"k":"a","events":[{"utm":{"source":false}}]}', False), ('{"k":"a","events":[{"event":"true","title":"{x}","url":7,"path":null,"user_props":{"a":"[b]","c":1}}]}', True),
    ('{"k":"a","events":[{"event":"[e]","props":{"title":{"x":true}}}]}', True)])
def test_bodies_are_decoded_strictly(spark, body, sound):
    row = decode_posts(spark.createDataFrame([("POST", body)], "method string, body string")).first()
    assert (row["decode_error"] is None) == sound
    if sound:
        assert row["_body"]["k"] == json.loads(body)["k"]


def test_contains_takes_a_backslash_literally(spark):
    rows = spark.createDataFrame([({"p": "at C:\\dir now"},), ({"p": "C:dir"},)], "props_string map<string,string>")
    assert rows.where(property_filter("p", "contains", "C:\\dir")).count() == 1


@pytest.mark.parametrize("agent, wanted", [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 Edg/120.0.1", ("Edge", "120.0.1", "Windows", "10", "", "desktop")),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.2 Mobile/15E148 Safari/604.1", ("Safari", "17.2", "iOS", "17.2", "iPhone", "mobile")),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/119.0.0.0 Mobile Safari/537.36", ("Chrome", "119.0.0.0", "Android", "14", "Pixel 8", "mobile")),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", ("Firefox", "121.0", "Linux", "", "", "desktop")),
    ("Mozilla/5.0 (compatible; Examplebot/2.1; +http://example.com/bot.html)", ("Examplebot", "2.1", "", "", "", "bot")),
    ("", ("", "", "", "", "", "")), (None, ("", "", "", "", "", ""))])
def test_devices(spark, agent, wanted):
    assert tuple(spark.createDataFrame([(agent,)], "a string").select(device_fields(F.col("a")).alias("d")).first().d) == wanted
