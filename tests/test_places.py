"""Places of addresses against a search through all ranges."""

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from clickbeam.functions.network import address_bits
from clickbeam.operators.places import with_places
from clickbeam.plans import ingest
from clickbeam.sources.tables import Tables


def number(text):
    """Family and value of an address, or None."""
    try:
        found = ipaddress.ip_address(text)
    except ValueError:
        return None
    found = getattr(found, "ipv4_mapped", None) or found
    return found.version, int(found)


def plain_place(ip, ranges):
    """The best of all ranges around an address."""
    at, best = number(ip), None
    for range_id, start, end, *place in ranges:
        low, high = number(start), number(end)
        if at and low and high and low[0] == high[0] == at[0] and low <= at <= high:
            best = min(best or (1,), (-low[1], high[1], range_id, place))
    return tuple(x or "" for x in best[3]) if best else ("", "", "")


def test_bits_are_the_value_of_an_address(spark):
    texts = ["1.2.3.4", "255.255.255.255", "::", "::1", "2001:DB8::A", "2001:0db8:0:0:0:0:0:a", "::ffff:1.2.3.4", "::FFFF:0102:0304", "::1.2.3.4", "1::", "f:e:d:c:b:a:9:8", "1:2:3:4:5:6:7.8.9.10", "x", "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(address_bits(F.col("t"))).collect()
    for text, (bits,) in zip(texts, got):
        value = number(text) if text else None
        assert bits == (value and format(value[1], f"0{32 if value[0] == 4 else 128}b")), text


@pytest.mark.parametrize("seed", range(3))
def test_nested_and_crossing_ranges(spark, seed):
    """Made-up ranges of a small space, with shared borders, at both ends of each family."""
    rng = random.Random(seed)
    bases = [0, 2**32 - 64, 10 * 2**24], [0, 2**128 - 64, 0x2001 << 112]
    ranges = []
    for i in range(120):
        family = rng.randrange(2)
        base, a, b = rng.choice(bases[family]), rng.randrange(64), rng.randrange(64)
        kind = (ipaddress.IPv4Address, ipaddress.IPv6Address)[family]
        low, high = sorted((a, b)) if i % 9 else (b, a)
        ranges.append((f"r{i:03}", str(kind(base + low)), str(kind(base + high)), f"c{i}", rng.choice(["r", "", None]), None))
    ranges += [("w4", "0.0.0.0", "255.255.255.255", "wide", "", ""), ("w6", "::", "ffff:ffff::", "wide6", "", ""), ("odd", "1.1.1.1", "::1", "x", "", ""), ("none", "1.1.1.1", None, "x", "", "")]
    ips = [str(kind(base + i)) for family, kind in enumerate((ipaddress.IPv4Address, ipaddress.IPv6Address)) for base in bases[family] for i in range(64)]
    ips += ["99.1.2.3", "ffff:ffff::1", "::ffff:10.0.0.5", "nothing", None, "10.0.0.5"]
    rows = spark.createDataFrame([(x,) for x in ips], "ip string")
    table = spark.createDataFrame(ranges, "range_id string, start_ip string, end_ip string, country string, region string, city string")
    got = with_places(rows, table).collect()
    assert len(got) == len(ips)
    for ip, *place in got:
        assert tuple(place) == plain_place(ip or "", ranges), ip


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_requests_and_stored_events_get_places(spark, data_root, name):
    folder = f"{data_root}/{name}"
    ranges = [tuple(r) for r in Tables(spark, folder).dim("geo_ip").collect()]
    got = ingest.enrich_geo(spark, folder).collect()
    known = {ip: plain_place(ip, ranges) for ip in {r.ip for r in got}}
    assert len(got) == Tables(spark, folder).requests().count()
    assert all((r.country, r.region, r.city) == known[r.ip] for r in got)
    assert len(set(known.values())) > 1
    stored = ingest.ingest_rows(spark, folder).events.select("ip", "country", "region", "city").distinct().collect()
    assert stored and all(tuple(r[1:]) == known[r.ip] for r in stored)
