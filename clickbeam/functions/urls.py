"""URL query parsing into maps, done with array expressions inside each task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_or_keep(text: Column) -> Column:
    """Percent-decode ('+' is a space); text that fails to decode is kept as it was."""
    return F.coalesce(F.try_url_decode(text), text)


def query_pairs(query: Column) -> Column:
    """Array of (name, value, has_eq) from 'a=1&b=2', both parts decoded."""
    parts = F.split(F.coalesce(query, F.lit("")), "&")
    return F.transform(parts, lambda p: F.struct(
        decode_or_keep(F.substring_index(p, "=", 1)).alias("name"),
        decode_or_keep(F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30))
                       .otherwise(F.lit(""))).alias("value"),
        (F.instr(p, "=") > 0).alias("has_eq")))


def first_value(pairs: Column, name: str) -> Column:
    """Value of the first pair called ``name`` (null if absent)."""
    return F.try_element_at(F.filter(pairs, lambda x: x["name"] == name), F.lit(1))["value"]


def url_query(url: Column) -> Column:
    """Text after the first '?', without the fragment that the first '#' begins ('' when there is none)."""
    return F.regexp_extract(url, r"^[^#?]*\?([^#]*)", 1)


def url_params(url: Column) -> Column:
    """Every parameter with a name and a non-empty value; the last one wins per name."""
    pairs = F.filter(query_pairs(url_query(url)),
                     lambda x: x["has_eq"] & (x["name"] != "") & (x["value"] != ""))
    last = F.filter(pairs, lambda x, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
        lambda y: y["name"] == x["name"]))
    return F.map_from_entries(F.transform(last, lambda x: F.struct(x["name"], x["value"])))
