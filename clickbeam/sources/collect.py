"""Decoding the collector request log: POST batches and GET pixel hits.

Each request is decoded once with ``from_json`` (POST) or array
expressions (GET); rows are only exploded after the per-request checks,
so request-level work (user agent, address, admission) is never repeated
per event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.hashing import stable_id
from clickbeam.functions.urls import first_value, query_pairs
from clickbeam.schema import CLIENT_EVENT_DDL, CLIENT_EVENT_FIELDS

MAX_BODY_BYTES = 262_144
MAX_EVENTS = 100
BODY_SCHEMA = f"bodies ARRAY<STRUCT<k: STRING, events: ARRAY<STRUCT<{CLIENT_EVENT_DDL}>>>>, _corrupt STRING"
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TEXT_FIELDS = [name for name, kind in CLIENT_EVENT_FIELDS if kind == "STRING"]
TEXT_MAPS = [name for name, kind in CLIENT_EVENT_FIELDS if kind == "MAP<STRING, STRING>"]
#: The same fields with their JSON types kept.
TYPED_SCHEMA = "k VARIANT, events ARRAY<STRUCT<" + ", ".join(
    [f"`{name}` VARIANT" for name in TEXT_FIELDS] + [f"`{name}` MAP<STRING, VARIANT>" for name in TEXT_MAPS]) + ">>"


def has_misfit_text(body: Column, decoded: Column) -> Column:
    """Whether a text field of a decoded body holds a boolean, an object or an array.

    Decoding turns these into text. Only bodies with a text that looks like one of
    them are parsed again, with their types.
    """
    def texts(event: Column, kind: str) -> Column:
        maps = [F.coalesce(F.map_values(event[name]), F.array().cast(f"array<{kind}>")) for name in TEXT_MAPS]
        return F.concat(F.array(*(event[name] for name in TEXT_FIELDS)), *maps)

    def suspect(text: Column) -> Column:
        return F.coalesce(text.startswith("{") | text.startswith("[") | text.isin("true", "false"), F.lit(False))

    def misfit(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value).rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))

    def found(parsed: Column, kind: str, test: Callable[[Column], Column]) -> Column:
        return test(parsed["k"]) | F.coalesce(F.exists(parsed["events"], lambda e: F.exists(texts(e, kind), test)), F.lit(False))

    return F.when(found(decoded, "string", suspect), found(F.from_json(body, TYPED_SCHEMA), "variant", misfit)).otherwise(False)


def decode_posts(requests: DataFrame) -> DataFrame:
    """POST requests with their decoded body and a rejection reason (null if decodable).

    Reasons: 'too_large' (over 256 KiB of UTF-8), 'invalid_body' (null, not a
    JSON object, or a field of the wrong JSON type).
    """
    posts = requests.where(F.col("method") == "POST")
    # As the only element of a list, a body can't have text after its object, unless it ends
    # the list itself: then there are more keys than the list's.
    wrapped = F.concat(F.lit('{"bodies":['), F.col("body"), F.lit("]}"))
    posts = posts.withColumn("_parsed", F.when(F.octet_length("body") <= MAX_BODY_BYTES, F.from_json(wrapped, BODY_SCHEMA, STRICT_JSON)))
    sound = F.col("_parsed._corrupt").isNull() & (F.size("_parsed.bodies") == 1) & (F.size(F.json_object_keys(wrapped)) == 1)
    # Within the filter the decoded body is a variable, so Spark doesn't decode it again for each field.
    fitting = F.filter("_parsed.bodies", lambda decoded: ~has_misfit_text(F.col("body"), decoded))
    posts = posts.withColumn("_body", F.when(sound, F.get(fitting, F.lit(0)))).drop("_parsed")
    error = (F.when(F.col("body").isNull(), F.lit("invalid_body"))
             .when(F.octet_length("body") > MAX_BODY_BYTES, F.lit("too_large"))
             .when(F.col("_body").isNull(), F.lit("invalid_body")))
    return posts.withColumn("decode_error", error)


HEAVY_COLUMNS = ("body", "data", "events", "_body", "query")


def explode_events(posts: DataFrame) -> DataFrame:
    """One row per client event of the decodable POSTs: the first 100, 0-based position.

    The raw body and the decoded event array are dropped in the same step,
    so no exploded row carries its whole request.
    """
    ok = posts.where(F.col("decode_error").isNull())
    keep = [c for c in ok.columns if c not in HEAVY_COLUMNS]
    events = F.slice(F.coalesce(F.col("_body.events"), F.array()), 1, MAX_EVENTS)
    return ok.select(*keep, F.col("_body.k").alias("_key"),
                     F.posexplode(events).alias("position", "event"))


def read_collect_batches(requests: DataFrame) -> DataFrame:
    """Decoded POST events: request id, position, key, name, client time, ids, receive time."""
    ev = explode_events(decode_posts(requests))
    return ev.select(
        "request_id", F.col("position").cast("int").alias("position"),
        F.col("_key").alias("public_key"),
        F.coalesce(F.col("event.event"), F.lit("")).alias("event_name"),
        F.col("event.ts").alias("client_ts"),
        F.coalesce(F.col("event.anon_id"), F.lit("")).alias("anon_id"),
        F.coalesce(F.col("event.session_id"), F.lit("")).alias("session_id"),
        "received_at")


PIXEL_FIELDS = ["k", "e", "aid", "sid", "url", "path", "ref", "title"]


def decode_pixels(requests: DataFrame) -> DataFrame:
    """GET pixel hits with their decoded query fields (first occurrence of a name wins)."""
    gets = requests.where(F.col("method") == "GET").withColumn("_q", query_pairs(F.col("query")))
    for name in PIXEL_FIELDS:
        gets = gets.withColumn(f"q_{name}", first_value(F.col("_q"), name))
    missing = (F.coalesce(F.col("q_k"), F.lit("")) == "") | (F.coalesce(F.col("q_e"), F.lit("")) == "")
    return gets.drop("_q").withColumn("decode_error", F.when(missing, F.lit("missing_key")))


def invented_id(prefix: str, request_id: Column) -> Column:
    return F.concat(F.lit(prefix), F.substring(stable_id(F.lit(prefix), request_id), 1, 16))


def pixel_events(pixels: DataFrame) -> DataFrame:
    """Pixel hits that carry a key and an event name, as custom events at server time."""
    ok = pixels.where(F.col("decode_error").isNull())

    def text(name: str) -> Column:
        return F.coalesce(F.col(f"q_{name}"), F.lit(""))

    return ok.select(
        "*",
        F.col("q_k").alias("public_key"), F.col("q_e").alias("event_name"),
        F.lit("custom").alias("event_type"), F.col("received_at").alias("ts"),
        F.when(text("aid") != "", text("aid")).otherwise(invented_id("anon_", F.col("request_id")))
        .alias("anon_id"),
        F.when(text("sid") != "", text("sid")).otherwise(invented_id("sess_", F.col("request_id")))
        .alias("session_id"),
        text("url").alias("url"), text("path").alias("path"), text("ref").alias("referrer"),
        text("title").alias("title"))


def read_pixel_hits(requests: DataFrame) -> DataFrame:
    """Pixel hits as events: id, key, name, type, time, ids and page fields."""
    return pixel_events(decode_pixels(requests)).select(
        "request_id", "public_key", "event_name", "event_type", "ts", "anon_id", "session_id",
        "url", "path", "referrer", "title")
