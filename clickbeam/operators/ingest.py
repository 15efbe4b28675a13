"""From the raw request log to canonical, enriched event rows and dead letters.

Per request: decode, admit (project key, active project, origin), resolve
the client address and parse the user agent.  Per event (after the
explode): ids, times, type, property maps, URL parameters and
attribution.  Everything is a column expression plus one broadcast join
to the (size-checked) project table, so decoding and enrichment need no
shuffle; only a log that arrives in too few splits is spread over the cores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.devices import device_fields
from clickbeam.functions.hashing import stable_id
from clickbeam.functions.network import client_ip
from clickbeam.functions.referrers import DOMAIN_RULES, literal_map, with_attribution
from clickbeam.functions.urls import url_params
from clickbeam.operators.joins import spread
from clickbeam.operators.places import with_places
from clickbeam.schema import (DEFAULT_ALLOWED_ORIGINS, DEFAULT_SAMPLE_RATE,
                              DEFAULT_SESSION_TIMEOUT_MINUTES)
from clickbeam.sources.collect import MAX_EVENTS, decode_pixels, decode_posts, invented_id
from clickbeam.sources.sinks import canonical_columns

# Event type implied by an exact event name when the client sends none.
EVENT_TYPES = {
    "page_view": "page",
    "click": "interaction", "form_submit": "interaction", "scroll_depth": "interaction",
    "add_to_cart": "ecommerce", "begin_checkout": "ecommerce", "purchase": "ecommerce",
    "sign_up": "auth", "login": "auth", "logout": "auth",
    "banner_impression": "banner", "banner_click": "banner", "banner_dismiss": "banner",
}


def event_id(request_id: Column, position: Column) -> Column:
    """A UUID-shaped id derived only from (request id, position)."""
    h = stable_id(request_id, position.cast("string"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def event_type(sent_type: Column, name: Column) -> Column:
    mapping = literal_map(EVENT_TYPES)
    implied = F.coalesce(F.try_element_at(mapping, name), F.lit("custom"))
    return F.when(F.coalesce(sent_type, F.lit("")) != "", sent_type).otherwise(implied)


# The last millisecond of the year 9999. Micro- and nanoseconds lie beyond it.
LATEST_CLIENT_MS = 253_402_300_799_999


def event_time(client_ts: Column, received_at: Column) -> Column:
    """Client epoch milliseconds if positive and before the year 10000, else the server receive time."""
    usable = client_ts.between(1, LATEST_CLIENT_MS)
    return F.when(usable, F.timestamp_millis(F.when(usable, client_ts))).otherwise(received_at)


def split_props(props: Column) -> Column:
    """Struct of (props_string, props_number, props_bool) from a map of JSON values.

    Strings stay strings ("1" included), numbers become doubles, booleans
    booleans, null becomes '', objects and arrays compact JSON text.
    """
    p = F.coalesce(props, F.create_map().cast("map<string,variant>"))

    def kind(v: Column) -> Column:
        t = F.schema_of_variant(v)
        return (F.when(t == "STRING", F.lit("s")).when(t == "VOID", F.lit("n"))
                .when(t == "BOOLEAN", F.lit("b"))
                .when(F.startswith(t, F.lit("OBJECT")) | F.startswith(t, F.lit("ARRAY")), F.lit("j"))
                .otherwise(F.lit("d")))

    # The JSON type of each value is worked out once, then each map keeps its kinds.
    typed = F.transform_values(p, lambda k, v: F.struct(kind(v).alias("k"), v.alias("v")))
    strings = F.transform_values(
        F.map_filter(typed, lambda k, x: x["k"].isin("s", "n", "j")),
        lambda k, x: F.when(x["k"] == "s", F.variant_get(x["v"], "$", "string"))
        .when(x["k"] == "n", F.lit("")).otherwise(F.to_json(x["v"])))
    numbers = F.transform_values(F.map_filter(typed, lambda k, x: x["k"] == "d"),
                                 lambda k, x: F.try_variant_get(x["v"], "$", "double"))
    bools = F.transform_values(F.map_filter(typed, lambda k, x: x["k"] == "b"),
                               lambda k, x: F.variant_get(x["v"], "$", "boolean"))
    return F.struct(strings.alias("props_string"), numbers.alias("props_number"),
                    bools.alias("props_bool"))


def project_settings_table(projects: DataFrame, settings: DataFrame) -> DataFrame:
    """Active projects keyed by public key, with their (defaulted) settings."""
    s = settings.select("project_id", "allowed_origins", "sample_rate", "session_timeout_minutes")
    return (projects.where(F.col("is_active"))
            .select("project_id", "workspace_id", "public_key", "domain")
            .join(s, "project_id", "left")
            .select("project_id", "workspace_id", "public_key", "domain",
                    F.coalesce("allowed_origins", F.array(*[F.lit(o) for o in DEFAULT_ALLOWED_ORIGINS]))
                    .alias("allowed_origins"),
                    F.coalesce("sample_rate", F.lit(DEFAULT_SAMPLE_RATE).cast("decimal(5,4)"))
                    .alias("sample_rate"),
                    F.coalesce("session_timeout_minutes", F.lit(DEFAULT_SESSION_TIMEOUT_MINUTES))
                    .alias("session_timeout_minutes")))


def origin_allowed() -> Column:
    """Origin (else Referer) check against the project's list and domain (substring test)."""
    header = F.when(F.coalesce(F.col("origin"), F.lit("")) != "", F.col("origin")) \
        .otherwise(F.col("referer"))
    h = F.lower(header)
    entries = F.col("allowed_origins")
    allowed = (F.coalesce(header, F.lit("")).isin("", "null")
               | (F.coalesce(F.size(entries), F.lit(0)) <= 0)
               | F.exists(F.coalesce(entries, F.array().cast("array<string>")),
                          lambda a: a.isNotNull() & ((a == "*") | F.contains(h, F.lower(a))))
               | F.contains(h, F.lower(F.col("domain"))))
    return F.coalesce(allowed, F.lit(False))


def classify_requests(requests: DataFrame, projects: DataFrame, settings: DataFrame) -> DataFrame:
    """Every POST and GET request with its key, resolved project and rejection reason.

    ``error`` is the first failing check (too_large, invalid_body,
    missing_key, unknown_project, origin_denied) or null when admitted.
    """
    posts = decode_posts(requests).select(
        "*", F.col("body").alias("data"), F.col("_body.k").alias("public_key"),
        F.col("_body.events").alias("events"))
    posts = posts.withColumn("decode_error", F.coalesce(
        "decode_error", F.when(F.coalesce("public_key", F.lit("")) == "", F.lit("missing_key"))))
    pixels = decode_pixels(requests).select(
        "*", F.col("query").alias("data"), F.col("q_k").alias("public_key"),
        F.lit(None).cast(posts.schema["events"].dataType).alias("events"))
    common = ["request_id", "received_at", "method", "data", "public_key", "decode_error", "origin",
              "referer", "user_agent", "x_forwarded_for", "x_real_ip", "remote_addr", "events",
              *[f"q_{n}" for n in ("e", "aid", "sid", "url", "path", "ref", "title")]]
    present = set(posts.columns)
    posts = posts.withColumns({name: F.lit(None).cast("string")
                               for name in common if name not in present})
    both = posts.select(*common).unionByName(pixels.select(*common))
    known = project_settings_table(projects, settings)
    both = both.join(known, "public_key", "left")
    error = (F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
             .when(F.col("project_id").isNull(), F.lit("unknown_project"))
             .when(~origin_allowed(), F.lit("origin_denied")))
    return both.withColumn("error", error)


def attach_projects(classified: DataFrame) -> DataFrame:
    """Requests whose key passed decoding and resolves to an active project."""
    return (classified.where(F.col("decode_error").isNull() & F.col("project_id").isNotNull())
            .select("request_id", "project_id", "workspace_id", "domain", "allowed_origins",
                    "sample_rate", "session_timeout_minutes"))


def filter_origins(classified: DataFrame) -> DataFrame:
    """Per resolved request: whether its Origin (else Referer) header is allowed."""
    return (classified.where(F.col("decode_error").isNull() & F.col("project_id").isNotNull())
            .select("request_id", "project_id", origin_allowed().alias("allowed")))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Rejected requests as (id, data, error)."""
    return classified.where(F.col("error").isNotNull()).select(
        F.col("request_id").alias("id"), "data", "error")


@dataclass
class Ingested:
    """Result of one ingestion pass.

    ``rows`` holds both kinds ('event' rows with the canonical columns,
    'dead' rows with id, data and error), so writing it once computes the
    whole pass once; ``events`` and ``dead_letters`` are views of it.
    """
    rows: DataFrame

    @property
    def events(self) -> DataFrame:
        return self.rows.where(F.col("kind") == "event").drop("kind", "data", "error")

    @property
    def dead_letters(self) -> DataFrame:
        return self.rows.where(F.col("kind") == "dead").select(
            F.col("request_id").alias("id"), "data", "error")


def request_addresses(requests: DataFrame) -> DataFrame:
    """The client address ``ip`` of each request."""
    return requests.select("request_id", client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"),
                                                   F.col("remote_addr")).alias("ip"))


def ingest(requests: DataFrame, projects: DataFrame, settings: DataFrame,
           rules=DOMAIN_RULES, ranges: DataFrame | None = None) -> Ingested:
    """Decode, admit and enrich a request log in one pass.

    Every request is classified once.  Admitted POSTs are exploded into
    their first 100 events, admitted GETs give one event, and each rejected
    request gives one dead-letter row; empty and flat bodies give nothing.
    Address and user agent are resolved per request, before the explode,
    and only rejected requests keep their raw data.  With ``ranges`` of
    addresses, events get their country, region and city.
    """
    classified = classify_requests(spread(requests), projects, settings)
    ok = F.col("error").isNull()
    is_get = F.col("method") == "GET"
    event_type_ = classified.schema["events"].dataType.elementType
    items = (F.when(~ok | is_get, F.array(F.lit(None).cast(event_type_)))
             .otherwise(F.slice(F.coalesce(F.col("events"), F.array().cast(
                 classified.schema["events"].dataType)), 1, MAX_EVENTS)))
    base = classified.withColumns({
        "data": F.when(~ok, F.col("data")),
        "ip": F.when(ok, client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"),
                                   F.col("remote_addr"))),
        "_ua": F.when(ok, device_fields(F.col("user_agent"))),
        "_items": items})
    if ranges is not None:
        base = with_places(base, ranges, request_addresses(requests))
    keep = [c for c in base.columns if c not in ("events", "_items", "body")]
    rows = base.select(*keep, F.posexplode_outer("_items").alias("position", "event"))
    kind = (F.when(~ok, F.lit("dead")).when(is_get, F.lit("event"))
            .when(F.col("position").isNotNull(), F.lit("event")))
    rows = rows.withColumn("kind", kind).where(F.col("kind").isNotNull())

    e = F.col("event")

    def sent(field: str) -> Column:
        return F.coalesce(e[field], F.lit(""))

    def query(name: str) -> Column:
        return F.coalesce(F.col(f"q_{name}"), F.lit(""))

    def either(get_value: Column, post_value: Column) -> Column:
        return F.when(is_get, get_value).otherwise(post_value)

    fields = {
        "event_name": either(F.col("q_e"), sent("event")),
        "event_type": either(F.lit("custom"), event_type(e["type"], sent("event"))),
        "ts": either(F.col("received_at"), event_time(e["ts"], F.col("received_at"))),
        "anon_id": either(F.when(query("aid") != "", query("aid"))
                          .otherwise(invented_id("anon_", F.col("request_id"))), sent("anon_id")),
        "user_id": either(F.lit(None).cast("string"), e["user_id"]),
        "session_id": either(F.when(query("sid") != "", query("sid"))
                             .otherwise(invented_id("sess_", F.col("request_id"))),
                             sent("session_id")),
        "is_new_session": either(F.lit(False), F.coalesce(e["is_new_session"], F.lit(False))),
        "url": either(query("url"), sent("url")),
        "path": either(query("path"), sent("path")),
        "referrer": either(query("ref"), sent("referrer")),
        "title": either(query("title"), sent("title")),
        "revenue": e["revenue"].try_cast("decimal(18,4)"),
        "sent_utm": e["utm"],
        "_props": split_props(e["props"]),
        "position": F.col("position").cast("int"),
    }
    for c in ("hash", "search", "locale", "currency"):
        fields[c] = sent(c)
    for c in ("screen_width", "screen_height", "order_id", "product_id", "product_name",
              "product_category", "quantity", "banner_id", "banner_variant", "user_props",
              "lcp", "fid", "cls", "ttfb", "fcp", "scroll_depth"):
        fields[c] = e[c]
    rows = rows.withColumns(fields)
    utm = F.when(F.coalesce(F.size("sent_utm"), F.lit(0)) > 0, F.col("sent_utm")) \
        .otherwise(url_params(F.col("url")))
    rows = with_attribution(rows.withColumn("utm", utm), "referrer", "utm", rules)
    rows = rows.withColumns({
        "event_id": event_id(F.col("request_id"), F.col("position")),
        **{c: F.col(f"_ua.{c}") for c in ("ua_browser", "ua_browser_version", "ua_os",
                                          "ua_os_version", "ua_device", "ua_device_type")},
        **{c: F.col(f"_props.{c}") for c in ("props_string", "props_number", "props_bool")}})
    combined = canonical_columns(rows, extra=[F.col("request_id"), F.col("position"),
                                              F.col("kind"), F.col("data"), F.col("error")])
    return Ingested(rows=combined)
