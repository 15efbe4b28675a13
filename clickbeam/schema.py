"""Fixed schemas of the event table, the request log and the dimension tables.

Nothing is inferred: readers apply these schemas so a stray file can never
change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, I, L, D = (T.StringType(), T.TimestampType(), T.BooleanType(),
                     T.IntegerType(), T.LongType(), T.DoubleType())
MONEY = T.DecimalType(18, 4)
STR_MAP = T.MapType(S, S)
NUM_MAP = T.MapType(S, D)
BOOL_MAP = T.MapType(S, B)

# The 53 canonical event columns, in table order: (name, type, nullable).
EVENT_FIELDS = [
    ("workspace_id", S, False), ("project_id", S, False), ("event_id", S, False),
    ("event_name", S, False), ("event_type", S, False),
    ("ts", TS, False), ("received_at", TS, False),
    ("anon_id", S, False), ("user_id", S, True), ("session_id", S, False),
    ("is_new_session", B, False),
    ("url", S, False), ("path", S, False), ("referrer", S, False), ("title", S, False),
    ("hash", S, False), ("search", S, False), ("utm", STR_MAP, False),
    ("ref_source", S, False), ("ref_source_category", S, False), ("ref_medium", S, False),
    ("ip", S, False), ("country", S, False), ("region", S, False), ("city", S, False),
    ("ua_browser", S, False), ("ua_browser_version", S, False), ("ua_os", S, False),
    ("ua_os_version", S, False), ("ua_device", S, False), ("ua_device_type", S, False),
    ("locale", S, False), ("screen_width", I, False), ("screen_height", I, False),
    ("revenue", MONEY, True), ("currency", S, False), ("order_id", S, True),
    ("product_id", S, True), ("product_name", S, True), ("product_category", S, True),
    ("quantity", L, True), ("banner_id", S, True), ("banner_variant", S, True),
    ("props_string", STR_MAP, False), ("props_number", NUM_MAP, False),
    ("props_bool", BOOL_MAP, False), ("user_props", STR_MAP, False),
    ("lcp", D, True), ("fid", D, True), ("cls", D, True), ("ttfb", D, True), ("fcp", D, True),
    ("scroll_depth", I, True),
]
EVENT_COLUMNS = [name for name, _, _ in EVENT_FIELDS]

# Stored rows add the partition column: year * 100 + month of ts (UTC).
PARTITION_COLUMN = "event_month"

# Files are read with every column nullable; non-null defaults are enforced
# when rows are written (see sources.sinks.canonical_columns).
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in EVENT_FIELDS])
STORED_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, I, True)])

# Raw collector request log: what the HTTP layer saw for each request.
COLLECT_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", S), T.StructField("received_at", TS),
    T.StructField("method", S), T.StructField("body", S), T.StructField("query", S),
    T.StructField("origin", S), T.StructField("referer", S), T.StructField("user_agent", S),
    T.StructField("x_forwarded_for", S), T.StructField("x_real_ip", S),
    T.StructField("remote_addr", S),
])

# One client event inside a POST body.  Decoding uses variant for `props`
# so each value keeps its JSON type.
CLIENT_EVENT_FIELDS = [
    ("event", "STRING"), ("type", "STRING"), ("ts", "BIGINT"), ("anon_id", "STRING"),
    ("user_id", "STRING"), ("session_id", "STRING"), ("is_new_session", "BOOLEAN"),
    ("url", "STRING"), ("path", "STRING"), ("referrer", "STRING"), ("title", "STRING"),
    ("hash", "STRING"), ("search", "STRING"), ("utm", "MAP<STRING, STRING>"),
    ("locale", "STRING"), ("screen_width", "INT"), ("screen_height", "INT"),
    ("revenue", "DOUBLE"), ("currency", "STRING"), ("order_id", "STRING"),
    ("product_id", "STRING"), ("product_name", "STRING"), ("product_category", "STRING"),
    ("quantity", "BIGINT"), ("banner_id", "STRING"), ("banner_variant", "STRING"),
    ("props", "MAP<STRING, VARIANT>"), ("user_props", "MAP<STRING, STRING>"),
    ("lcp", "DOUBLE"), ("fid", "DOUBLE"), ("cls", "DOUBLE"), ("ttfb", "DOUBLE"),
    ("fcp", "DOUBLE"), ("scroll_depth", "INT"),
]
CLIENT_EVENT_DDL = ", ".join(f"`{n}` {t}" for n, t in CLIENT_EVENT_FIELDS)

DIMENSION_SCHEMAS = {
    "workspaces": T.StructType([
        T.StructField("workspace_id", S), T.StructField("name", S), T.StructField("slug", S),
        T.StructField("plan", S), T.StructField("created_at", TS)]),
    "accounts": T.StructType([
        T.StructField("account_id", S), T.StructField("email", S),
        T.StructField("display_name", S), T.StructField("is_superadmin", B),
        T.StructField("created_at", TS)]),
    "memberships": T.StructType([
        T.StructField("workspace_id", S), T.StructField("account_id", S),
        T.StructField("role", S), T.StructField("created_at", TS)]),
    "projects": T.StructType([
        T.StructField("project_id", S), T.StructField("workspace_id", S),
        T.StructField("name", S), T.StructField("public_key", S), T.StructField("domain", S),
        T.StructField("timezone", S), T.StructField("is_active", B),
        T.StructField("created_at", TS)]),
    "project_settings": T.StructType([
        T.StructField("project_id", S), T.StructField("allowed_origins", T.ArrayType(S)),
        T.StructField("sample_rate", T.DecimalType(5, 4)),
        T.StructField("session_timeout_minutes", I), T.StructField("updated_at", TS)]),
    "banners": T.StructType([
        T.StructField("banner_id", S), T.StructField("project_id", S), T.StructField("name", S),
        T.StructField("status", S), T.StructField("targeting", S),
        T.StructField("frequency_cap_per_user", I), T.StructField("frequency_cap_days", I),
        T.StructField("start_at", TS), T.StructField("end_at", TS),
        T.StructField("created_at", TS)]),
    "banner_variants": T.StructType([
        T.StructField("variant_id", S), T.StructField("banner_id", S),
        T.StructField("name", S), T.StructField("weight", I)]),
    "geo_ip": T.StructType([T.StructField(n, S) for n in (
        "range_id", "start_ip", "end_ip", "country", "region", "city")]),
    "workspace_settings": T.StructType([
        T.StructField("workspace_id", S),
        *(T.StructField(n, B) for n in ("pii_masking_enabled", "pii_mask_emails", "pii_mask_phones",
                                        "pii_mask_credit_cards")),
        T.StructField("data_retention_days", I), T.StructField("updated_at", TS)]),
    "project_privacy": T.StructType([
        T.StructField("project_id", S), T.StructField("anonymize_ip", B),
        T.StructField("updated_at", TS)]),
    "privacy_requests": T.StructType([
        T.StructField("request_id", S), T.StructField("workspace_id", S),
        T.StructField("request_type", S), T.StructField("identifier_type", S),
        T.StructField("identifier_value", S), T.StructField("status", S),
        T.StructField("created_at", TS), T.StructField("completed_at", TS)]),
}

# Defaults for projects without a settings row.
DEFAULT_ALLOWED_ORIGINS = ["*"]
DEFAULT_SAMPLE_RATE = "1.0000"
DEFAULT_SESSION_TIMEOUT_MINUTES = 30
