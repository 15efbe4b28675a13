"""A small hand-worked event set (one project, four visitors, six sessions)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clickbeam.sources.sinks import canonical_columns, with_event_month

UTC = dt.timezone.utc


def t(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# event_id, anon_id, session_id, ts, event_name, path, revenue, is_new_session
GOLDEN = [
    ("e01", "a", "a1", "2024-01-01 10:00:00.900", "page_view", "/", None, True),
    ("e02", "a", "a1", "2024-01-01 10:00:31.100", "page_view", "/products", None, False),
    ("e03", "a", "a1", "2024-01-01 10:01:00.000", "add_to_cart", "/products", "20", False),
    ("e04", "a", "a1", "2024-01-01 10:02:00.000", "purchase", "/checkout", "20", False),
    ("e05", "b", "b1", "2024-01-01 11:00:00.000", "page_view", "/", None, True),
    ("e06", "b", "b1", "2024-01-01 11:00:15.000", "add_to_cart", "/", "5", False),
    ("e07", "a", "a2", "2024-01-02 09:00:00.000", "page_view", "/", None, True),
    ("e08", "c", "c1", "2024-01-02 12:00:00.000", "page_view", "/", None, True),
    ("e09", "c", "c1", "2024-01-02 12:00:05.000", "page_view", "/products", None, False),
    ("e10", "d", "d1", "2024-01-03 08:00:00.000", "sign_up", "/join", None, True),
    ("e11", "b", "b2", "2024-01-07 11:00:00.000", "page_view", "/products", None, True),
    ("e12", "b", "b2", "2024-01-07 11:00:09.000", "purchase", "/checkout", "5", False),
]


def events_frame(spark, rows=GOLDEN, project="p1", workspace="w1"):
    data = [(workspace, project, e, a, s, t(ts), n, p, Decimal(r) if r else None, new)
            for e, a, s, ts, n, p, r, new in rows]
    df = spark.createDataFrame(
        data, "workspace_id string, project_id string, event_id string, anon_id string, "
              "session_id string, ts timestamp, event_name string, path string, "
              "revenue decimal(18,4), is_new_session boolean")
    df = df.withColumn("received_at", F.col("ts")).withColumn(
        "url", F.concat(F.lit("https://shop.example"), F.col("path")))
    return with_event_month(canonical_columns(df))
