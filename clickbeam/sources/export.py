"""Export of stored events as flat CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.operators.visitors import merge_maps

FOLDER = "project"
SCHEMA = ("event_id string, project_id string, event_name string, distinct_id string, user_id string, timestamp timestamp, session_id string, "
          "page_url string, referrer string, utm_source string, utm_medium string, utm_campaign string, country string, device_type string, "
          "browser string, revenue decimal(18,4), currency string, properties string")
# Quotes are doubled, as in RFC 4180; nothing is empty for null and "" for an empty text.
CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# The reader takes any text equal to its null value for null, so '' must not be that value; this one occurs in no event.
NOTHING = "\0nothing\0"


def properties_json() -> Column:
    """All event properties as one JSON object; where maps share a key, texts go before numbers and these before booleans."""
    number = lambda _, v: F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v).cast("variant")
    maps = [F.transform_values("props_bool", lambda _, v: v.cast("variant")), F.transform_values("props_number", number),
            F.transform_values("props_string", lambda _, v: v.cast("variant"))]
    return F.to_json(merge_maps(F.array(*maps), "map<string,variant>"))


def flat_events(ev: DataFrame) -> DataFrame:
    """One row of plain columns for each distinct event."""
    utm = lambda name: F.coalesce(*(F.when(F.col("utm")[key] != "", F.col("utm")[key]) for key in (name, f"utm_{name}")), F.lit("")).alias(f"utm_{name}")
    return ev.dropDuplicates(["event_id"]).select(
        "event_id", "project_id", "event_name", F.col("anon_id").alias("distinct_id"), "user_id", F.col("ts").alias("timestamp"), "session_id",
        F.col("url").alias("page_url"), "referrer", utm("source"), utm("medium"), utm("campaign"), "country", F.col("ua_device_type").alias("device_type"),
        F.col("ua_browser").alias("browser"), "revenue", "currency", properties_json().alias("properties"))


def export_events(ev: DataFrame, path: str) -> None:
    """Write events below ``path``, in a folder for each project, in files of even size."""
    rows = flat_events(ev).withColumn(FOLDER, F.col("project_id"))
    rows.hint("rebalance", FOLDER).write.partitionBy(FOLDER).options(**CSV).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported events back, text unchanged."""
    return spark.read.schema(f"{SCHEMA}, {FOLDER} string").options(**CSV, multiLine=True, nullValue=NOTHING).csv(path).drop(FOLDER)
