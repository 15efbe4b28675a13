"""Scans of the stored tables with their fixed schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.session import ensure_job_settings
from clickbeam.schema import (COLLECT_REQUEST_SCHEMA, DIMENSION_SCHEMAS,
                              PARTITION_COLUMN, STORED_EVENT_SCHEMA)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def month_key(when: dt.datetime | dt.date) -> int:
    """The ``event_month`` value (yyyymm) of a timestamp or date."""
    return when.year * 100 + when.month


def month_predicate(start: dt.datetime | None, end: dt.datetime | None) -> Column | None:
    """A predicate on the partition column that keeps only months a range touches.

    Spark cannot derive it from a filter on ``ts``; adding it lets the scan
    skip whole partitions (or row groups, via min/max statistics).
    """
    cond = None
    if start is not None:
        cond = F.col(PARTITION_COLUMN) >= month_key(start)
    if end is not None:
        upper = F.col(PARTITION_COLUMN) <= month_key(end)
        cond = upper if cond is None else cond & upper
    return cond


def read_events(spark: SparkSession, path: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None) -> DataFrame:
    """Scan the event table with the fixed 54-column schema.

    With ``start``/``end`` (inclusive on ``ts``) months outside the range are
    pruned through ``event_month`` before ``ts`` is tested.
    """
    ev = spark.read.schema(STORED_EVENT_SCHEMA).parquet(path)
    months = month_predicate(start, end)
    if months is not None:
        ev = ev.where(months)
    if start is not None:
        ev = ev.where(F.col("ts") >= F.lit(start))
    if end is not None:
        ev = ev.where(F.col("ts") <= F.lit(end))
    return ev


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the small tenant, settings or campaign tables."""
    return spark.read.schema(DIMENSION_SCHEMAS[name]).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the collector request log."""
    return spark.read.schema(COLLECT_REQUEST_SCHEMA).parquet(path)


class Tables:
    """The tables of one deployment, stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        ensure_job_settings(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def events(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        return read_events(self.spark, self.path("web_events"), start, end)

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("collect_requests"))

    def dim(self, name: str) -> DataFrame:
        return read_dimension(self.spark, self.path(name), name)
