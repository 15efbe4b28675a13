"""Trailing-window figures and rule-based insights at the evaluation instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import insights as I
from clickbeam.plans.common import AS_OF
from clickbeam.sources.tables import Tables


def unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors over 30 days."""
    return I.unique_users(Tables(spark, folder).events(), AS_OF, 30)


def conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per hundred page views over 30 days."""
    return I.conversion_rate(Tables(spark, folder).events(), AS_OF, 30)


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over 30 days."""
    return I.total_revenue(Tables(spark, folder).events(), AS_OF, 30)


def bounce_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Single-page-view session share over 30 days."""
    return I.bounce_rate(Tables(spark, folder).events(), AS_OF, 30)


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view spikes and drops against the day before."""
    return I.traffic_anomalies(Tables(spark, folder).events(), AS_OF)


def generate_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly, bounce and trend insights for every project."""
    return I.generate_insights(Tables(spark, folder).events(), AS_OF)
