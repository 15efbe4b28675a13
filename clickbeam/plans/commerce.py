"""Commerce jobs over the reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.operators import commerce, predictions
from clickbeam.operators.scope import scope
from clickbeam.plans.common import FORECAST_AS_OF, RANGE_END, RANGE_START
from clickbeam.sources.tables import Tables


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Cart, checkout and purchase figures per product and project."""
    return commerce.product_performance(scope(Tables(spark, folder).events(), RANGE_START, RANGE_END))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cart abandonment per project."""
    return commerce.cart_abandonment(scope(Tables(spark, folder).events(), RANGE_START, RANGE_END))


def event_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Event-name catalogue with property keys, over all stored events."""
    return commerce.event_definitions(Tables(spark, folder).events())


def web_vitals_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Web-vital medians and 75th percentiles per project, path and device type."""
    ev = scope(Tables(spark, folder).events(), RANGE_START, RANGE_END)
    return commerce.web_vitals_summary(ev)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value of every customer per currency."""
    return commerce.customer_value(Tables(spark, folder).events())


def forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily purchases and revenue to expect of each project in the next 30 days."""
    return predictions.forecast_revenue(Tables(spark, folder).events(), RANGE_START, FORECAST_AS_OF)
