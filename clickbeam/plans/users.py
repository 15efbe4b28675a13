"""Visitor jobs: profiles, list figures and identity propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickbeam.functions.time import utc
from clickbeam.operators import identities, lifecycle, predictions
from clickbeam.operators import users as U
from clickbeam.operators import visitors
from clickbeam.operators.scope import scope
from clickbeam.plans.common import FORECAST_AS_OF, RANGE_END, RANGE_START
from clickbeam.session import work_dir
from clickbeam.sources.tables import Tables


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime profile per visitor."""
    return U.user_profiles(Tables(spark, folder).events())


def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor list figures with a 'mailbox' search."""
    profiles = U.user_profiles(Tables(spark, folder).events(), with_contact=True)
    return U.user_stats(profiles, search="mailbox")


def propagate_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in user id carried forward on every event."""
    return U.propagate_identity(Tables(spark, folder).events())


def build_visitor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Store all that is known of each visitor: totals, first touch, latest values and traits."""
    return visitors.update_visitor_state(spark, work_dir(spark, "visitors"), Tables(spark, folder).events())


def carry_traits(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event with the traits known of its browser at that moment."""
    return visitors.carry_traits(Tables(spark, folder).events())


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Store the map from browsers to people, joined by user ids and emails."""
    out = work_dir(spark, "identities")
    identities.stitch_identities(Tables(spark, folder).events()).write.parquet(out)
    return spark.read.parquet(out)


def visitor_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returning and absent visitors in each week of the reporting period."""
    return lifecycle.visitor_lifecycle(Tables(spark, folder).events(), utc("2025-12-29").date(), utc("2026-03-30").date())


def conversion_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Property values that set buyers apart from other visitors."""
    return lifecycle.conversion_drivers(scope(Tables(spark, folder).events(), RANGE_START, RANGE_END))


def predict_churn(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every known visitor is to stay away for the next 30 days."""
    return predictions.predict_churn(Tables(spark, folder).events(), FORECAST_AS_OF)
