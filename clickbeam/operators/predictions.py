"""What to expect: revenue of the coming days, and visitors who won't come back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.operators.scope import keys_or_default, scope

WEEKS = 4
DAY = 24 * 3600


def _expected(days: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The level of each weekday over the last weeks, as ``value``.

    Weekdays keep their own mean only as far as they differ by more than chance: their
    differences shrink by the share of variance that days of one weekday have among themselves.
    """
    weekdays = days.where("recent").groupBy(*keys, "weekday").agg(F.avg(value).alias("mean"), F.var_samp(value).alias("within"))
    groups = weekdays.groupBy(*keys).agg(F.avg("mean").alias("level"), F.var_samp("mean").alias("between"), F.avg("within").alias("within"))
    kept = F.coalesce(F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("within") / WEEKS, F.col("between"))), F.lit(0.0))
    return weekdays.drop("within").join(groups, keys).select(*keys, "weekday", (F.col("level") + kept * (F.col("mean") - F.col("level"))).alias(value))


def forecast_revenue(ev: DataFrame, start: dt.datetime, as_of: dt.datetime, days: int = 30, coverage: float = 0.8,
                     by: Sequence[str] | None = None) -> DataFrame:
    """Expected purchases and revenue of each group for the ``days`` from ``as_of``, with a range for the revenue.

    Learns from the events between ``start`` and ``as_of``, which must be at least four weeks apart and at
    midnight. The range is as wide as the same share (``coverage``) of past days strayed from the level of their weekday.
    """
    by = keys_or_default(by)
    start, as_of = utc(start), utc(as_of)
    bought = F.col("event_name") == "purchase"
    sums = scope(ev, start, as_of - dt.timedelta(microseconds=1)).groupBy(*by, F.to_date("ts").alias("day")).agg(
        F.count_if(bought).cast("double").alias("purchases"), F.coalesce(F.sum(F.when(bought, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue"))

    def calendar(first: dt.datetime, last: dt.datetime) -> Column:
        return F.explode(F.sequence(F.lit(first.date()), F.lit(last.date()))).alias("day")

    groups, one = sums.select(*by).distinct(), dt.timedelta(days=1)
    past = (groups.select(*by, calendar(start, as_of - one)).join(sums, [*by, "day"], "left").fillna(0.0, ["purchases", "revenue"])
            .withColumns({"weekday": F.weekday("day"), "recent": F.col("day") >= F.lit((as_of - 7 * WEEKS * one).date())}))
    levels = _expected(past, by, "purchases").join(_expected(past, by, "revenue"), [*by, "weekday"])
    strayed = (past.join(levels.select(*by, "weekday", F.col("revenue").alias("level")), [*by, "weekday"]).groupBy(*by)
               .agg(F.percentile(F.col("revenue") - F.col("level"), F.array(F.lit((1 - coverage) / 2), F.lit((1 + coverage) / 2))).alias("strayed"),
                    F.min("revenue").alias("lowest")))
    future = groups.select(*by, calendar(as_of, as_of + (days - 1) * one)).withColumn("weekday", F.weekday("day"))
    low = F.greatest(F.col("revenue") + F.col("strayed")[0], F.col("lowest"))
    return future.join(levels, [*by, "weekday"]).join(strayed, by).select(
        *by, "day", "purchases", "revenue", F.least(low, "revenue").alias("revenue_low"), F.greatest(F.col("revenue") + F.col("strayed")[1], "revenue").alias("revenue_high"))


def predict_churn(ev: DataFrame, as_of: dt.datetime, days: int = 30, by: Sequence[str] | None = None) -> DataFrame:
    """For each visitor seen before ``as_of``, the chance that they stay away for ``days``, and whether they did.

    A logistic regression learns from the same question asked ``days`` earlier, whose answer is known
    at ``as_of``. It looks at the time since a visitor's last event and at the number of days on
    which they came. It is fitted on counts of like visitors, so a rerun gives the same figures.
    """
    keys, as_of = [*keys_or_default(by), "anon_id"], utc(as_of)
    ahead = dt.timedelta(days=days)
    before, earlier = F.col("ts") < F.lit(as_of), F.col("ts") < F.lit(as_of - ahead)
    # Days are counted backwards from as_of, so those before the earlier question are the ones from ``days`` on.
    age = F.floor((F.lit(int(as_of.timestamp()) * 1_000_000 - 1) - F.unix_micros("ts")) / (DAY * 1_000_000))
    visitors = scope(ev, None, as_of + ahead - dt.timedelta(microseconds=1)).groupBy(*keys).agg(
        F.max(F.when(before, F.col("ts"))).alias("last_seen"), F.max(F.when(earlier, F.col("ts"))).alias("seen_earlier"),
        F.max("ts").alias("latest"), F.collect_set(F.when(before, age)).alias("ages"))

    def features(last: str, now: dt.datetime, active: Column) -> dict[str, Column]:
        hours = (F.lit(int(now.timestamp())) - F.unix_micros(last) / 1_000_000) / 3600
        return {"away": hours, "active": active}

    asked = visitors.where("seen_earlier is not null").select(
        (F.col("last_seen") == F.col("seen_earlier")).cast("double").alias("label"),
        *(c.alias(n) for n, c in features("seen_earlier", as_of - ahead, F.size(F.filter("ages", lambda a: a >= days))).items()))
    counts = asked.groupBy("label", F.floor("away").alias("away"), "active").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # One visitor of either kind is assumed, so that a history of one kind, or none, still gives a chance.
    assumed = ev.sparkSession.range(2).select(F.col("id").cast("double").alias("label"), F.lit(24).cast("long").alias("away"), F.lit(1).alias("active"), F.lit(1.0).alias("weight"))
    counts = counts.unionByName(assumed).coalesce(1).sortWithinPartitions("label", "away", "active", "weight")

    vector = VectorAssembler(inputCols=["log_away", "log_active"], outputCol="features")
    logs = {"log_away": F.log1p(F.greatest(F.col("away"), F.lit(0)).cast("double")), "log_active": F.log(F.col("active").cast("double"))}
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(vector.transform(counts.withColumns(logs)))
    known = visitors.where("last_seen is not null").withColumns(features("last_seen", as_of, F.size("ages"))).withColumns(logs)
    return model.transform(vector.transform(known)).select(
        *keys, "last_seen", (F.col("latest") < F.lit(as_of)).alias("churned"), vector_to_array("probability")[1].alias("churn_probability"))
