"""What led to purchases: campaigns that brought the visitor, and banner variants seen before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.functions.time import utc
from clickbeam.operators.reports import MONEY_SUM
from clickbeam.operators.scope import keys_or_default, scope
from clickbeam.operators.sequence import with_last_marker, with_later_sums

CAMPAIGN = ("source", "medium", "campaign")
REVENUE = "coalesce(revenue, 0)"


def either(first: Column, second: Column) -> Column:
    """The first of two texts that is neither null nor ''; else null."""
    return F.when(first != "", first).when(second != "", second)


def campaign_attribution(ev: DataFrame, start: dt.datetime, end: dt.datetime, days: int = 30,
                         by: Sequence[str] | None = None) -> DataFrame:
    """Purchases and revenue credited to the first and the last campaign of the ``days`` before each purchase.

    A touch is any event with a campaign source, the purchase itself included. Purchases
    count from ``start`` to ``end``; touches may lie before. Repeated rows count once.
    """
    by = keys_or_default(by)
    keys, reach = [*by, "anon_id"], F.expr(f"interval {days} days")
    named = {name: F.coalesce(either(F.col("utm")[name], F.col("utm")[f"utm_{name}"]), F.lit("")) for name in CAMPAIGN}
    purchase = (F.col("event_name") == "purchase") & (F.col("ts") >= F.lit(utc(start)))
    rows = (scope(ev, utc(start) - dt.timedelta(days=days), end)
            .select(*keys, "ts", "event_id", purchase.alias("bought"), F.expr(REVENUE).alias("revenue"), F.struct("ts", "event_id", *(v.alias(k) for k, v in named.items())).alias("touch"))
            .where("bought or touch.source != ''"))
    is_touch = F.col("touch.source") != ""
    # Last touch: look back from the purchase. First touch: look ahead from the time at which its touches begin.
    back = with_last_marker(rows, keys, is_touch, "touch", "found", dedupe=True).where("bought")
    last = back.select(*by, "revenue", F.when(is_touch, F.col("touch")).when(F.col("found.ts") >= F.col("ts") - reach, F.col("found")).alias("found"), F.lit(False).alias("is_first"))
    begins = rows.where("bought").withColumns({"ts": F.col("ts") - reach, "event_id": F.concat(F.lit("\0"), "event_id"), "bought": F.lit(True)})
    ahead = with_last_marker(rows.withColumn("bought", F.lit(False)).where(is_touch).unionByName(begins), keys, is_touch & ~F.col("bought"), "touch", "found",
                             dedupe=True, forward=False).where("bought")
    in_time = F.struct("found.ts", "found.event_id") <= F.struct("touch.ts", "touch.event_id")
    first = ahead.select(*by, "revenue", F.when(in_time, F.col("found")).alias("found"), F.lit(True).alias("is_first"))
    credited = first.unionByName(last).select(*by, *(F.coalesce(F.col("found")[c], F.lit("")).alias(c) for c in CAMPAIGN), "revenue", "is_first")
    sums = {name: F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM) for name, chosen in (("first", F.col("is_first")), ("last", ~F.col("is_first")))}
    return credited.groupBy(*by, *CAMPAIGN).agg(
        F.count_if("is_first").alias("first_touch_purchases"), sums["first"].alias("first_touch_revenue"),
        F.count_if(~F.col("is_first")).alias("last_touch_purchases"), sums["last"].alias("last_touch_revenue"))


def experiment_impact(ev: DataFrame, variants: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Visitors of each banner variant who purchased after they first saw the banner, against the control.

    A visitor belongs to the first variant seen. The control is the banner's variant named
    'control'. ``lift`` is the relative gain in percent, ``z_score`` that of a test of two
    proportions; either is null where it is undefined.
    """
    by = keys_or_default(by)
    keys = [*by, "anon_id"]
    props = F.col("props_string")
    seen = (ev.where("event_name = 'banner_impression'")
            .select(*keys, "ts", "event_id", either(F.col("banner_id"), props["banner_id"]).alias("banner"), either(F.col("banner_variant"), props["variant_id"]).alias("variant"))
            .where("banner is not null and variant is not null").groupBy(*keys, "banner").agg(F.min(F.struct("ts", "event_id", "variant")).alias("first"))
            .select(*keys, "first.*", "banner", F.lit(0).alias("purchases"), F.lit(0).cast("decimal(18,4)").alias("revenue")))
    bought = ev.where("event_name = 'purchase'").select(*keys, "ts", "event_id", F.lit(1).alias("purchases"), F.expr(REVENUE).cast("decimal(18,4)").alias("revenue"))
    both = with_later_sums(seen.unionByName(bought, allowMissingColumns=True), keys, {"later": "purchases", "later_revenue": "revenue"}, dedupe=True)
    results = both.where("banner is not null").groupBy(*by, F.col("banner").alias("banner_id"), F.col("variant").alias("variant_id")).agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("later") > 0).alias("converted"), F.sum("later_revenue").cast(MONEY_SUM).alias("revenue"))
    controls = variants.where(F.lower("name") == "control").groupBy("banner_id").agg(F.min("variant_id").alias("variant_id"))
    control = results.join(controls, ["banner_id", "variant_id"]).select(*by, "banner_id", F.col("visitors").alias("m"), F.col("converted").alias("control_converted"))
    here, there = F.col("converted") / F.col("visitors"), F.col("control_converted") / F.col("m")
    both_share = (F.col("converted") + F.col("control_converted")) / (F.col("visitors") + F.col("m"))
    spread = F.sqrt(both_share * (1 - both_share) * (1 / F.col("visitors") + 1 / F.col("m")))
    return results.join(control, [*by, "banner_id"], "left").select(
        *by, "banner_id", "variant_id", "visitors", "converted", (100.0 * F.col("converted") / F.col("visitors")).alias("conversion_rate"), "revenue",
        F.try_divide(100.0 * (here - there), there).alias("lift"), F.try_divide(here - there, spread).alias("z_score"))
