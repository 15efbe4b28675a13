"""Commerce reports from the cart, checkout and purchase events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.operators.reports import MONEY_SUM
from clickbeam.operators.scope import keys_or_default

CART_EVENTS = ("add_to_cart", "remove_from_cart", "begin_checkout", "purchase")


#: What a cart or order in the ``products`` property says of each product.
PRODUCT_LIST = "array<struct<id string, product_id string, name string, price decimal(18,4), quantity bigint>>"


def product_lines(ev: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per product that a cart, checkout or purchase event names.

    Checkouts and purchases of several products have no ``product_id`` but list
    the products in a property. Such a line has a quantity of 1 unless stated, and
    its revenue is price times quantity. ``is_first`` is false where the same event
    has named the product before.
    """
    own = F.array(F.struct("product_id", "product_name", "quantity", F.col("revenue").cast(MONEY_SUM).alias("revenue")))
    units = lambda x: F.coalesce(F.when(x["quantity"] > 0, x["quantity"]), F.lit(1).cast("long"))
    listed = F.transform(F.from_json(F.col("props_string")["products"], PRODUCT_LIST), lambda x: F.struct(
        F.coalesce(x["id"], x["product_id"]).alias("product_id"), x["name"].alias("product_name"),
        units(x).alias("quantity"), (x["price"] * units(x)).cast(MONEY_SUM).alias("revenue")))
    rows = (ev.where(F.col("event_name").isin(list(CART_EVENTS)))
            .select(*by, "event_name", "event_id", "ts",
                    F.when(F.col("product_id").isNotNull(), own).otherwise(listed).alias("lines")))
    lines = rows.select("*", F.posexplode("lines").alias("place", "line"))
    is_first = F.array_position(F.col("lines")["product_id"], F.col("line")["product_id"]) == F.col("place") + 1
    return (lines.select(*by, "event_name", "event_id", "ts", "line.*", is_first.alias("is_first"))
            .where(F.col("product_id").isNotNull()))


def product_performance(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per product: cart adds and removals, checkouts, purchases, units, revenue, conversion.

    The product name is the one on the product's latest event (by ts, event_id);
    revenue and units count purchase events only.
    """
    by = keys_or_default(by)
    rows = product_lines(ev, by)
    name = F.col("event_name")
    purchase = name == "purchase"
    out = rows.groupBy(*by, "product_id").agg(
        F.max(F.struct("ts", "event_id", "product_name")).alias("_latest"),
        F.count_if((name == "add_to_cart") & F.col("is_first")).alias("add_to_cart"),
        F.count_if((name == "remove_from_cart") & F.col("is_first")).alias("remove_from_cart"),
        F.count_if((name == "begin_checkout") & F.col("is_first")).alias("begin_checkout"),
        F.count_if(purchase & F.col("is_first")).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return out.select(
        *by, "product_id", F.col("_latest.product_name").alias("product_name"), "add_to_cart",
        "remove_from_cart", "begin_checkout", "purchases", "units", "revenue",
        F.when(F.col("add_to_cart") > 0, F.lit(100.0) * F.col("purchases") / F.col("add_to_cart"))
        .alias("cart_to_purchase_rate"))


def cart_abandonment(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Per day of session start: sessions with a cart, those without a purchase, the
    abandonment rate and the cart revenue left behind, without removed products."""
    by = keys_or_default(by)
    per_session = ev.groupBy(*by, "session_id").agg(
        F.min("ts").alias("started_at"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("adds"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.sum(F.when(F.col("event_name") == "add_to_cart", F.col("revenue"))
              .when(F.col("event_name") == "remove_from_cart", -F.col("revenue"))).alias("cart_value"))
    carts = per_session.where(F.col("adds") > 0)
    abandoned = F.col("purchases") == 0
    out = carts.groupBy(*by, F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned_sessions"),
        F.coalesce(F.sum(F.when(abandoned & (F.col("cart_value") > 0), F.col("cart_value"))), F.lit(0)).cast(MONEY_SUM)
        .alias("abandoned_value"))
    return out.withColumn("abandonment_rate",
                          F.lit(100.0) * F.col("abandoned_sessions") / F.col("cart_sessions"))


def event_definitions(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Catalogue of event names: first and last seen, count and the property keys used.

    Keys are collected after a first aggregation to distinct (name, key)
    pairs, so each name's key list is bounded by the keys actually sent.
    """
    by = keys_or_default(by)
    names = ev.groupBy(*by, "event_name").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"))
    keys = ev.select(*by, "event_name", F.explode(F.array_union(
        F.array_union(F.map_keys("props_string"), F.map_keys("props_number")),
        F.map_keys("props_bool"))).alias("key")).distinct()
    key_lists = keys.groupBy(*by, "event_name").agg(
        F.array_sort(F.collect_list("key")).alias("property_keys"))
    return names.join(key_lists, [*by, "event_name"], "left").withColumn(
        "property_keys", F.coalesce("property_keys", F.array().cast("array<string>")))


VITALS = ("lcp", "fid", "cls", "ttfb", "fcp")


def web_vitals_summary(ev: DataFrame, accuracy: int = 10_000,
                       by: Sequence[str] | None = None) -> DataFrame:
    """Median and 75th percentile of each web vital per (group, path, device type).

    Percentiles are approximate (``percentile_approx`` with the given
    accuracy), so memory per group stays bounded however many samples a
    page collects.
    """
    by = keys_or_default(by)
    rows = ev.where(F.col("event_name") == "web_vitals")
    device = F.when(F.col("ua_device_type") == "", F.lit("unknown")).otherwise(F.col("ua_device_type"))
    aggs = [F.count(F.lit(1)).alias("samples")]
    for v in VITALS:
        q = F.percentile_approx(v, [0.5, 0.75], accuracy)
        aggs += [q.alias(f"_{v}")]
    out = rows.groupBy(*by, "path", device.alias("device_type")).agg(*aggs)
    cols = [*by, "path", "device_type", "samples"]
    for v in VITALS:
        cols += [F.col(f"_{v}")[0].alias(f"{v}_p50"), F.col(f"_{v}")[1].alias(f"{v}_p75")]
    return out.select(*cols)


def customer_value(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Purchases, refunds and net revenue of each customer per currency, over all their browsers.

    A browser belongs to its latest user id, or else is a customer of its own.
    Refunds are purchase events with negative revenue. Repeated rows count once.
    """
    by = keys_or_default(by)
    keys, revenue = [*by, "anon_id"], F.coalesce("revenue", F.lit(0))
    owners = ev.groupBy(*keys).agg(F.max(F.when(F.col("user_id") != "", F.struct("ts", "event_id", "user_id")))["user_id"].alias("user_id"))
    currency = F.upper(F.trim("currency"))
    orders = ev.where(F.col("event_name") == "purchase").select(
        *keys, "event_id", "ts", revenue.alias("revenue"), F.when(currency != "", currency).otherwise("USD").alias("currency")).dropDuplicates(["event_id"])
    refund = F.col("revenue") < 0
    per_browser = orders.groupBy(*keys, "currency").agg(
        F.count_if(~refund).alias("purchases"), F.count_if(refund).alias("refunds"),
        F.sum(F.when(~refund, F.col("revenue"))).alias("gross"), F.sum(F.when(refund, -F.col("revenue"))).alias("refunded"),
        F.min(F.when(~refund, F.col("ts"))).alias("first_purchase_at"), F.max(F.when(~refund, F.col("ts"))).alias("last_purchase_at"))
    customer = [*by, F.coalesce("user_id", "anon_id").alias("customer_id"), F.col("user_id").isNotNull().alias("identified"), "currency"]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")
    return per_browser.join(owners, keys).groupBy(*customer).agg(
        F.sum("purchases").alias("purchases"), F.sum("refunds").alias("refunds"), total("gross").alias("gross_revenue"), total("refunded").alias("refunded"),
        (total("gross") - total("refunded")).cast("decimal(38,4)").alias("lifetime_value"),
        F.min("first_purchase_at").alias("first_purchase_at"), F.max("last_purchase_at").alias("last_purchase_at"))
