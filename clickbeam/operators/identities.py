"""Which browsers belong to one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.operators.scope import keys_or_default
from clickbeam.session import checkpoint_root


def lowest_connected(links: DataFrame) -> DataFrame:
    """For each node of the links (``a``, ``b``), the lowest node it is connected to (``node``, ``lowest``).

    Nodes may have any type with an order. Each round hangs all neighbours of a node below
    the lowest of them, so chains of any length need few rounds, and minima are
    taken before rows move, so a node with very many links is no burden.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        parents = hung.groupBy("a").agg(F.min("b").alias("low"))
        siblings = hung.join(parents, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = siblings.unionByName(parents.toDF("a", "b")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("lowest")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("lowest")).distinct())
        before = now


def stitch_identities(ev: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """One row per browser with the person it belongs to.

    Browsers of a group that share a user id or an email, ever, are one person, also through
    others. Null and '' link nothing. ``person_id`` is the person's lowest ``anon_id``.
    """
    by = keys_or_default(by)
    marks = F.array(F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("mark")),
                    F.struct(F.lit("email").alias("kind"), F.col("user_props")["email"].alias("mark")), F.struct(F.lit("").alias("kind"), F.lit("").alias("mark")))
    # Events shrink to the distinct marks of each browser; the mark '' lists browsers without any.
    seen = (ev.select(*by, "anon_id", F.inline(marks)).where("mark != '' or kind = ''").distinct()
            .withColumn("browser", F.struct(*by, "anon_id")))
    checkpoint_root(ev.sparkSession)
    seen = seen.checkpoint()
    marked = seen.where("kind != ''")
    shared = marked.groupBy(*by, "kind", "mark").agg(F.min("browser").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = marked.join(shared, [*by, "kind", "mark"]).select(F.col("browser").alias("a"), "b")
    people = lowest_connected(links).select(F.col("node").alias("browser"), F.col("lowest.anon_id").alias("_lowest"))
    owned = seen.join(people, "browser", "left").withColumn("person_id", F.coalesce("_lowest", "anon_id"))
    totals = owned.groupBy(*by, "person_id").agg(F.count_if(F.col("kind") == "").alias("browsers"),
                                                 F.count_distinct(F.when(F.col("kind") == "user", F.col("mark"))).alias("user_ids"))
    return owned.where("kind = ''").select(*by, "anon_id", "person_id").join(totals, [*by, "person_id"]).select(*by, "anon_id", "person_id", "browsers", "user_ids")
