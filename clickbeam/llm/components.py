"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component (``node``, ``component``).

    ``edges`` has the long columns ``a`` and ``b``; direction and repeats don't
    matter, and loops are ignored. Rounds of large-star and small-star steps hang
    every node under smaller neighbours until each component is one star. A round
    moves rows in proportion to the edges, and minima are taken before the shuffle,
    so a node with very many neighbours is no burden.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.toDF("a", "b")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
