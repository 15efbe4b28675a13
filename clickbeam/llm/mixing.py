"""Mixing of sources to target weights by balanced (cube) sampling.

Each document gets an inclusion probability from its source's target. The flight
phase moves the fractional probabilities of three documents at a time along the
direction that changes neither their expected number nor their expected words,
until one of them is 0 or 1. Blocks of documents fly in parallel and leave two or
three undecided documents each; these fly together in the next round. The last
few are landed by the rounding that keeps the words nearest to the target.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.session import checkpoint_root

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and most copies of a document.
SHARE, MOST_COPIES = 1.5, 2
#: Documents that one task balances at a time.
BLOCK_DOCS = 20_000


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """The words to take from each source (``source``, ``source_size``, ``n_docs``, ``target``).

    Weighted shares of the total stop at ``most`` times a source's own words; the
    excess goes to the other sources by weight until none is above. With sources
    sorted by the share at which they fill up, the full ones come first.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    totals = totals.withColumn("most", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("most") / F.col("weight"))
    everything, order = Window.partitionBy(), Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", level)
    # The first source that doesn't fill up sets the level for itself and all later ones.
    common = F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    return totals.select("source", "source_size", "n_docs", F.least("most", F.coalesce(common, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide all but two or three documents, keeping expected documents and words."""
    chance, draws, active = chance.copy(), random.random(len(chance)), []
    for i in range(len(chance)):
        if not 0 < chance[i] < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if move == (0, 0, 0):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chance[j]) / m if m > 0 else chance[j] / -m for j, m in zip(active, move, strict=True) if m)
        down = min(chance[j] / m if m > 0 else (1 - chance[j]) / -m for j, m in zip(active, move, strict=True) if m)
        step = up if draws[i] < down / (up + down) else -down
        for j, m in zip(active, move, strict=True):
            chance[j] += step * m
            chance[j] = round(chance[j]) if abs(chance[j] - round(chance[j])) < 1e-9 else chance[j]
        active = [j for j in active if 0 < chance[j] < 1]
    return chance


def _land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round what is left so that the words stay nearest to their expectation."""
    chance, left = chance.copy(), np.flatnonzero((chance > 0) & (chance < 1))
    if len(left):
        chance[left] = min(product((0.0, 1.0), repeat=len(left)), key=lambda x: (abs((np.array(x) - chance[left]) @ size[left]), abs(sum(x) - chance[left].sum()), x))
    return chance


def _balance(seed: int, blocks: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The task that decides one block of a source; a source's only block is landed too."""

    def balance(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], kind="stable")
        size = rows["size"].to_numpy(float)
        random = np.random.default_rng([seed, blocks, int(key[1]), int(size.sum())])
        chance = _fly(rows["chance"].to_numpy(float), size, random)
        return rows.drop(columns="block").assign(chance=_land(chance, size) if blocks <= 1 else chance)

    return balance


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
                block_docs: int = BLOCK_DOCS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words (runs without ASCII white space; null
    text has none). Returns one row per document row: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target`` (words wanted from its source) and
    ``copies`` (0 to ``most``). Null is a source of its own, sorted last. The same
    input and seed give the same mix; rows with equal id, source and size may
    swap their copies. Sources without words are not taken. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, weights, share, most).checkpoint()
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (sized.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
             .withColumn("whole", F.floor(wanted)).withColumn("chance", wanted - F.floor(wanted)))
    decided, count = None, targets.agg(F.max("n_docs")).first()[0] or 0
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "chance"]
    state = state.select(columns)
    while True:
        blocks = -(-count // max(block_docs, 12))  # each round must leave fewer blocks
        last = blocks <= 1
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(blocks)), F.lit(max(blocks, 1)))
        state = state.withColumn("block", block).groupBy("source", "block").applyInPandas(_balance(seed, blocks), state.select(columns).schema)
        if last:
            result = state if decided is None else decided.unionByName(state)
            return result.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies"))
        state = state.checkpoint()
        done = state.where("chance in (0, 1)")
        decided = done if decided is None else decided.unionByName(done)
        state, count = state.where("chance not in (0, 1)"), 3 * blocks
