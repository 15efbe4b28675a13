"""Exact products of integer tiles, and the best entries of many ranked lists.

Scores are 64-bit integers throughout. Lists are kept as small arrays that tasks fill
tile by tile and Spark merges.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Whole numbers below this are exact in float64.
EXACT = 1 << 53
#: The score of an empty place in a list, and the id that stands for none.
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Parts in which the lists of many tasks are merged first.
MERGE_PARTS = 64


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices: by BLAS if no partial sum can reach 2**53, else in integers."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    if np.abs(x).sum(axis=1).max(initial=0) * np.abs(y).max(initial=0) < EXACT:
        return (x @ y).astype(np.int64)
    return a @ b


class Best:
    """The first ``k`` entries of each of many lists, by falling score, then rising id."""

    def __init__(self, lists: int, k: int):
        self.scores, self.ids = np.full((lists, k), NO_SCORE), np.full((lists, k), NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer a tile: a row for each list, a column for each id; only ``allowed`` entries count."""
        last, last_id = self.scores[:, -1:], self.ids[:, -1:]
        rows, places = np.nonzero(allowed & ((scores > last) | ((scores == last) & (ids < last_id))))
        if not len(rows):
            return
        k, touched = self.scores.shape[1], np.unique(rows)
        lists = np.concatenate([np.repeat(touched, k), rows])
        values = np.concatenate([self.scores[touched].ravel(), scores[rows, places]])
        names = np.concatenate([self.ids[touched].ravel(), ids[places]])
        order = np.lexsort((names, ~values, lists))  # ~x falls as x rises, without overflow
        first = order[np.searchsorted(lists[order], touched)[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = values[first], names[first]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List numbers, scores and ids of all entries."""
        rows, places = np.nonzero(self.scores != NO_SCORE)
        return rows, self.scores[rows, places], self.ids[rows, places]


def merge_best(found: DataFrame, lists: list[str], k: int, score: str, name: str) -> DataFrame:
    """Merge the lists of all tasks and number their first ``k`` entries in ``rank``.

    Parts of each list are merged first, so no task reads what all tasks found for one list.
    """
    order = [F.col(score).desc(), F.col(name).asc_nulls_last()]
    parted = found.withColumn("_part", F.spark_partition_id() % MERGE_PARTS)
    some = parted.withColumn("rank", F.row_number().over(Window.partitionBy(*lists, "_part").orderBy(*order))).where(F.col("rank") <= k)
    return some.drop("_part").withColumn("rank", F.row_number().over(Window.partitionBy(*lists).orderBy(*order))).where(F.col("rank") <= k)
