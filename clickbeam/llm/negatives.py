"""Hard negatives for training embeddings: other-label rows that score close below a positive.

Anchors and candidates are multiplied tile by tile in 64-bit integers, by Strassen's
seven products. A first pass over the rows finds each anchor's positives, a second one
the negatives in the window of scores below each positive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import column
from clickbeam.llm.tiles import Best, exact_product, merge_best

#: Anchors of one pass over all rows, and those multiplied at once.
BLOCK_ANCHORS, TILE_ANCHORS = 8192, 512
#: Candidates of the first tile of a task and of the largest one. Lists fill in small tiles, so that large ones add little.
FIRST_TILE, LARGEST_TILE = 64, 2048
#: Halvings of each side before the products of quarters are taken directly.
LEVELS = 1


def strassen(a: np.ndarray, b: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """The product of two int64 matrices (modulo 2**64), by seven products of their quarters.

    A side of odd length gets a row or column of zeros.
    """
    if not levels or min(*a.shape, b.shape[1]) < 2:
        return exact_product(a, b)
    rows, columns = a.shape[0], b.shape[1]
    a, b = (np.pad(x, [(0, side % 2) for side in x.shape]) for x in (a, b))
    (a11, a12), (a21, a22) = ([half for half in np.hsplit(x, 2)] for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = ([half for half in np.hsplit(x, 2)] for x in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, levels - 1)
    m2 = strassen(a21 + a22, b11, levels - 1)
    m3 = strassen(a11, b12 - b22, levels - 1)
    m4 = strassen(a22, b21 - b11, levels - 1)
    m5 = strassen(a11 + a12, b22, levels - 1)
    m6 = strassen(a21 - a11, b11 + b12, levels - 1)
    m7 = strassen(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


@dataclass
class Anchors:
    """A block of anchors in the order of their labels; vectors have one width, filled up with zeros."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # scores, and whether there is one

    def tiles(self) -> list[slice]:
        return [slice(i, i + TILE_ANCHORS) for i in range(0, len(self.ids), TILE_ANCHORS)]


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; short ones end in zeros, entries beyond ``width`` are left out."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    full, kept = np.zeros((len(lengths), width), np.int64), places < width
    full[rows[kept], places[kept]] = values[kept]
    return full


def _blocks(anchors: DataFrame, size: int) -> Iterator[Anchors]:
    """Read the anchors one bounded block at a time."""

    def block(rows: list) -> Anchors:
        vectors = _matrix(pa.array([r[2] for r in rows], pa.list_(pa.int64())))
        ids, labels = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        order = np.lexsort((ids, labels))
        return Anchors(ids[order], labels[order], vectors[order])

    rows = []
    for row in anchors.toLocalIterator():
        rows.append(row)
        if len(rows) == size:
            yield block(rows)
            rows = []
    if rows:
        yield block(rows)


def _tiles(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Candidates in tiles that grow: ids, labels and vectors (a column each).

    Components that no anchor has don't change a score.
    """
    size = FIRST_TILE
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            tile = batch.slice(start, size)
            start, size = start + size, min(2 * size, LARGEST_TILE)
            yield column(tile, "vec_id").to_numpy(), column(tile, "label").to_numpy(), _matrix(column(tile, "vector"), width).T


def _entries(lists: list[tuple[int, int, Best]]) -> Iterator[pa.RecordBatch]:
    """All entries of lists, each given with its first anchor and the number of its positive."""
    for first, positive, best in lists:
        rows, scores, ids = best.entries()
        yield pa.RecordBatch.from_pydict({"anchor": rows + first, "positive": np.full(len(rows), positive), "score": scores, "id": ids})


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Find hard negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; ``anchors`` is a
    condition on them. A component x counts as floor(scale * x), a score is the integer
    inner product with the anchor, and equal scores are ordered by ``vec_id``. An
    anchor's positives are its first rows of the same label; their negatives are the
    first rows of other labels with ``low`` to ``high`` percent of the positive's score.

    Rows with a null id or label, or with a null or not finite component or no vector,
    take no part. Vectors of different lengths are filled up with zeros. A row with the
    anchor's own id isn't its positive. Repeated anchors have one result for each row.
    Other columns are ignored. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; no rows if there are no anchors.

    Anchors are searched in blocks of bounded size, each in two passes over all rows.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))

    def whole(chosen: DataFrame) -> DataFrame:
        return chosen.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))

    def find_positives(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value
            found = [(part, Best(len(own.ids[part]), positives)) for part in own.tiles()]
            for ids, labels, vectors in _tiles(batches, own.vectors.shape[1]):
                for part, best in found:
                    like = np.isin(labels, own.labels[part])
                    scores = strassen(own.vectors[part], vectors[:, like])
                    best.add(scores, ids[like], (own.labels[part, None] == labels[like]) & (own.ids[part, None] != ids[like]))
            yield from _entries([(part.start, 0, best) for part, best in found])
        return run

    def find_negatives(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value
            found = [(part, [Best(len(own.ids[part]), negatives) for _ in own.positives]) for part in own.tiles()]
            for ids, labels, vectors in _tiles(batches, own.vectors.shape[1]):
                for part, lists in found:
                    scores, other = strassen(own.vectors[part], vectors), own.labels[part, None] != labels
                    for (score, known), best in zip(own.positives, lists, strict=True):
                        limit = score[part, None]  # at least low and at most high percent, in whole numbers
                        inside = (scores >= -(-limit * low // 100)) & (scores <= limit * high // 100)
                        best.add(scores, ids, other & known[part, None] & inside)
            yield from _entries([(part.start, number, best) for part, lists in found for number, best in enumerate(lists)])
        return run

    kind = "anchor long, positive long, score long, id long"
    ids = "anchor_id long, positive_id long, positive_score long"
    result = spark.createDataFrame([], f"anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in _blocks(whole(usable.where(anchors)), block_anchors):
        first = whole(usable).mapInArrow(find_positives(spark.sparkContext.broadcast(block)), kind)
        best = merge_best(first, ["anchor"], positives, "score", "id").toPandas()  # a few rows for each anchor of the block
        for rank in range(1, positives + 1):
            mine, score, known = best[best["rank"] == rank], np.zeros(len(block.ids), np.int64), np.zeros(len(block.ids), bool)
            score[mine["anchor"]], known[mine["anchor"]] = mine["score"], True
            block.positives.append((score, known))
        second = whole(usable).mapInArrow(find_negatives(spark.sparkContext.broadcast(block)), kind)
        best["anchor_id"] = block.ids[best["anchor"]]
        names = spark.createDataFrame(pa.table({
            "anchor": best["anchor"], "positive": best["rank"].astype("int64") - 1, "anchor_id": best["anchor_id"],
            "positive_id": best["id"], "positive_score": best["score"]}))
        merged = merge_best(second, ["anchor", "positive"], negatives, "score", "id").join(names, ["anchor", "positive"])
        result = result.union(merged.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
