"""Ranked lexical search: the best documents for each of many texts, by shared terms.

A task multiplies tiles of item term counts with tiles of document impacts, over the
terms that both hold. All scores are whole numbers, exact in float64.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import ALPHANUMERIC, LOWER, Piece, Words, column, owners, pieces
from clickbeam.llm.tiles import NO_ID, Best, exact_product, merge_best

#: Text characters of the items that are searched in one pass over the documents.
BLOCK_CHARS = 2_000_000
#: Sides of a tile: items, documents and terms.
TILE_ITEMS, TILE_DOCS, TILE_TERMS = 256, 512, 4096
#: Bytes of document text that are scanned at once.
SCAN_BYTES = 1 << 20


def _terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a piece, and for each text its first term's number."""
    piece.data = LOWER[piece.data]
    words = Words(piece, ALPHANUMERIC)
    return words.hashes(piece.data), words.offsets


def _counted(rows: np.ndarray, terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of row and term once, in order, with the times that it occurs."""
    pairs, times = np.unique(rows * n_terms + terms, return_counts=True)
    return pairs // max(n_terms, 1), pairs % max(n_terms, 1), times


@dataclass
class Items:
    """A block of items: ids, vocabulary (sorted hashes), and (item, term, times) in order of items."""

    names: list
    vocabulary: np.ndarray
    items: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0

    def known(self, piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each document, and (document, term, times) for the terms of the vocabulary."""
        hashes, offsets = _terms(piece)
        places = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        hit = self.vocabulary[places] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        return np.diff(offsets), *_counted(owners(offsets)[hit], places[hit], len(self.vocabulary))


def _blocks(items: DataFrame, block_chars: int) -> Iterator[Items]:
    """Read the items one bounded block at a time."""

    def block(rows: list) -> Items:
        owner, hashes, done = [], [], 0
        for piece in pieces([pa.RecordBatch.from_pydict({"text": pa.array([r[1] for r in rows], pa.string())})]):
            found, offsets = _terms(piece)
            owner.append(owners(offsets) + done)
            hashes.append(found)
            done += len(piece)
        vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        return Items([r[0] for r in rows], vocabulary, *_counted(np.concatenate(owner), terms, len(vocabulary)))

    rows, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        rows.append(row)
        size += len(row[1]) + 1
        if size >= block_chars:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def _dense(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    full = np.zeros(shape, np.int64)
    full[rows, columns] = values
    return full


def _scores(own: Items, items: slice, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of a tile of items for a tile of documents, summed over tiles of the terms that both hold."""
    first, last = np.searchsorted(own.items, [items.start, items.stop])
    own_terms, n_items = own.terms[first:last], min(items.stop, len(own.names)) - items.start
    shared = np.intersect1d(own_terms, terms)
    scores = np.zeros((n_items, n_docs), np.int64)
    for start in range(0, len(shared), TILE_TERMS):
        some = shared[start:start + TILE_TERMS]
        left, right = np.isin(own_terms, some), np.isin(terms, some)
        counts = _dense(own.items[first:last][left] - items.start, np.searchsorted(some, own_terms[left]), own.times[first:last][left], (n_items, len(some)))
        scores += exact_product(counts, _dense(np.searchsorted(some, terms[right]), docs[right], impacts[right], (len(some), n_docs)))
    return scores


def rank_documents(items: DataFrame, docs: DataFrame, top: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the ``top`` documents for each item by the terms that they share.

    Terms are runs of digits, letters and non-ASCII characters, without regard to the
    case of A-Z. With N documents that have terms and L terms in all, a term that df
    documents hold weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). A document of n
    terms has m = 25 + 75nN div L, and scores w * (10**9 * tf div (1000 * tf + 8m)) for
    each time that an item names a term which it holds tf times.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` (a whole number) and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank``, ``doc_id`` and ``score`` of documents with
    a score above 0. Equal scores are ordered by ``doc_id``, those without one last. Null
    texts have no terms. Repeated documents and repeated items each count as rows.

    Items are searched in blocks of bounded size, each in two passes over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def count(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value
            held, n_docs, n_terms = np.zeros(len(own.vocabulary), np.int64), 0, 0
            for piece in pieces(batches, limit=SCAN_BYTES):
                lengths, _, terms, _ = own.known(piece)
                held += np.bincount(terms, minlength=len(held))
                n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + int(lengths.sum())
            seen = np.flatnonzero(held)
            yield pa.RecordBatch.from_pydict({"term": np.append(seen, [-1, -2]), "n": np.append(held[seen], [n_docs, n_terms])})
        return run

    def search(block, number: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value
            tiles = [slice(i, i + TILE_ITEMS) for i in range(0, len(own.names), TILE_ITEMS)]
            found = [Best(len(own.names[tile]), top) for tile in tiles]
            for piece in pieces(batches, limit=SCAN_BYTES):
                lengths, rows, terms, times = own.known(piece)
                ids = column(piece.batch, "doc_id").fill_null(int(NO_ID)).to_numpy()
                middle = 25 + 75 * lengths * own.n_docs // max(own.n_terms, 1)
                impacts = own.weights[terms] * (10**9 * times // (1000 * times + 8 * middle[rows]))
                for start in range(0, len(piece), TILE_DOCS):
                    part = slice(*np.searchsorted(rows, [start, start + TILE_DOCS]))
                    some = ids[start:start + TILE_DOCS]
                    for tile, best in zip(tiles, found, strict=True):
                        scores = _scores(own, tile, terms[part], rows[part] - start, impacts[part], len(some))
                        best.add(scores, some, scores > 0)
            for tile, best in zip(tiles, found, strict=True):
                rows, scores, ids = best.entries()
                yield pa.RecordBatch.from_pydict({"block": np.full(len(rows), number), "item": rows + tile.start, "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores})
        return run

    result = spark.createDataFrame([], items.select("item_id").schema).selectExpr("item_id", "0 rank", "0L doc_id", "0L score")
    for number, block in enumerate(_blocks(items, block_chars)):
        counts = texts.mapInArrow(count(spark.sparkContext.broadcast(block)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        known = {row.term: row.n for row in counts.collect()}  # one row for each term of the block
        block.n_docs, block.n_terms = known.pop(-1, 0), known.pop(-2, 0)
        block.weights = np.array([math.floor(1000 * math.log((2 * block.n_docs + 2) / (2 * known.get(i, 0) + 1))) for i in range(len(block.vocabulary))], np.int64)
        found = texts.mapInArrow(search(spark.sparkContext.broadcast(block), number), "block long, item long, doc_id long, score long")
        names = spark.createDataFrame(list(enumerate(block.names)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        result = result.union(merge_best(found, ["block", "item"], top, "score", "doc_id").join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
