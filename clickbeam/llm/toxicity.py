"""Severity of abusive language by cumulative-link ordinal regression.

A document's features are its distinct words and word beginnings. One weight per
feature serves all grades: a document's weights add up to a score, and ordered
thresholds on that score separate the grades.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import ALPHANUMERIC, LOWER, Piece, RangeHash, Words, byte_values, column, mixed, pieces, whole_rows
from clickbeam.session import checkpoint_root

#: Labelled documents that the model is fitted on at most, and the features it keeps.
SAMPLE_DOCS, MODEL_FEATURES = 10_000, 2_000
#: Bytes of the word beginnings that are features.
BEGINNINGS = (5, 6, 7, 8)
#: A feature must be in so many toxic documents of the sample.
LEAST_DOCS = 4
#: Standard deviations by which these must exceed chance. Among 100,000 features, none does so by accident.
LEAST_SURPRISE = 5


@dataclass
class SeverityModel:
    """Sorted feature hashes with their weights, and ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of more than grade 0, 1 and so on."""
        return _logistic(scores[:, None] - self.thresholds)


def _features(piece: Piece, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Document rows and hashes of their distinct features, of the known ones if given."""
    data = LOWER[piece.data]
    words, hashes = Words(piece, ALPHANUMERIC), RangeHash(byte_values(data))
    rows, found, filled = [], [], None
    if known is not None:
        filled = np.zeros(1 << 20, dtype=bool)
        filled[known >> np.uint64(44)] = True
    owner = np.repeat(np.arange(len(piece)), np.diff(words.offsets))
    for size in (0, *BEGINNINGS):
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        values = hashes(starts, starts + size if size else words.ends[longer])
        values = mixed(values + np.uint64(size))
        near = slice(None) if filled is None else filled[values >> np.uint64(44)]
        rows.append(owner[longer][near])
        found.append(values[near])
    rows, found = np.concatenate(rows), np.concatenate(found)
    if known is not None:
        exact = np.isin(found, known)
        rows, found = rows[exact], found[exact]
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    first = np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))[:len(rows)]
    return rows[first], found[first]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, rounds: int = 400, shrink: float = 5e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by gradient steps with adapted length."""
    n, top = len(grades), int(grades.max(initial=1))
    shares = np.clip([np.mean(grades <= k) for k in range(top)], 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(shares / (1 - shares)) + 1e-3 * np.arange(top))
    state = np.concatenate([np.zeros(width), thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        gaps = np.exp(state[width + 1:])
        cuts = np.concatenate([[-np.inf], state[width] + np.append(0, np.cumsum(gaps)), [np.inf]])
        scores = np.bincount(rows, state[:width][columns], n)
        high, low = _logistic(cuts[grades + 1] - scores), _logistic(cuts[grades] - scores)
        by_score = (1 - high - low) / n
        likely = np.maximum(high - low, 1e-9) * n
        by_cut = np.bincount(grades + 1, -high * (1 - high) / likely, top + 2) + np.bincount(grades, low * (1 - low) / likely, top + 2)
        by_cut = by_cut[1:top + 1]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, by_score[rows], width) + shrink * state[:width], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return state[:width], state[width] + np.append(0, np.cumsum(np.exp(state[width + 1:])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, model_features: int = MODEL_FEATURES) -> SeverityModel:
    """Fit the model on at most ``sample_docs`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored). Toxic
    documents with more than the median number of tell-tale features get grade 2,
    the others 1. Without toxic labels the model calls nothing toxic.
    """
    checkpoint_root(docs.sparkSession)
    sample = (labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic is not null")
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_docs))

    def listed_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, found = _features(piece)
            ends = np.searchsorted(rows, np.arange(len(piece) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([column(piece.batch, "id"), column(piece.batch, "toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                                             ["id", "toxic", "features"])

    # The sample has a fixed number of narrow rows, so every task can hold it.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
    known = texts.mapInArrow(listed_features, texts.select("id", "toxic", F.expr("cast(array() as array<long>)").alias("features")).schema).checkpoint()
    n_toxic, n_docs = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not n_toxic or n_toxic == n_docs:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0 if not n_toxic else -50.0]))
    share = n_toxic / n_docs
    counted = known.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
    surprise = (F.col("bad") - F.col("all") * share) / F.sqrt(F.col("all") * share * (1 - share))
    chosen = (counted.where(F.col("bad") >= LEAST_DOCS).withColumn("surprise", surprise).where(F.col("surprise") > LEAST_SURPRISE)
              .orderBy(F.desc("surprise"), "feature").limit(model_features).select("feature").toPandas()["feature"].to_numpy(np.int64))
    chosen = np.sort(chosen.view(np.uint64))
    wanted = F.array(*(F.lit(int(x)) for x in chosen.view(np.int64))) if len(chosen) else F.expr("cast(array() as array<long>)")
    sparse = known.select("id", "toxic", F.array_intersect("features", wanted).alias("features")).orderBy("id").toPandas()
    counts = sparse["features"].map(len).to_numpy()
    flat = np.concatenate([np.asarray(x, np.int64) for x in sparse["features"]]).view(np.uint64)
    toxic = sparse["toxic"].to_numpy() > 0
    telling = counts[toxic & (counts > 0)]
    grades = toxic.astype(np.int64) + (toxic & (counts > (np.median(telling) if len(telling) else 0)))
    weights, thresholds = _fit(np.repeat(np.arange(len(counts)), counts), np.searchsorted(chosen, flat), grades, len(chosen))
    return SeverityModel(chosen, weights, thresholds)


def score_toxicity(docs: DataFrame, model: SeverityModel, threshold: float = 0.5) -> DataFrame:
    """Grade whole texts.

    Returns one row per document row: ``document`` (that row), ``severity`` (the
    expected grade), ``toxic_chance`` (of a grade above 0) and ``toxic`` (a chance
    of at least ``threshold``). Null or empty text has no features, so it gets the
    model's lowest severity.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows, found = _features(piece, model.features)
            scores = np.bincount(rows, model.weights[np.searchsorted(model.features, found)], len(piece)) if len(rows) else np.zeros(len(piece))
            chances = model.chances(scores)
            yield pa.RecordBatch.from_arrays([column(piece.batch, "document"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]), pa.array(chances[:, 0] >= threshold)],
                                             ["document", "severity", "toxic_chance", "toxic"])

    rows = whole_rows(docs)
    schema = rows.select("document", F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic_chance"), F.lit(False).alias("toxic")).schema
    return rows.mapInArrow(run, schema)
