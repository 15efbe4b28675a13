"""Similarity join of texts by Jaccard similarity of word n-grams.

Texts with the same n-grams count as one. MinHash bands bring similar texts into
families; within a family, pairs are compared MinHash value by value and dropped
as soon as the values seen make it too unlikely that they reach the threshold.
What is left is verified on the n-grams themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.components import connected_components
from clickbeam.llm.textscan import Piece, RangeHash, Words, column, mixed, owners, pieces
from clickbeam.session import checkpoint_root

#: Words of an n-gram, and least similarity of a link.
GRAM_WORDS, SIMILARITY = 5, 0.8
#: A text has BANDS * BAND_VALUES MinHash values. Texts at the threshold share a band with a chance of 0.99993.
BANDS, BAND_VALUES = 24, 5
#: A pair is dropped once the chance that it reaches the threshold is below this.
TOLERANCE = 1e-6
#: Texts that are compared with as many others in one step.
BLOCK_TEXTS = 500

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)


def _grams(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's n-grams and their offsets; a shorter text is one n-gram."""
    words = Words(piece)
    running, counts = RangeHash(words.hashes(piece.data)), np.diff(words.offsets)
    sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = np.append(0, np.cumsum(sizes))
    rows = owners(offsets)
    starts = np.arange(offsets[-1]) + (words.offsets[:-1] - offsets[:-1])[rows]
    return running(starts, np.minimum(starts + size, words.offsets[1:][rows])), offsets


def _distinct(grams: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of each document."""
    rows = owners(offsets)
    order = np.lexsort((grams, rows))
    grams = grams[order]
    first = np.append(True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1]))[:len(grams)]
    return grams[first], np.append(0, np.cumsum(first))[offsets]


def _contents(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each set of n-grams."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    return mixed(np.diff(sums[offsets]) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _minhashes(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values (a row for each) of documents that all have n-grams."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(short * factor + shift, offsets[:-1]) for factor, shift in zip(_FACTORS, _SHIFTS, strict=True)])


@cache
def _least_matches(similarity: float, tolerance: float) -> list[tuple[int, int]]:
    """After so many values, the matches that a pair needs to stay.

    With a uniform prior, the similarity of a pair with m matches in n values
    exceeds t with the chance that n + 1 throws of chance t succeed m times at most.
    """
    steps = []
    for n in range(BANDS, BANDS * BAND_VALUES + 1, BANDS):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _links(rows: pd.DataFrame, same: bool, half: np.ndarray, similarity: float) -> pd.DataFrame:
    """Links of one pair of blocks: for each text, the copies it is linked to and the first text of its group."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["grams"]]
    offsets = np.append(0, np.cumsum([len(x) for x in sets]))
    flat = np.concatenate(sets)
    values = _minhashes(flat, offsets).T
    _, flat = np.unique(flat, return_inverse=True)
    sizes, marks = np.diff(offsets), np.zeros(int(flat.max()) + 1, dtype=np.int64)
    copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
    group = np.arange(len(rows))
    for i in range(len(rows)) if same else np.flatnonzero(~half):
        others = np.arange(i + 1, len(rows)) if same else np.flatnonzero(half)
        matches, seen = np.zeros(len(others), np.int64), 0
        for n, least in _least_matches(similarity, TOLERANCE):
            matches += (values[others, seen:n] == values[i, seen:n]).sum(axis=1)
            others, matches, seen = others[matches >= least], matches[matches >= least], n
        if not len(others):
            continue
        counts = sizes[others]
        ends = np.cumsum(counts)
        marks[flat[offsets[i]:offsets[i + 1]]] = 1
        common = np.add.reduceat(marks[flat[np.arange(ends[-1]) + np.repeat(offsets[others] - (ends - counts), counts)]], ends - counts)
        marks[flat[offsets[i]:offsets[i + 1]]] = 0
        others = others[common >= similarity * (counts + sizes[i] - common) - 1e-9]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        joined = np.unique(group[np.append(others, i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    found = links > 0
    contents = rows["content"].to_numpy()
    return pd.DataFrame({"content": contents[found], "other": contents[group[found]], "links": links[found]})


def join_similar(docs: DataFrame, gram_words: int = GRAM_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Link all documents whose sets of word n-grams have at least the given Jaccard similarity.

    Returns one row per document row: ``doc_id``, ``class_id`` (the smallest id among
    all documents that links connect with it, itself included) and ``n_links`` (how
    many other documents it is linked to, copies included). Words are separated by
    ASCII white space; a text of fewer words is one n-gram. Null texts and texts
    without words have no links. Repeated rows are copies of each other. Other
    columns are ignored.

    Candidates come from MinHash bands, so a pair just at the threshold may be
    missed with a chance of 7 in 100,000; more similar ones less. A family of n
    different texts is compared in blocks, which takes time but no rows in
    proportion to its pairs.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, offsets = _grams(piece, gram_words)
            full = np.diff(offsets) > 0
            contents = pa.array(_contents(*_distinct(grams, offsets)), mask=~full)
            keys = np.zeros((len(piece), BANDS), np.int64)
            if full.any():
                values = _minhashes(grams, np.append(offsets[:-1][full], offsets[-1])).astype(np.uint64)
                for band in range(BANDS):
                    key = np.full(full.sum(), band, np.uint64)
                    for value in values[band * BAND_VALUES:(band + 1) * BAND_VALUES]:
                        key = mixed(key ^ value)
                    keys[full, band] = key.view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(piece) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([column(piece.batch, "doc_id"), contents, lists], ["doc_id", "content", "bands"])

    hashed = docs.mapInArrow(bands, "doc_id long, content long, bands array<long>").checkpoint()
    contents = hashed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    buckets = contents.select("content", F.explode("bands").alias("band"))
    firsts = buckets.groupBy("band").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    families = connected_components(buckets.join(firsts, "band").select(F.col("content").alias("a"), F.col("first").alias("b")))

    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("n_texts"))
    members = (families.join(sizes, "component").withColumnRenamed("node", "content").join(contents.drop("bands"), "content")
               .withColumn("blocks", F.ceil(F.col("n_texts") / BLOCK_TEXTS).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")).checkpoint())

    def gram_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, offsets = _distinct(*_grams(piece, gram_words))
            # Another text may go by the same id.
            own = np.flatnonzero(_contents(grams, offsets) == column(piece.batch, "content").to_numpy())
            sets = pa.array([grams[offsets[i]:offsets[i + 1]].tobytes() for i in own], pa.binary())
            yield pa.RecordBatch.from_arrays([*(column(piece.batch, x).take(pa.array(own)) for x in kept), sets], [*kept, "grams"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"content": [], "other": [], "links": []}, dtype=np.int64)]
        for (_, low, high), unit in rows.groupby(["component", "low", "high"], sort=True):
            unit = unit.drop_duplicates("content").sort_values("content", ignore_index=True)
            if len(unit) > 1:
                found.append(_links(unit, low == high, (unit["block"] == high).to_numpy(), similarity))
        return pd.concat(found, ignore_index=True)

    kept = ["component", "content", "copies", "block", "blocks"]
    texts = docs.withColumn("id", F.coalesce("doc_id", F.lit(-1))).drop("doc_id").join(members.withColumn("id", F.coalesce("doc_id", F.lit(-1))), "id").select("text", *kept)
    sets = texts.mapInArrow(gram_sets, "component long, content long, copies long, block int, blocks int, grams binary")
    # Every text meets each block of its family once; small families share a task.
    paired = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    groups = members.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0] // BLOCK_TEXTS + 1
    paired = paired.withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(groups)))
    links = paired.groupBy("task").applyInPandas(compare, "content long, other long, links long").checkpoint()

    classes = connected_components(links.select(F.col("content").alias("a"), F.col("other").alias("b")))
    linked = contents.select("content", "doc_id", "copies").join(classes.withColumnRenamed("node", "content"), "content", "left")
    linked = linked.withColumn("component", F.coalesce("component", "content"))
    names = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    totals = links.groupBy("content").agg(F.sum("links").alias("links"))
    named = linked.join(names, "component").join(totals, "content", "left").select("content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return hashed.select("doc_id", "content").join(named, "content", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
