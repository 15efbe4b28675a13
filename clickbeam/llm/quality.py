"""Quality rules learned as an ordered decision list.

Text statistics of labelled documents train the rules by sequential covering: a
rule grows condition by condition on one part of the labelled rows, is pruned on
the rest, and the rows that it covers are set aside before the next one. The list
becomes one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import RangeHash, Words, byte_values, column, covered, mixed, owners, pieces
from clickbeam.session import checkpoint_root

#: Labelled documents that the rules are learned from at most, and most rules.
SAMPLE_DOCS, MOST_RULES = 20_000, 12
#: A rule must be right about so many of the rows that it rejects, and reject so many.
LEAST_PRECISION, LEAST_ROWS = 0.9, 5

#: What rules may test, as SQL over the statistics.
MEASURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "words": "cast(n_words as double)",
}

_SYMBOLS, _MARKS, _CAPITALS, _CHARS, _LINE = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOLS[[*b"#*$%&|<>"]] = True
_MARKS[[*b"!?.,;:"]] = True
_CAPITALS[65:91] = True
_CHARS[:] = True
_CHARS[[9, 10, 11, 12, 13, 32]] = False
_CHARS[128:192] = False  # later bytes of a character
_LINE[:] = True
_LINE[10] = False

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")


@dataclass(frozen=True)
class Rule:
    """Rejects rows that meet all conditions: (measure, whether above, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        met = np.ones(len(rows), dtype=bool)
        for measure, above, threshold in self.conditions:
            met &= (rows[measure] > threshold).to_numpy() if above else (rows[measure] <= threshold).to_numpy()
        return met

    def expression(self) -> Column:
        met = F.lit(True)
        for measure, above, threshold in self.conditions:
            value = F.expr(MEASURES[measure])
            met = met & (value > threshold if above else value <= threshold)
        return F.coalesce(met, F.lit(False))


def text_statistics(docs: DataFrame, gram: int = 3) -> DataFrame:
    """Count what quality rules look at, over whole texts (null text: all counts are 0).

    Returns ``doc_id`` and, as longs: ``n_words`` (runs without ASCII white space),
    ``word_chars`` (their code points), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words within a
    window of ``gram`` words that the text has twice or more), ``n_marks``
    (punctuation), ``n_capitals`` (A-Z) and ``n_lines`` (lines with a word).
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, hashes = Words(piece), RangeHash(byte_values(piece.data))
            own = mixed(np.arange(len(piece), dtype=np.uint64) + np.uint64(1))
            counts = {name: np.diff(np.append(0, np.cumsum(table[piece.data]))[piece.offsets])
                      for name, table in (("word_chars", _CHARS), ("n_symbols", _SYMBOLS), ("n_marks", _MARKS), ("n_capitals", _CAPITALS))}
            lines = Words(piece, _LINE)
            full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
            rows = owners(lines.offsets)[full]
            _, first = np.unique(hashes(lines.starts, lines.ends)[full] ^ own[rows], return_index=True)
            n_lines = np.bincount(rows, minlength=len(piece))
            running = RangeHash(hashes(words.starts, words.ends))
            sizes = np.maximum(np.diff(words.offsets) - gram + 1, 0)
            rows_ = np.repeat(np.arange(len(piece)), sizes)
            starts = np.arange(len(rows_)) + np.repeat(words.offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
            _, group, times = np.unique(running(starts, starts + gram) ^ own[rows_], return_inverse=True, return_counts=True)
            starts = starts[times[group] > 1]
            repeated = np.append(0, np.cumsum(covered(starts, starts + gram, len(words.starts))))[words.offsets]
            counts |= {"n_words": np.diff(words.offsets), "n_lines": n_lines, "n_dup_lines": n_lines - np.bincount(rows[first], minlength=len(piece)), "n_repeat_words": np.diff(repeated)}
            yield pa.RecordBatch.from_arrays([column(piece.batch, "doc_id"), *(pa.array(counts[x].astype(np.int64)) for x in STATISTICS)], ["doc_id", *STATISTICS])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, rows.select("doc_id", *(F.lit(0).cast("long").alias(x) for x in STATISTICS)).schema)


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition that gains most, until no good row is left or nothing gains."""
    conditions, inside = [], np.ones(len(rows), dtype=bool)
    while len(conditions) < 4 and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best = (0.0, None, None)
        for measure in MEASURES:
            values = rows[measure].to_numpy()
            for threshold in np.unique(np.nanquantile(values[inside], np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    met = inside & (values > threshold if above else values <= threshold)
                    q, m = (met & bad).sum(), (met & ~bad).sum()
                    gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0
                    if gain > best[0] + 1e-9:
                        best = gain, (measure, above, float(threshold)), met
        if best[1] is None:
            break
        conditions.append(best[1])
        inside = best[2]
    return Rule(tuple(conditions))


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, most_rules: int = MOST_RULES) -> list[Rule]:
    """Rules that reject bad rows, in the order in which they were learned."""
    rules, held = [], np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), dtype=bool)
    while len(rules) < most_rules and (bad & left & ~held).sum() >= LEAST_ROWS:
        rule = _grow(rows[left & ~held], bad[left & ~held])
        options = []
        for k in range(1, len(rule.conditions) + 1):
            shorter = Rule(rule.conditions[:k])
            met = shorter.covers(rows) & left & held
            options.append((((bad & met).sum() - (~bad & met).sum()) / max(met.sum(), 1), -k, shorter))
        if not options:
            break
        rule = max(options, key=lambda x: x[:2])[2]
        met = rule.covers(rows) & left
        if met.sum() < LEAST_ROWS or bad[met].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~met
    return rules


def filter_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Judge documents by fixed base rules and a learned decision list.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is ignored). At most
    ``sample_docs`` labelled documents, chosen by a hash of their id, train the list.
    Returns the columns of ``text_statistics``, ``base_failed`` (under 50 words, or
    more than half of them in repeated windows) and ``kept``. Without labels the
    base rules decide alone.
    """
    checkpoint_root(docs.sparkSession)
    statistics = text_statistics(docs).checkpoint()
    statistics = statistics.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # What the base rules reject needs no learned rule.
    sample = (statistics.where("not base_failed").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
              .select("quality", *(F.expr(f"{x} as {name}") for name, x in MEASURES.items())).toPandas())
    rejected = F.lit(False)
    for rule in reversed(learn_rules(sample, sample["quality"].to_numpy() == 0)):
        rejected = F.when(rule.expression(), True).otherwise(rejected)
    return statistics.withColumn("kept", ~F.col("base_failed") & ~rejected)
