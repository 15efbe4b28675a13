"""Removal of long word sequences that an earlier document already has.

The k-word windows of the corpus would be the edges of a De Bruijn graph, but no
graph is built. Consecutive windows with the same smallest short word sequence form
a run, and Spark groups runs by hashes of that sequence and of their content; only
where different runs share the sequence are windows compared one by one. Each
document's own text then tells which of its words the repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickbeam.llm.repeats import Windows, ids, keyed, mark_repeats, repeated_mask
from clickbeam.llm.textscan import Piece, Words, pieces, strings

#: Words of a window, and of the anchors by which windows are grouped into runs.
EDGE_WORDS, ANCHOR_WORDS = 13, 5


def _words(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    words = Words(piece)
    return words.hashes(piece.data), words.offsets


def _join_kept(piece: Piece, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of each document's kept words, joined by one space."""
    data, n = piece.data.copy(), len(piece.data)
    starts, ends = words.starts[kept], words.ends[kept]
    rows = np.searchsorted(piece.offsets, starts, side="right") - 1
    followed = np.append(rows[1:] == rows[:-1], False) if len(rows) else np.zeros(0, dtype=bool)
    data[ends[followed]] = 32
    depth = np.bincount(starts, minlength=n + 2) - np.bincount(ends + followed, minlength=n + 2)
    inside = np.cumsum(depth)[:n] > 0
    return data[inside], np.append(0, np.cumsum(inside))[piece.offsets]


def remove_repeated_spans(docs: DataFrame, edge_words: int = EDGE_WORDS) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller id.

    Words are separated by ASCII white space. Returns ``doc_id``, ``text`` (kept
    words joined by one space), ``n_words`` and ``n_removed``, one row per input
    row. Null or empty text has no words; a text shorter than a window keeps all
    of them. Rows with the same id don't remove each other's words, and rows
    without an id come last. Other columns are ignored.
    """
    windows = Windows(_words, edge_words, min(ANCHOR_WORDS, edge_words))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            removed, offsets = repeated_mask(piece, windows)
            text = strings(*_join_kept(piece, Words(piece), ~removed), pa.string())
            gone = np.append(0, np.cumsum(removed))[offsets]
            yield pa.RecordBatch.from_arrays([ids(piece), text, pa.array(np.diff(offsets)), pa.array(np.diff(gone))], ["doc_id", "text", "n_words", "n_removed"])

    return mark_repeats(keyed(docs), windows, only_earlier=True).mapInArrow(kept, "doc_id long, text string, n_words long, n_removed long")
