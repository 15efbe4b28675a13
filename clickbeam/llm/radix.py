"""Removal of long byte sequences that occur more than once in a corpus.

Suffixes are not sorted. Consecutive windows with the same smallest short byte
sequence (their anchor) form a run, and Spark groups runs by hashes: first of the
anchor, then of the run's content, and single windows only where different runs
share an anchor. The groups with more than one member are the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickbeam.llm.repeats import Windows, ids, keyed, mark_repeats, repeated_mask
from clickbeam.llm.textscan import Piece, byte_values, pieces, strings

#: Bytes of a window, and of the anchors by which windows are grouped into runs.
WINDOW_BYTES, ANCHOR_BYTES = 200, 64


def _bytes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(piece.data), piece.offsets


def remove_repeated_bytes(docs: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a window that starts at any other place of the corpus.

    Texts are taken as UTF-8 bytes, so what is left (``kept``) is binary. Returns
    ``doc_id``, ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs), one row per input row. Null text is empty; texts shorter than a window
    stay whole. Repeated rows are occurrences of their own, so all copies of a
    long text go. Other columns are ignored.
    """
    windows = Windows(_bytes, window_bytes, min(ANCHOR_BYTES, window_bytes))

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            removed, offsets = repeated_mask(piece, windows)
            gone = np.append(0, np.cumsum(removed))[offsets]
            first = removed.copy()
            first[1:] &= ~removed[:-1]
            edges = offsets[(offsets > 0) & (offsets < len(removed))]
            first[edges] = removed[edges]
            spans = np.append(0, np.cumsum(first))[offsets]
            left = strings(piece.data[~removed], offsets - gone, pa.binary())
            yield pa.RecordBatch.from_arrays([ids(piece), left, *(pa.array(np.diff(x)) for x in (offsets, gone, spans))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return mark_repeats(keyed(docs), windows, only_earlier=False).mapInArrow(kept, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
