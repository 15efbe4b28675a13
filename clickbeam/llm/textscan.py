"""Vectorised scans over Arrow text columns, used inside Spark tasks.

A batch of documents is viewed as one UTF-8 byte array with document offsets.
Words, rolling hashes and windows are then found with NumPy over all documents
at once.  Batches are cut into pieces of bounded size, so a task's memory does
not depend on the size of its partition; only a single longer document makes a
larger piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that are scanned at once.
PIECE_BYTES = 1 << 18

#: Word classes as tables over bytes. Bytes of non-ASCII characters belong to words.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[128:] = True
ALPHANUMERIC[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True

#: Maps upper-case ASCII letters to lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random 64-bit value for each byte; the seed is part of every stored hash.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Piece:
    """Some documents of a batch: keys, text bytes and byte offsets (one more than documents)."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.batch, self.data, self.offsets = batch, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``document``, so that results can stand beside columns of any name."""
    return docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("document"))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column of a batch, or else of its ``document``."""
    place = batch.schema.get_field_index(name)
    if place >= 0:
        return batch.column(place)
    document = batch.column(batch.schema.get_field_index("document"))
    return document.field(document.type.get_field_index(name))


def pieces(batches: Iterable[pa.RecordBatch], name: str = "text", limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut record batches into runs of whole documents of about ``limit`` bytes; null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        array = column(batch, name)
        if array.null_count:
            array = array.fill_null("")
        _, ends, body = array.buffers()
        ends = np.frombuffer(ends, dtype=np.int32)[array.offset:array.offset + len(array) + 1].astype(np.int64)
        data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(array):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
            yield Piece(batch.slice(first, last - first), data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
            first = last


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    known = _powers.get(inverse)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), _INVERSE if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        known = _powers[inverse] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class RangeHash:
    """Hashes of any range of a sequence of 64-bit values, by prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each range; equal ranges have equal hashes wherever they lie."""
        return mixed((self.sums[ends] - self.sums[starts]) * powers(len(self.sums), True)[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Unmixed hash of the window of ``size`` values that starts at each place."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * powers(n, True) if n > 0 else np.zeros(0, dtype=np.uint64)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Words:
    """The words of a piece: byte ranges, and for each document its first word's number."""

    def __init__(self, piece: Piece, letters: np.ndarray = NOT_SPACE):
        data, offsets = piece.data, piece.offsets
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = letters[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        finals = inside[:-1] & ~inside[1:]
        finals[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finals) + 1
        self.offsets = np.searchsorted(self.starts, offsets)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return RangeHash(byte_values(data))(self.starts, self.ends)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The document number of each unit, from document offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow string or binary column over bytes that lie between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of all entries of a column of long lists; null lists are empty."""
    array = column(batch, name)
    rows, values = pc.list_parent_indices(array), pc.list_flatten(array)
    return rows.to_numpy(zero_copy_only=False).astype(np.int64), values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
