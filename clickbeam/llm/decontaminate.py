"""Search of benchmark passages in training documents by suffix arrays.

Every piece of training text is a shard with a suffix array of its own: the
places of its words, sorted by the words that follow. Every suffix of a test item
is looked up in each shard by binary search, which yields all verbatim matches and
where they lie. Only suffixes that start like some test suffix are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import ALPHANUMERIC, LOWER, Piece, RangeHash, Words, column, covered, mixed, pieces, whole_rows
from clickbeam.session import checkpoint_root

#: Words of a match. Shorter items must occur whole.
MATCH_WORDS = 10
#: Words of test items that are searched in one pass over the documents.
BLOCK_WORDS = 1_000_000
#: Words by which training suffixes are preselected, and bits of that filter.
_LEAD, _FILTER_BITS = 3, 22


@dataclass
class Block:
    """Test suffixes: word hashes (zero after the end), length to match, and item."""

    suffixes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def _word_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    piece.data = LOWER[piece.data]
    words = Words(piece, ALPHANUMERIC)
    return words.hashes(piece.data), words.offsets


def _suffixes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` word hashes from each start, zero from its end on."""
    places = starts[:, None] + np.arange(depth)
    return np.where(places < ends[:, None], hashes[np.minimum(places, len(hashes) - 1)], np.uint64(0))


def _sortable(suffixes: np.ndarray) -> np.ndarray:
    """Rows of hashes as byte strings that sort in the same order."""
    return np.ascontiguousarray(suffixes.astype(">u8")).view(f"S{8 * suffixes.shape[1]}").ravel()


def _lead(suffixes: np.ndarray, words: int) -> np.ndarray:
    return (RangeHash(suffixes[:, :words].ravel()).windows(words)[::words] if len(suffixes) else np.zeros(0, np.uint64)) if words > 1 else suffixes[:, 0]


def _blocks(items: DataFrame, match_words: int, block_words: int) -> Iterator[Block]:
    """Read the test items one bounded block at a time."""

    def block(rows: list) -> Block:
        batch = pa.RecordBatch.from_pydict({"text": pa.array([r[1] for r in rows], pa.string())})
        parts, names, size = [], [r[0] for r in rows], 0
        for piece in pieces([batch]):
            hashes, offsets = _word_hashes(piece)
            counts = np.diff(offsets)
            lengths = np.minimum(counts, match_words)
            windows = np.where(counts > 0, counts - lengths + 1, 0)
            rows_ = np.repeat(np.arange(len(counts)), windows)
            starts = offsets[:-1][rows_] + np.arange(len(rows_)) - np.repeat(np.cumsum(windows) - windows, windows)
            if len(rows_):
                parts.append((_suffixes(hashes, starts, starts + lengths[rows_], match_words), lengths[rows_], rows_ + size))
            size += len(piece)
        if not parts:
            return Block(np.zeros((0, match_words), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), names)
        return Block(*(np.concatenate(x) for x in zip(*parts, strict=True)), names)

    rows, words = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        rows.append(row)
        words += len(row[1]) // 2 + 1  # at most so many words
        if words >= block_words:
            yield block(rows)
            rows, words = [], 0
    if rows:
        yield block(rows)


def _search(hashes: np.ndarray, offsets: np.ndarray, block: Block, leads: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All places of a shard where a test suffix matches, and the numbers of those suffixes."""
    depth = block.suffixes.shape[1]
    near = np.zeros(len(hashes), dtype=bool)
    running = RangeHash(hashes)
    for words, known in leads.items():
        found = running.windows(words) if words > 1 else hashes
        near[:len(found)] |= known[mixed(found) >> np.uint64(64 - _FILTER_BITS)]
    starts = np.flatnonzero(near)
    ends = offsets[np.searchsorted(offsets, starts, side="right")]
    keys = _sortable(_suffixes(hashes, starts, ends, depth)) if len(starts) else np.zeros(0, f"S{8 * depth}")
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    after = np.arange(depth) >= block.lengths[:, None]
    low = np.searchsorted(keys, _sortable(block.suffixes), side="left")
    high = np.searchsorted(keys, _sortable(np.where(after, ~np.uint64(0), block.suffixes)), side="right")
    counts = np.maximum(high - low, 0)
    places = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return starts[order[places]], np.repeat(np.arange(len(counts)), counts)


def find_benchmark_matches(docs: DataFrame, items: DataFrame, match_words: int = MATCH_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find where documents repeat ``match_words`` consecutive words of a test item.

    Words are runs of digits, letters and non-ASCII characters, without regard to
    the case of A-Z. An item with fewer words matches as a whole; null texts and
    texts without words match nothing. Returns one row per document row with
    ``document`` (that row), ``n_words``, ``n_hit`` (words within a match), ``longest``
    (words of the longest matched stretch), ``spans`` (first word and words of each
    stretch) and ``items`` (ids of matched items as strings, each once; an item
    without an id counts for words but isn't listed).

    Test items are searched in blocks of bounded size, each in a pass of its own.
    """
    spark = docs.sparkSession
    found = whole_rows(docs).select("document", F.expr("cast(array() as array<long>)").alias("starts"),
                        F.expr("cast(array() as array<long>)").alias("lengths"), F.expr("cast(array() as array<string>)").alias("items"))
    schema = found.schema

    def scan(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tests = block.value
            leads = {}
            for words in {min(_LEAD, x) for x in tests.lengths.tolist()}:
                known = leads[words] = np.zeros(1 << _FILTER_BITS, dtype=bool)
                chosen = tests.suffixes[np.minimum(tests.lengths, _LEAD) == words]
                known[mixed(_lead(chosen, words)) >> np.uint64(64 - _FILTER_BITS)] = True
            for piece in pieces(batches):
                hashes, offsets = _word_hashes(piece)
                places, suffixes = _search(hashes, offsets, tests, leads) if len(hashes) else (np.zeros(0, np.int64),) * 2
                if not len(places):
                    yield piece.batch
                    continue
                rows = np.searchsorted(offsets, places, side="right") - 1
                data = {x: column(piece.batch, x).to_pylist() for x in ("starts", "lengths", "items")}
                for row in np.unique(rows):
                    mine = rows == row
                    data["starts"][row] += (places[mine] - offsets[row]).tolist()
                    data["lengths"][row] += tests.lengths[suffixes[mine]].tolist()
                    names = {tests.names[i] for i in np.unique(tests.items[suffixes[mine]])}
                    data["items"][row] = sorted({*data["items"][row], *(x for x in names if x is not None)})
                lists = [pa.array(data[x], column(piece.batch, x).type) for x in data]
                yield pa.RecordBatch.from_arrays([column(piece.batch, "document"), *lists], schema=piece.batch.schema)
        return run

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            piece.data = LOWER[piece.data]
            counts = np.diff(Words(piece, ALPHANUMERIC).offsets)
            spans, hit, longest = [], np.zeros(len(piece), np.int64), np.zeros(len(piece), np.int64)
            for row, (starts, lengths) in enumerate(zip(column(piece.batch, "starts").to_pylist(), column(piece.batch, "lengths").to_pylist(), strict=True)):
                own = []
                if starts:
                    inside = np.append(covered(np.array(starts), np.array(starts) + np.array(lengths), int(counts[row])), False)
                    edges = np.flatnonzero(np.diff(inside, prepend=False))
                    own = [{"start": int(a), "words": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                    hit[row], longest[row] = inside.sum(), max(x["words"] for x in own)
                spans.append(own)
            kept = [column(piece.batch, x) for x in ("document", "items")]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts), pa.array(hit), pa.array(longest), pa.array(spans, kind)],
                                             ["document", "items", "n_words", "n_hit", "longest", "spans"])

    for number, block in enumerate(_blocks(items, match_words, block_words)):
        if number:
            checkpoint_root(spark)
            found = found.checkpoint()
        found = found.mapInArrow(scan(spark.sparkContext.broadcast(block)), schema)
    kind = found.select("document", "items", *(F.lit(0).cast("long").alias(x) for x in ("n_words", "n_hit", "longest")),
                        F.expr("cast(array() as array<struct<start:long,words:long>>)").alias("spans")).schema
    return found.mapInArrow(summed, kind)
