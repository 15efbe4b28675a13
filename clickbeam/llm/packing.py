"""Packing of documents into training sequences without padding.

The tokens of each document are cut at powers of two: as many sequences of the greatest
length as fit, then one for each binary digit of the rest. Every sequence is full and
holds one document only. Sequences of equal length are stored together, so that a
training step reads batches of one shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.llm.textscan import column, pieces

#: Tokens of the longest sequence, a power of two.
LONGEST = 4096
#: Words whose ids a Python worker remembers, and characters of the longest of them.
KNOWN_WORDS, KNOWN_CHARS = 500_000, 40

#: Latin letters whose lower case is one letter.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: A Latin word before a blank or mark, or all up to the next blank. No token crosses these borders.
_UNIT = re.compile(rf"[{_LATIN}]++(?=[ -&(-@\[-`{{-~\n]|\Z)|[^ \n]+")
_WORD = re.compile(rf"[{_LATIN}]+")
#: Byte-level vocabularies write visible bytes as they are and number the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


class Words(dict):
    """The ids of words, encoded when first met, for a byte-level BPE file that lowers case and drops white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if _WORD.fullmatch(word):  # a single piece, which needs no further splitting
            found = [x.id for x in self.model.tokenize(word.lower().encode().decode("latin-1").translate(_HIDDEN))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(found, np.int32).tobytes()
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, _UNIT.findall(text))), np.int32)


@cache
def known_words(path: str) -> Words:
    """One memory of words for each Python worker."""
    return Words(path)


def binary_pieces(n: int, longest: int = LONGEST) -> list[int]:
    """Lengths that add up to ``n``: ``longest`` as often as it fits, then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << digit for digit in reversed(range(rest.bit_length())) if rest >> digit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = LONGEST) -> DataFrame:
    """Encode whole texts and cut their ids into sequences of 1, 2, 4, ... ``longest`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path, on every
    executor, of a byte-level BPE file that lowers case and drops white space. Every document ends with
    ``end_id``; null or empty text has only that. Repeated documents are packed each.

    Returns one row per sequence: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``ids`` and ``sequence_id``, a number of its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known_words(tokenizer)
        for piece in pieces(batches):
            tokens = [np.append(words.encode(text), np.int32(end_id)) for text in column(piece.batch, "text").fill_null("").to_pylist()]
            cuts = [np.array(binary_pieces(len(x), longest)) for x in tokens]
            rows, lengths = np.repeat(np.arange(len(cuts)), [len(x) for x in cuts]), np.concatenate(cuts)
            yield pa.RecordBatch.from_arrays([
                column(piece.batch, "doc_id").take(pa.array(rows)),
                pa.array(np.concatenate([np.cumsum(x) - x for x in cuts])),
                pa.array(lengths),
                pa.array(np.array([len(x) for x in tokens])[rows]),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(np.concatenate(tokens))),
            ], ["doc_id", "start", "length", "doc_tokens", "ids"])

    name = docs.schema["doc_id"].dataType.simpleString()
    pieces_ = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {name}, start long, length long, doc_tokens long, ids array<int>")
    return pieces_.withColumn("sequence_id", F.monotonically_increasing_id())


def store_sequences(sequences: DataFrame, folder: str) -> DataFrame:
    """Write sequences as Parquet with one subfolder for each length, and return them as stored.

    Spark evens out the files: small lengths share a task, a frequent one is split over many.
    """
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder)
