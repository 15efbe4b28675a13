"""Token ids as fixed-length sequences in Arrow files.

Documents are dealt to shards by ranges of their id. Each shard is one Arrow file
whose batches hold two fixed-size-list columns, ids and mask, so any sequence can
be read from a memory map without copying. A second file per shard tells where
each document lies in the run of ids.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickbeam.llm.textscan import column, pieces

#: Ids of a sequence, and sequences of a batch.
SEQUENCE_IDS, BATCH_SEQUENCES = 2048, 64
#: Units of text whose ids a Python worker remembers.
KNOWN_UNITS = 600_000

_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: A Latin word with its blank, a line end, or white space with all that follows it. No token crosses these borders.
_UNIT = re.compile(rf" ?[{_LATIN}]++(?=[!-@\[-`{{-~ \n]|\Z)|\n(?=\S)|[ \n]*[^ \n]+|[ \n]+")
_WORD = re.compile(rf" ?[{_LATIN}]+")
#: Other white space, which the tokenizer treats together with blanks.
_OTHER_SPACE = re.compile(r"[^\S \n]")

#: Byte-level vocabularies write visible bytes as they are and number the others from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


class Units(dict):
    """The ids of text units as little-endian unsigned 32-bit integers, encoded when first met."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= KNOWN_UNITS:
            self.clear()
        if _WORD.fullmatch(unit):  # a single piece, which needs no further splitting
            ids = [x.id for x in self.model.tokenize(unit.encode().decode("latin-1").translate(_HIDDEN))]
        else:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
        found = self[unit] = np.array(ids, "<u4").tobytes()
        return found


class Encoder:
    """Encodes whole texts with a byte-level BPE file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.units = Units(self.tokenizer)
        self.top_id = self.tokenizer.get_vocab_size() - 1
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if _OTHER_SPACE.search(text) or any(x in text for x in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.units.__getitem__, _UNIT.findall(text)))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches of equal size."""

    def __init__(self, store: fs.FileSystem, path: str, length: int, kind: np.dtype):
        self.length, self.left, self.size, self.kind = length, [], 0, kind
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = store.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.file, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.left.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size - self.size % (self.length * BATCH_SEQUENCES))

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.left)
        self.left, self.size = [ids[n:]], len(ids) - n
        for start in range(0, n, self.length * BATCH_SEQUENCES):
            part = ids[start:min(n, start + self.length * BATCH_SEQUENCES)]
            full = np.zeros(-(-len(part) // self.length) * self.length, self.kind)
            full[:len(part)] = part
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, np.arange(len(full)) < len(part))]
            self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.writer.close()
        self.file.close()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE_IDS) -> DataFrame:
    """Encode whole texts and write their ids in ascending order of ``doc_id``.

    ``folder`` is a path or URI that all executors can write to, ``tokenizer`` the
    path of a byte-level BPE file on each of them. Every document ends with
    ``end_id``; null text has only that. A null ``doc_id`` comes first; rows with
    equal ids lie side by side. Other columns are ignored.

    Returns the manifest, one row per shard: ``shard``, ``file``, ``n_docs`` and
    ``n_tokens``. It is the truth about the folder: a task that ran twice leaves a
    file that no row names. The last sequence of a shard is filled up with ids that
    its mask excludes. Ids take the narrowest unsigned type that holds the vocabulary.
    Nothing is read from ``folder`` or deleted in it.
    """
    run = uuid.uuid4().hex[:12]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        file, writer, ids, counts = f"{run}-{task.partitionId():05}-{task.taskAttemptId()}", None, [], []
        for piece in pieces(batches):
            writer = writer or SequenceWriter(store, posixpath.join(path, f"{file}.arrow"), length, np.min_scalar_type(max(encoder(tokenizer).top_id, end_id)))
            for text in column(piece.batch, "text").fill_null("").to_pylist():
                own = np.append(np.frombuffer(encoder(tokenizer)(text), "<u4"), end_id).astype(writer.kind)
                writer.add(own)
                counts.append(len(own))
            ids += column(piece.batch, "doc_id").to_pylist()
        if writer:
            writer.close()
            places = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
            with store.open_output_stream(posixpath.join(path, f"{file}.docs.arrow")) as out, pa.ipc.new_file(out, places.schema) as index:
                index.write_table(places)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([task.partitionId()]), "file": [file], "n_docs": pa.array([len(ids)]), "n_tokens": pa.array([sum(counts)])})

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long").checkpoint()


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Read all documents back from the files that a manifest names.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(posixpath.join(path, f"{row['file']}.docs.arrow")) as source:
                    places = pa.ipc.open_file(source).read_all()
                counts = places["n_tokens"].to_numpy()
                ends, sums, place, done = np.cumsum(counts), np.zeros(len(counts), np.int64), 0, 0
                with store.open_input_file(posixpath.join(path, f"{row['file']}.arrow")) as source:
                    sequences = pa.ipc.open_file(source)
                    for number in range(sequences.num_record_batches):
                        ids = sequences.get_batch(number).column(0).flatten().to_numpy().astype("<u4", copy=False)
                        offset, stop = done, min(done + len(ids), int(ends[-1]))
                        while done < stop:
                            upto = min(stop, int(ends[place]))
                            sums[place] = crc32(ids[done - offset:upto - offset], int(sums[place]))
                            place, done = place + (upto == ends[place]), upto
                starts = row["first"] + ends - counts
                yield from pa.table([places["doc_id"], pa.array(starts), places["n_tokens"], pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"]).to_batches(10_000)

    return shards.repartition("file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
