"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.llm.debruijn import remove_repeated_spans
from clickbeam.llm.decontaminate import find_benchmark_matches
from clickbeam.llm.jaccard import join_similar
from clickbeam.llm.mixing import mix_sources
from clickbeam.llm.packing import pack_documents, store_sequences
from clickbeam.llm.quality import filter_quality
from clickbeam.llm.radix import remove_repeated_bytes
from clickbeam.llm.ranking import rank_documents
from clickbeam.llm.textscan import column
from clickbeam.llm.tokens import read_token_files, write_token_files
from clickbeam.llm.toxicity import fit_toxicity, score_toxicity
from clickbeam.llm.wrapper import extract_articles
from clickbeam.session import work_dir

#: File of the tokenizer in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
#: File of the tokenizer for packed sequences.
PACKING_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words left after removing 13-word sequences of earlier documents, as a digest."""
    kept = remove_repeated_spans(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes left after removing all repeated 200-byte strings, as a digest."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it contains."""
    found = find_benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources at 150% of the corpus takes from it."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the expected severity of its abuse, and whether it is toxic."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return scored.select("document.doc_id", "severity", "toxic_chance", "toxic")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text statistics and the verdict of rules learned from labelled documents."""
    return filter_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Write documents as token sequences, and return each one's place and checksum as read back."""
    out = work_dir(docs.sparkSession, "tokens")
    manifest = write_token_files(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return read_token_files(manifest, out)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its place and checksum in the token files of all documents."""
    return tokenize(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its class of near copies and its number of links."""
    return join_similar(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page, the text of its article."""
    return extract_articles(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place and checksum in the stored sequences."""
    packed = pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PACKING_FILE), END_ID)
    stored = store_sequences(packed, work_dir(spark, "sequences"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = column(batch, "ids")
            values, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            sums = [crc32(values[a:b].astype("<u4")) for a, b in zip(ends, ends[1:])]
            kept = [column(batch, x) for x in ("doc_id", "start", "length", "doc_tokens", "sequence_id")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "ids_crc32"])

    summed = stored.mapInArrow(check, "doc_id long, start long, length long, doc_tokens long, sequence_id long, ids_crc32 long")
    return summed.withColumn("offset", F.lit(0).cast("long"))  # each sequence holds one piece


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item, the ten documents that match its terms best."""
    return rank_documents(table(spark, folder, "benchmark"), table(spark, folder, "documents"))
