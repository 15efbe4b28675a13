"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes all documents that the one before kept, written as a table, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickbeam.llm.decontaminate import find_benchmark_matches
from clickbeam.llm.jaccard import join_similar
from clickbeam.llm.mixing import mix_sources
from clickbeam.llm.queries import table, tokenize
from clickbeam.llm.toxicity import fit_toxicity, score_toxicity
from clickbeam.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the severity model, fitted on the labelled ones, doesn't call toxic."""
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return scored.where("not toxic").select("document.*")


def row_key() -> Column:
    """A number for each different row of documents, also for those without an id or with the id of another."""
    return F.xxhash64("doc_id", *(part for c in ("text", "source") for part in (c, F.isnull(c))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies. Repeated rows become one."""
    found = join_similar(docs.select(row_key().alias("doc_id"), "text"))
    first = found.where("doc_id = class_id").select(F.col("doc_id").alias("first_key")).distinct()
    return docs.join(first, row_key() == F.col("first_key"), "left_semi").dropDuplicates(["doc_id", "text", "source"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that repeat no passage of the benchmark."""
    return find_benchmark_matches(docs, table(spark, folder, "benchmark")).where("n_hit = 0").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, as so many rows."""
    copies = (mix_sources(docs.withColumn("doc_id", row_key())).groupBy(F.col("doc_id").alias("mixed_key"))
              .agg(F.max("copies").alias("mixed_copies")).where("mixed_copies > 0"))
    mixed = docs.join(copies, row_key() == F.col("mixed_key"))
    return mixed.withColumn("mixed_copies", F.explode(F.sequence(F.lit(1), "mixed_copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token sequences and list where each document lies."""
    return tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, out = table(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
