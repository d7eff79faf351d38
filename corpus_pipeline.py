"""From raw documents to training tokens.

Five stages, each over all that the one before kept: toxic documents go,
repeated lines go, one document of each near-duplicate group stays, documents
with benchmark passages go, and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import bpe, decontaminate, line_dedup, simhash_dedup, toxicity
from carlot.llm.tokenizer import ByteLevelBpe, tokenizer_path
from carlot.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, finds toxic go.
    Copies go together; NULL and empty texts, which hold no insult, stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    score = max(docs.columns, key=len) + "_toxicity"  # no column has this name
    return toxicity.score_toxicity(docs, model, docs.columns, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines stay only in the first document that holds them; ``n_chars``
    follows the text.  A NULL text becomes an empty one; every row stays."""
    left = line_dedup.dedup_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id
    stays, with all its rows if its id repeats.  Texts without words are a group too."""
    groups = simhash_dedup.near_duplicates(docs, shingle=3, max_bits=3)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs.doc_id.eqNullSafe(first.first_id), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go; those without words stay."""
    found = decontaminate.find_benchmark_passages(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))
    leaked = found.where("contaminated").select(F.col("doc_id").alias("leaked_id"))
    return docs.join(leaked, docs.doc_id.eqNullSafe(leaked.leaked_id), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document row, none for an empty text, and the text they decode to."""
    vocabulary = ByteLevelBpe.read(tokenizer_path("byte_bpe_50k.json"))
    return bpe.encode(docs, vocabulary, decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
