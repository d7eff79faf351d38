"""Token counts through a cache of digests.

The cache is a table of (text digest, token count), in one folder per digest
of a tokenizer file, so another tokenizer version never reads old counts.
Only texts whose digest it lacks are encoded, each distinct one once, and
their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.texts import stored
from carlot.llm.tokenizer import token_counter, tokenizer_path
from carlot.session import fresh_path

CACHE_SCHEMA = "digest binary, n_tokens long"


def _count(name: str, content: bytes):
    def run(batches):
        count = token_counter(name, content)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(count(batch.column("text").to_pylist()), pa.int64())], names=["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` per document row, by the tokenizer file
    ``tokenizer``; ``cache`` is the cache's folder, made when missing.

    The content a digest stands for is the whole text, NULL being empty: any
    further change could alter the count.  NULL and empty texts have as many
    tokens as the tokenizer gives for an empty text.  Repeated rows each get
    their row; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        content = f.read()
    folder = os.path.join(cache, f"tokenizer={hashlib.sha256(content).hexdigest()}")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(folder)
    known = lambda: spark.read.schema(CACHE_SCHEMA).parquet(folder)

    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    misses = texts.select("digest", "text").join(known(), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInArrow(_count(os.path.basename(tokenizer), content), CACHE_SCHEMA).write.mode("append").parquet(folder)
    # Jobs that append at the same time may store a count twice.  Written, so
    # that the join below can split the copies of a very common text.
    counts = stored(known().groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")), "text-counts")
    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest", "left").select("doc_id", "n_bytes", "n_tokens")


def run_count_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed ``limit``; starts an empty cache unless given one."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    counts = count_tokens(docs, tokenizer or tokenizer_path("byte_bpe_50k.json"), cache or fresh_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
