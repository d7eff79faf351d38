"""Repeated lines removed across documents, with levelled runs of line hashes.

Documents arrive in batches of rising ``doc_id``.  Seen lines are kept as
*runs*: Parquet tables of (hash, first document), each sorted by hash.  A new
batch is reduced to the first document of each of its lines, merge-anti-joined
with the runs, and what is left becomes a new run.  When a level has
``fan_out`` runs they are merged into one run of the next level, so a line
hash is rewritten only logarithmically often and a batch meets few runs.
"""

from __future__ import annotations

import os

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.texts import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
LAST_ID = 2 ** 63 - 1


class LineRuns:
    """Levelled sorted runs of (high, low, owner): 128-bit line hashes, each with its first document."""

    def __init__(self, spark: SparkSession, fan_out: int = 3):
        self.spark, self.fan_out, self.levels = spark, fan_out, [[]]

    def _write(self, keys: DataFrame) -> DataFrame:
        return stored(keys.repartition("high", "low").sortWithinPartitions("high", "low"), "line-run")

    def table(self) -> DataFrame | None:
        """All runs together; no hash stands in two of them."""
        runs = [r for level in self.levels for r in level]
        return _union(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (high, low, doc); its documents come after all earlier ones."""
        fresh = lines.groupBy("high", "low").agg(F.min("doc").alias("owner"))
        if (seen := self.table()) is not None:
            fresh = fresh.join(seen.select("high", "low").hint("merge"), ["high", "low"], "left_anti")
        self.levels[0].append(self._write(fresh))
        for k, level in enumerate(self.levels):
            if len(level) >= self.fan_out:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._write(_union(level)))
                self.levels[k] = []


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def _hash_lines(min_chars: int):
    white, digest, signed = WHITE_SPACE, xxhash.xxh3_128_intdigest, lambda x: x - 2 ** 64 if x >= 2 ** 63 else x

    def run(batches):
        for batch in batches:
            out = ([], [], [], [], [])
            for doc, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "text"))):
                for place, line in enumerate(text.split("\n")):
                    line = line.strip(white)
                    if len(line) >= min_chars:
                        h = digest(line.encode().lower())  # bytes.lower changes A-Z only
                        for column, value in zip(out, (doc, key, place, signed(h >> 64), signed(h & (2 ** 64 - 1)))):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()),
                                              pa.array(out[3], pa.int64()), pa.array(out[4], pa.int64())],
                                             names=["doc", "text_key", "place", "high", "low"])
    return run


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fan_out: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines``
    (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case.  A line of at least ``min_chars`` characters that several documents
    hold stays, with its repeats, only in the one with the smallest
    ``doc_id``.  NULL and empty texts are one empty line and become empty.
    Rows with a NULL ``doc_id`` count as one last document; rows that share a
    ``doc_id`` are one document and each stay a row; other columns are kept.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.drop("n_lines", "n_dropped").withColumns({"text": text, "__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), "__key": F.xxhash64(text)})
    lines = stored(keyed.select(F.col("__doc").alias("doc"), F.col("__key").alias("text_key"), "text")
                   .mapInArrow(_hash_lines(min_chars), "doc long, text_key long, place int, high long, low long"), "line-hashes")

    runs = LineRuns(spark, fan_out)
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(lines.agg(F.percentile_approx("doc", shares)).first()[0] or [])) if shares else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        runs.add(batch)

    owned = runs.table().select("high", "low", F.col("owner").alias("doc"))
    dropped = lines.join(owned, ["high", "low", "doc"], "left_anti").groupBy("doc", "text_key") \
        .agg(F.collect_set("place").alias("__places")).withColumnsRenamed({"doc": "__doc", "text_key": "__key"})
    all_lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.coalesce("__places", F.array().cast("array<int>")))
    return keyed.join(dropped.hint("shuffle_hash"), ["__doc", "__key"], "left") \
        .withColumn("__lines", all_lines).withColumn("__kept", kept) \
        .withColumns({"text": F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n"),
                      "n_lines": F.size("__lines").cast("long"), "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")}) \
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def run_dedup_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of what is left."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
