"""Choosing training documents that look like a target set.

Every document is weighed by its words and word pairs: each feature belongs to
one of a fixed number of buckets, and a bucket gains as it is commoner in the
target texts than in the documents.  A document's weight is the mean gain of
its features; random noise of the right shape added to the weights turns a
plain top-k into a draw in proportion to them (Gumbel top-k).

Features are interned in numpy, a few megabytes of text at a time: an
open-addressed table keyed by XXH64, in which equal keys are believed only if
the bytes are equal too, holds the bucket and the count of each.
"""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.spans import byte_table, crc32_spans, hash_spans, slices, text_bytes, word_spans
from carlot.llm.texts import SEPARATORS, stored

SLICE_BYTES = 2_000_000
IN_WORD = byte_table(lambda b: chr(b) not in SEPARATORS)
LOWER = np.array([ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else b for b in range(256)], np.uint8)


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the spans that begin at ``a`` and ``b`` hold the same bytes."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    same, left = np.ones(len(a), bool), np.arange(len(a))
    done = 0
    while len(left):
        rest = np.minimum(lengths[left] - done, 8)
        differ = (eight[a[left] + done] ^ eight[b[left] + done]) << ((8 - rest) * 8).astype(np.uint64)
        same[left[differ != 0]] = False
        left = left[(differ == 0) & (lengths[left] > done + 8)]
        done += 8
    return same


def intern_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressed table of the distinct spans of ``data``: the table,
    which holds the number of one span per slot (-1 where free), and the slot
    of every span.  All spans look for their slot at once; those that find it
    taken by another move on to the next one."""
    keys = hash_spans(data, starts, ends) if keys is None else keys
    size = 1 << max(4, (2 * len(starts)).bit_length())
    table = np.full(size, -1, np.int32)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    padded, lengths, left = np.concatenate([data, np.zeros(8, np.uint8)]), ends - starts, np.arange(len(starts))
    while len(left):
        free = left[table[slots[left]] < 0]
        table[slots[free]] = free
        holder = table[slots[left]]
        found = (keys[holder] == keys[left]) & (lengths[holder] == lengths[left])
        at = np.flatnonzero(found & (holder != left))
        found[at] = _equal(padded, starts[holder[at]], starts[left[at]], lengths[left[at]])
        left = left[~found]
        slots[left] = (slots[left] + 1) & (size - 1)
    return table, slots


class Features:
    """The features of some texts: words and runs of up to ``max_words`` words joined by one space."""

    def __init__(self, texts: pa.Array, buckets: int, max_words: int):
        data, begins = text_bytes(texts)
        inside = IN_WORD[data]
        # One space after each word and nothing else between: runs of words are then runs of bytes.
        after = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        kept = inside | after
        begins = np.concatenate([[0], np.cumsum(kept)])[begins]
        inside = inside[kept]
        data = np.where(inside, LOWER[data[kept]], np.uint8(32))
        starts, ends, first = word_spans(inside, begins)
        self.words = np.diff(first)
        text_of = np.repeat(np.arange(len(texts)), self.words)
        runs = [(np.flatnonzero(text_of[k:] == text_of[:len(text_of) - k]), k) for k in range(max_words)]
        self.text_of = np.concatenate([text_of[i] for i, _ in runs])
        starts, ends = np.concatenate([starts[i] for i, _ in runs]), np.concatenate([ends[i + k] for i, k in runs])
        table, self.slots = intern_spans(data, starts, ends)
        taken = np.flatnonzero(table >= 0)
        self.bucket = np.zeros(len(table), np.int32)
        self.bucket[taken] = crc32_spans(data, starts[table[taken]], ends[table[taken]]) % np.uint32(buckets)
        self.count = np.bincount(self.slots, minlength=len(table))


def bucket_counts(docs: DataFrame, buckets: int, max_words: int) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket that has any."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", SLICE_BYTES):
            f = Features(batch.column("text"), buckets, max_words)
            total += np.bincount(f.bucket, f.count, buckets).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], names=["bucket", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much commoner it is in
    the target than in the documents (each count plus one), rounded down.
    ``buckets`` numbers come to the driver, whatever the tables' size."""
    counts = []
    for table in (docs, target):
        found = np.zeros(buckets)
        for r in bucket_counts(table, buckets, max_words).collect():
            found[r.bucket] = r.n
        counts.append(found)
    s, t = counts
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, max_words: int = 2, seed: int = 7) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` per document row.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ranked from 1, equal
    scores by smaller ``doc_id``.  All others have a NULL rank.  NULL and empty
    texts have no features and weight 0.  Repeated rows are drawn each on
    their own, with equal scores; a NULL ``doc_id`` counts as an empty one and
    comes first among equals.  Other columns are ignored.
    """
    gains = bucket_gains(docs, target, buckets, max_words)

    def weigh(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            f = Features(batch.column("text"), buckets, max_words)
            n = np.bincount(f.text_of, minlength=batch.num_rows)
            total = np.bincount(f.text_of, gains[f.bucket][f.slots], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (f.words, n, total // np.maximum(n, 1)))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance))))
    return _rank(scored, F.col("n_words") >= min_words, percent)


def _rank(scored: DataFrame, drawn_from: Column, percent: int) -> DataFrame:
    """Rank the best rows without gathering them: sort over all tasks, number
    the rows inside each sorted part, and add the sizes of the parts before."""
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    place = F.monotonically_increasing_id()  # the part in the upper bits, the row in the lower 33
    parts = stored(scored.withColumn("eligible", drawn_from).repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row")), "sorted-documents")
    sizes = parts.groupBy("part").agg(F.count("*").alias("n"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()  # a row per task
    before, offsets = 0, []
    for r in sizes:
        offsets.append((r.part, before))
        before += r.n
    drawn = sum(r.eligible for r in sizes) * percent // 100
    offsets = parts.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("row") + 1
    return parts.join(F.broadcast(offsets), "part", "left").select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def run_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    read = lambda name: spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    return resample(read("documents"), read("benchmark")).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
