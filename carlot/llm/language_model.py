"""Hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it,
times that of the word within its class.  A word's class comes from its
ending, so unseen words have one too.  The class is a softmax over hashed
features of the context: the previous word, the one before (a skip), and both
together.  Within a class, a word's weight is its count in the training texts.

Training passes over all training texts: every task follows the gradient over
its share of them from the common weights, and the weights are averaged, by
tokens, between the rounds.  Word counts and scores cover every text.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.texts import stored
from carlot.llm.word_blocks import Block, _column, answer_words, apply_answers, blocks, bucket_count

CLASSES = 32
HASHES = 8192  # rows of weights for each of the three context features
CHUNK = 32768  # tokens of one gradient step, and of one scoring batch
PARTS = 16  # the weights travel in this many pieces

END = " E"  # ends every text; words are in lower case, so it is none of them


def split_tokens(rows: pa.Table) -> pa.ListArray:
    """Words between ASCII white space with A-Z in lower case, then one end token."""
    text = pc.binary_join_element_wise(pc.ascii_lower(_column(rows, "text")), END, "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(text))


def _word_classes(words: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(w[-2:].encode()) % CLASSES for w in words.to_pylist()), np.int64, len(words))


def _contexts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token, and the weight rows of its three context features."""
    hashes = np.fromiter((zlib.crc32(w.encode()) | 1 for w in block.words.to_pylist()), np.int64, len(block.words))[block.codes]
    starts = np.cumsum(block.lengths[:-1]) if len(block.lengths) else np.zeros(0, np.int64)
    before = np.concatenate([[0], hashes[:-1]])
    before[starts] = 0
    skipped = np.concatenate([[0], before[:-1]])
    skipped[starts] = 0
    both = (before * 31 + skipped) ^ (before >> 7)
    rows = np.stack([before % HASHES, HASHES + skipped % HASHES, 2 * HASHES + both % HASHES])
    return _word_classes(block.words)[block.codes], rows


def _class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each column of ``rows``."""
    scores = weights[rows[0]]
    scores += weights[rows[1]]
    scores += weights[rows[2]]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _follow_gradient(weights, rate: float):
    """Adaptive gradient steps over a task's texts; sends the weights reached, times the tokens seen, in parts."""
    def run(batches):
        own, squares, seen = weights.value.copy(), np.full((3 * HASHES, CLASSES), 1e-6, np.float32), 0
        for block in blocks(batches, split_tokens):
            classes, rows = _contexts(block)
            for i in range(0, len(classes), CHUNK):
                r, error = rows[:, i:i + CHUNK], None
                error = _class_shares(own, r)
                error[np.arange(len(error)), classes[i:i + CHUNK]] -= 1
                for f in range(3):
                    part, at = slice(f * HASHES, (f + 1) * HASHES), r[f] - f * HASHES
                    step = np.stack([np.bincount(at, error[:, c], HASHES) for c in range(CLASSES)], axis=1).astype(np.float32)
                    squares[part] += step * step
                    own[part] -= rate * step / np.sqrt(squares[part])
            seen += len(classes)
        if seen:
            parts = np.split(own * np.float32(seen), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([seen] * PARTS, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             names=["part", "seen", "weights"])
    return run


def _add_parts(batches):
    """Sums of equal parts, holding one copy of the weights however many tasks sent them."""
    sums, seen = {}, {}
    for batch in batches:
        for row in batch.to_pylist():
            values = np.frombuffer(row["weights"], np.float32).astype(np.float64)
            sums[row["part"]] = sums.get(row["part"], 0) + values
            seen[row["part"]] = seen.get(row["part"], 0) + row["seen"]
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([seen[p] for p in sums], pa.int64()),
                                          pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["part", "seen", "weights"])


def train_classes(texts: DataFrame, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """Context weights learned from ``text``; each round takes another share of the texts, together all."""
    spark, schema = texts.sparkSession, "part int, seen long, weights binary"
    weights = np.zeros((3 * HASHES, CLASSES), np.float32)
    for k in range(rounds):
        now = spark.sparkContext.broadcast(weights)
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k).select("text")
        sums = share.mapInArrow(_follow_gradient(now, rate), schema).repartition(PARTS, "part").mapInArrow(_add_parts, schema).collect()  # PARTS rows
        if sums:
            weights = np.concatenate([np.frombuffer(r.weights) / r.seen for r in sorted(sums, key=lambda r: r.part)]).reshape(-1, CLASSES).astype(np.float32)
        now.unpersist()
    return weights


def score_texts(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` per document row; learns from the rows whose ``held_out`` is false.

    Scores are log10 probabilities of the whole text and its end.
    ``base_score`` uses smoothed word counts alone, ``score`` the model.  A
    NULL or empty text is just its end.  Without training texts every word is
    unseen.  Repeated rows each get their row; other columns are ignored.
    ``docs`` must come from files (see ``word_blocks``).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", F.coalesce("text", F.lit("")).alias("text"),
                       (~F.col("held_out")).cast("int").alias("weight"))
    buckets = bucket_count(rows)

    def count_and_class(words: pa.Array, counts: np.ndarray):
        classes = _word_classes(words)
        known = counts > 0
        return pa.array(counts * CLASSES + classes), {"tokens": np.bincount(classes, counts, CLASSES).astype(int).tolist(),
                                                      "distinct": np.bincount(classes[known], minlength=CLASSES).tolist()}

    answers = stored(answer_words(rows, split_tokens, count_and_class, buckets, "weight", "tokens array<long>, distinct array<long>"), "word-counts")
    sizes = {r.pos: r for r in answers.where(F.col("tokens").isNotNull()).select(F.posexplode(F.arrays_zip("tokens", "distinct")))
             .groupBy("pos").agg(F.sum("col.tokens").alias("tokens"), F.sum("col.distinct").alias("distinct")).collect()}  # CLASSES rows
    tokens = np.array([sizes[c].tokens if c in sizes else 0 for c in range(CLASSES)], float)
    distinct = np.array([sizes[c].distinct if c in sizes else 0 for c in range(CLASSES)], float)

    weights = docs.sparkSession.sparkContext.broadcast(train_classes(rows.where("weight = 1"), rounds))

    def keep(block: Block) -> pa.Table:
        """Per row, the log probability of its tokens' classes."""
        classes, contexts = _contexts(block)
        logs = np.empty(len(classes))
        for i in range(0, len(classes), CHUNK):
            shares = _class_shares(weights.value, contexts[:, i:i + CHUNK])
            logs[i:i + CHUNK] = np.log10(np.maximum(shares[np.arange(len(shares)), classes[i:i + CHUNK]], 1e-30))
        return block.rows.select(["doc_id", "held_out"]).append_column("classes", pa.array(np.add.reduceat(logs, _starts(block.lengths))))

    def finish(kept: pa.Table, lengths: np.ndarray, codes: np.ndarray, values: pa.Array) -> pa.Table:
        counts, classes = np.divmod(values.to_numpy(), CLASSES)
        base = np.log10((counts + 1) / (tokens.sum() + distinct.sum() + 1))
        within = np.log10((counts + 1) / (tokens + distinct + 1)[classes])
        total = lambda per_word: np.add.reduceat(per_word[codes], _starts(lengths))
        return pa.table({"doc_id": kept.column("doc_id"), "held_out": kept.column("held_out"), "n_tokens": pa.array(lengths, pa.int64()),
                         "n_known": total((counts > 0).astype(np.int64)), "train_tokens": np.full(len(lengths), int(tokens.sum())),
                         "base_score": total(base), "score": total(within) + _column(kept, "classes").to_numpy()})

    return apply_answers(rows, split_tokens, answers, keep, finish, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                         "train_tokens long, base_score double, score double", buckets)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths[:-1])]).astype(np.int64)


def run_score_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document; one in seven, by a hash of its id, is held out of training."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out))
