"""Quality rules from repetition: texts that mostly repeat themselves go.

Rolling hashes of several lengths find, in numpy and for many texts at once,
the word n-grams that a text holds twice or more.  A text fails if too large a
part of its characters lies inside such n-grams or in repeated lines, if its
five-word windows repeat too much, if it is short, or if it is mostly symbols.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.spans import byte_table, hash_spans, slices, text_bytes, word_spans

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of the windows behind n_repeat_words
BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """What a text may hold.  Shares are of its characters in words; a passage
    found twice counts both times, so these limits are twice what they would
    be for the copies alone."""
    min_words: int = 10
    repeat_words: float = 0.20
    inside_ngrams: dict[int, float] = field(default_factory=lambda: {6: 0.28, 8: 0.24, 10: 0.20})
    inside_lines: float = 0.20
    symbols_per_word: float = 0.10


def _repeated(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the places ``at`` whose key another of them has too."""
    order = at[np.argsort(keys[at])]
    later = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
    return np.sort(order[np.union1d(later - 1, later)])


def _covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """Flags of ``n`` words: inside one of the windows of ``length`` words that begin ``at``."""
    steps = np.zeros(n + 1, np.int32)
    steps[at] += 1
    steps[at + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _line_repeats(text: str | None) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and their characters in words."""
    seen, count, chars = set(), 0, 0
    for line in (text or "").split("\n"):
        if line in seen:
            count += 1
            chars += len(line) - sum(map(line.count, WHITE))
        elif line.strip(WHITE):
            seen.add(line)
    return count, chars


def _measure(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines, and
    for each length the words and characters inside repeated n-grams."""
    data, begins = text_bytes(texts)
    starts, ends, first = word_spans(byte_table(lambda b: chr(b) not in WHITE)[data], begins)
    per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])
    chars_before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    chars = chars_before[ends] - chars_before[starts]
    symbols_before = np.concatenate([[0], np.cumsum(byte_table(lambda b: chr(b) in SYMBOLS)[data], dtype=np.int64)])
    lines = np.array([_line_repeats(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    out = {"n_words": np.diff(first), "word_chars": per_text(chars), "n_symbols": np.diff(symbols_before[begins]),
           "n_dup_lines": lines[:, 0], "dup_line_chars": lines[:, 1]}

    n = len(starts)
    text_of = np.repeat(np.arange(len(texts)), out["n_words"])
    words = hash_spans(data, starts, ends)
    rolled, length = text_of.astype(np.uint64), 0  # n-grams of different texts differ
    at = np.arange(n)
    for wanted in sorted(lengths):
        while length < wanted:
            rolled = rolled[:max(0, n - length)] * BASE + words[length:]
            length += 1
        # A repeated n-gram is made of shorter ones that repeat too.
        at = at[at <= n - length]
        at = _repeated(rolled, at[text_of[at] == text_of[at + length - 1]])
        inside = _covered(at, length, n)
        out |= {f"words_{length}": per_text(inside), f"chars_{length}": per_text(np.where(inside, chars, 0))}
    return out


def measure_repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` per document row.

    ``kept`` is false where any rule fails; ``base_failed`` tells of the two
    rules on words alone.  NULL and empty texts have no words and fail.
    Repeated rows each get their row; a NULL ``doc_id`` stays NULL; other
    columns are ignored.  Every text is measured whole, within one task.
    """
    lengths = sorted({WINDOW, *rules.inside_ngrams})
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", *(f"{k}_{n}" for n in lengths for k in ("words", "chars"))]

    def run(batches):
        for batch in slices(batches, "text"):
            found = _measure(batch.column("text"), lengths)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in counts)], names=["doc_id", *counts])

    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in counts)) \
        .withColumn("n_repeat_words", F.col(f"words_{WINDOW}"))
    share = lambda c, limit: F.col(c) > F.lit(limit) * F.col("word_chars")
    base = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > F.lit(100 * rules.repeat_words) * F.col("n_words"))
    failed = base | share("dup_line_chars", rules.inside_lines) | (F.col("n_symbols") > rules.symbols_per_word * F.col("n_words"))
    for n, limit in rules.inside_ngrams.items():
        failed |= share(f"chars_{n}", limit)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), (~failed).alias("kept"),
                           "dup_line_chars", *(f"chars_{n}" for n in rules.inside_ngrams))


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return measure_repetition(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
