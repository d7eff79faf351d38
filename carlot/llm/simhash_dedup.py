"""Near-duplicate documents by SimHash, found by meeting Hamming balls.

Two fingerprints at most ``max_bits`` apart have a common variant half-way:
one reaches it by flipping at most ``max_bits // 2`` bits, the other by the
rest.  Every fingerprint therefore emits all its variants within half the
distance; the shuffle brings equal variants together, and the members of each
meeting point are linked to the one nearest to it, which is a true link for
every one whose flips and those of the nearest add up to ``max_bits`` or less.
A meeting point has at most as many members as a fingerprint has variants,
and gives one link per member, so dense groups never turn into all pairs.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.components import connected_components
from carlot.llm.texts import stored


def _simhash(shingle: int, seed: int = 42):
    digest = xxhash.xxh64_intdigest

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()  # bytes: ASCII letters and ASCII white space only
        if not words:
            return 0
        ends = np.cumsum([len(w) + 1 for w in words])
        joined, k = b" ".join(words), min(shingle, len(words))
        starts = [0, *ends[:len(words) - k].tolist()]
        h = np.array([digest(joined[a:b - 1], seed) for a, b in zip(starts, ends[k - 1:].tolist())], np.uint64)
        ones = np.zeros(64, np.int64)
        for part in range(0, len(h), 65536):
            bits = np.unpackbits(h[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
        return int(np.packbits(2 * ones > len(h), bitorder="little").view(np.int64)[0])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([fingerprint(t.as_py()) for t in batch.column("text")], pa.int64())],
                                             names=["doc_id", "print"])
    return run


def simhash(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, print`` per row: the 64-bit SimHash of the text's
    ``shingle``-word sequences, repeats included; 0 for a text without words."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_simhash(shingle), "doc_id long, print long")


def _flips(bits: int, at_most: int) -> list[tuple[int, int]]:
    """(mask, number of set bits) of every way to flip at most so many of the lowest ``bits`` bits."""
    return [(sum(1 << b for b in chosen), n) for n in range(at_most + 1) for chosen in itertools.combinations(range(bits), n)]


def _ball(max_bits: int) -> list[tuple[int, int]]:
    """The variants a fingerprint emits.  For an odd distance the outermost
    ones need flips within one half of the bits only: of an odd number of
    differing bits, one half always holds the larger part."""
    masks = _flips(64, max_bits // 2)
    if max_bits % 2:
        n = max_bits // 2 + 1
        masks += [(m << half, n) for half in (0, 32) for m, k in _flips(32, n) if k == n]
    return [(m - 2 ** 64 if m >= 2 ** 63 else m, n) for m, n in masks]


def _mask_array(masks: list[tuple[int, int]]):
    return F.expr("array(" + ",".join(f"struct({m}L, {n})" if m > -2 ** 63 else f"struct(bigint('{m}'), {n})" for m, n in masks) + ")")


def _with_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that can have a link at all: of two at most ``max_bits``
    apart, one half differs in at most ``max_bits // 2`` bits."""
    halves = F.array(F.struct(F.lit(0).alias("side"), F.col("print").bitwiseAND(2 ** 32 - 1).alias("half")),
                     F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("print", 32).alias("half")))
    sides = prints.select("print", F.inline(halves))
    held = sides.groupBy("side", "half").agg((F.count("*") > 1).alias("shared"))
    reach = sides.select("print", "side", "half", F.explode(_mask_array(_flips(32, max_bits // 2))).alias("m")) \
        .select("print", "side", F.col("half").bitwiseXOR(F.col("m.col1")).alias("half"), (F.col("m.col2") > 0).alias("moved"))
    met = reach.join(held, (reach.side == held.side) & (reach.half == held.half) & (reach.moved | held.shared), "left_semi")
    return met.select("print").distinct()


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that
    join all those at most ``max_bits`` apart, directly or through others."""
    near = stored(_with_neighbours(prints.select("print").distinct(), max_bits), "near-prints")
    variants = near.select("print", F.explode(_mask_array(_ball(max_bits))).alias("m")) \
        .select("print", F.col("print").bitwiseXOR(F.col("m.col1")).alias("variant"), F.col("m.col2").alias("flips"))
    meeting = Window.partitionBy("variant").orderBy("flips", "print")
    met = variants.select("print", "flips", F.first(F.struct("print", "flips")).over(meeting).alias("nearest"))
    return met.where((F.col("print") != F.col("nearest.print")) & (F.col("flips") + F.col("nearest.flips") <= max_bits)) \
        .select(F.col("print").alias("a"), F.col("nearest.print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, print, component_id`` per document row; rows linked through
    fingerprints at most ``max_bits`` apart share the smallest ``doc_id`` of
    them all.

    NULL, empty and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows each get their row.  A component of only NULL ids
    has a NULL ``component_id``.  An empty table gives no rows.
    """
    prints = stored(simhash(docs, shingle), "simhash")
    roots = connected_components(link_fingerprints(prints, max_bits)).select(F.col("node").alias("print"), "root")
    ids = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = stored(ids, "print-roots")
    first = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(ids.join(first, "root").select("print", "component_id"), "print")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
