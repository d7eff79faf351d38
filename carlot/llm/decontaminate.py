"""Benchmark passages in training documents, found by winnowing.

A *window* is ``window`` consecutive words of a benchmark item, or the whole
item when it is shorter.  The fingerprint of a window is the smallest hash of
the ``gram``-word sequences in it, so equal windows have equal fingerprints
wherever they stand, and neighbouring windows mostly share theirs.  Documents
are joined with the benchmark on these fingerprints only; around each hit the
windows themselves are compared word for word.  No shared window is missed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.texts import bind, plain_words, positions, stored


def _fingerprints(words: Column, length: int, gram: int) -> Column:
    """Per window of ``length`` words, the smallest hash of its ``gram``-word sequences."""
    k = min(gram, length)
    per_window = length - k + 1
    grams = lambda h: F.transform(positions(F.size(h) - (k - 1)), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(k)]))
    mins = lambda g: F.transform(positions(F.size(g) - (per_window - 1)), lambda i: F.array_min(F.slice(g, i + 1, per_window)))
    return bind(bind(F.transform(words, lambda w: F.xxhash64(w)), grams), mins)


def _anchors(words: Column, length: int, gram: int) -> Column:
    """Where the fingerprint changes from one window to the next, as
    (length, place, print) structs.  A fingerprint that stays is repeated often
    enough that every window lies fewer than ``reach`` windows after its anchor."""
    reach = length - min(gram, length) + 1
    starts = lambda m: F.filter(positions(F.size(m)), lambda i: (i % reach == 0) | (F.get(m, i) != F.get(m, i - 1)))
    return bind(_fingerprints(words, length, gram), lambda m: F.transform(starts(m), lambda i: F.struct(
        F.lit(length).alias("length"), i.alias("place"), F.get(m, i).alias("print"))))


def _window_text(words: Column, start: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice(words, start + 1, length))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """One row per document row: ``doc_id, n_words, n_hit, n_items, items,
    contaminated``.

    ``n_hit`` counts the words inside any window that also stands in a
    benchmark item, ``items`` holds the ids of these items as sorted strings.
    NULL and empty texts have no words and hit nothing, on either side; an
    empty benchmark leaves every document clean; repeated rows each get their
    row; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    windows = stored(items.select("item", "length", "words", F.explode(positions(F.size("words") - F.col("length") + 1)).alias("start"))
                     .select("item", "length", _window_text(F.col("words"), F.col("start"), F.col("length")).alias("passage"))
                     .groupBy("length", "passage").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most `window` values
    doc = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text", "doc_id").alias("key2"))
    if not lengths:
        return doc.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                          F.lit(0).cast("long").alias("n_items"), F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    prints = stored(_per_length(windows.withColumn("words", F.split("passage", " ")), lengths, gram), "benchmark-prints")

    # Every document folds back into one row before the shuffle, with the places of its hits.
    anchored = doc.select("key", "key2", "doc_id", F.monotonically_increasing_id().alias("row"), plain_words(F.col("text")).alias("words"))
    found = anchored.select("key", "key2", "doc_id", "row", F.size("words").alias("n_words"),
                            F.explode_outer(F.concat(*[_anchors(F.col("words"), n, gram) for n in lengths])).alias("a")) \
        .select("key", "key2", "doc_id", "n_words", "row", "a.length", "a.place", "a.print") \
        .join(prints.withColumn("known", F.lit(True)), ["length", "print"], "left") \
        .groupBy("key", "key2", "doc_id", "n_words", "row") \
        .agg(F.collect_list(F.when(F.col("known"), F.struct("length", "place"))).alias("hits"))
    found = stored(found, "fingerprint-hits")

    # Only documents with a hit are split into words again, to compare whole windows around each anchor.
    spans = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(
        F.sequence(h["place"], h["place"] + h["length"] - F.least(h["length"], F.lit(gram))),
        lambda i: F.struct(h["length"].alias("length"), i.alias("start"))))))
    hit_docs = found.where(F.size("hits") > 0).select("key", "key2", "hits").dropDuplicates(["key", "key2"])
    candidates = hit_docs.join(doc.select("key", "key2", "text").dropDuplicates(["key", "key2"]), ["key", "key2"]) \
        .select("key", "key2", spans.alias("spans"), plain_words(F.col("text")).alias("words")) \
        .select("key", "key2", F.explode(bind(F.col("words"), lambda w: F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["length"].alias("length"), _window_text(w, s["start"], s["length"]).alias("passage"))))).alias("s")) \
        .select("key", "key2", "s.*")
    matches = candidates.join(windows, ["length", "passage"]).select("key", "key2", "start", "length", "items")
    totals = matches.groupBy("key", "key2").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(start, start + length - 1)"))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.select("key", "key2", "doc_id", "n_words").join(totals, ["key", "key2"], "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def _per_length(windows: DataFrame, lengths: list[int], gram: int) -> DataFrame:
    """The distinct fingerprints of benchmark windows, per window length."""
    each = [windows.where(F.col("length") == n).select("length", F.get(_fingerprints(F.col("words"), n, gram), F.lit(0)).alias("print"))
            for n in lengths]
    out = each[0]
    for e in each[1:]:
        out = out.union(e)
    return out.distinct()


def run_decontaminate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of every document, the item ids as one digest."""
    docs, benchmark = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
