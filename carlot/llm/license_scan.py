"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words of a document is joined with the word pairs
of short licence templates.  A match at document word ``p`` and template word
``t`` votes for the diagonal ``p - t``, the place where the template would
start.  A phrase stands in the text where one diagonal collects all its pairs.
A longer notice may differ by a few words: pairs may also skip a word, in the
text or in the template, neighbouring diagonals are merged, and the notice
counts when enough of its words are covered, with all that tell it from others.
A whole licence text, of any length, votes with its runs of three words, and
counts where neighbouring diagonals together hold enough of them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.texts import plain_words

# Licence names whose words must stand consecutively, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of well-known notices, and a name that stands in many wordings; at most 64 words each.
# Words marked with * tell a licence from its relatives and must stand in the text.
NOTICES = {
    "licensed under the *apache license version *2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the *gnu *general public license version *3": "gpl-3.0",
    "licensed under the *gnu *lesser general public license": "lgpl",
    "*gnu *lesser general public license": "lgpl",
    "this work is licensed under a *creative *commons *attribution": "cc-by",
    "licensed under *cc *by *nc 4 0": "cc-by-nc-4.0",
    "this source code form is subject to the terms of the *mozilla public license": "mpl",
}

# Whole licence texts, one file each, named for the label.
TEXTS = {path.stem: path.read_text() for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}


def _template_pairs(spark: SparkSession, phrases: dict, notices: dict) -> DataFrame:
    """One row per word pair of every template, for notices also of words with one between them."""
    rows = []
    signed = lambda bits: bits - (1 << 64) if bits >> 63 else bits
    for exact, group in ((True, phrases), (False, notices)):
        for text, label in group.items():
            words = text.replace("*", "").split()
            if not 2 <= len(words) <= 64:
                raise ValueError(f"a template needs 2 to 64 words: {text!r}")
            needed = signed(sum(1 << i for i, word in enumerate(text.split()) if word.startswith("*")))
            for gap in (1,) if exact else (1, 2):
                for i, (first, second) in enumerate(zip(words, words[gap:])):
                    rows.append(F.struct(*[F.lit(value).cast(kind).alias(name) for name, kind, value in (
                        ("template", "string", text), ("label", "string", label), ("exact", "boolean", exact), ("size", "int", len(words)),
                        ("needed", "long", needed), ("t", "int", i), ("both", "long", signed(1 << i | 1 << i + gap)),
                        ("t_first", "string", first), ("t_second", "string", second))]))
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("pair", F.xxhash64("t_first", "t_second"))


def _text_runs(spark: SparkSession, texts: dict) -> DataFrame:
    """One row per run of three words that a licence text holds once, in the form of the pairs; ``size`` is their number."""
    lines = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in texts.items()])
    words = spark.range(1).select(F.inline(lines)).select("label", plain_words(F.col("text")).alias("words"))
    runs = words.select("label", F.posexplode(F.arrays_zip(F.col("words").alias("t_first"), F.expr("slice(words, 2, size(words))").alias("t_middle"),
                                                           F.expr("slice(words, 3, size(words))").alias("t_second"))).alias("t", "run")).select("label", "t", "run.*")
    once = runs.where("t_second IS NOT NULL").groupBy("label", "t_first", "t_middle", "t_second").agg(F.min("t").alias("t"), F.count(F.lit(1)).alias("n")).where("n = 1")
    return once.select(F.concat(F.lit("text of "), "label").alias("template"), "label", F.lit(False).alias("exact"),
                       F.count(F.lit(1)).over(Window.partitionBy("label")).cast("int").alias("size"), "t", "t_first", "t_middle", "t_second",
                       F.xxhash64("t_first", "t_second").alias("pair"))


def scan_licenses(docs: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES, texts: dict = TEXTS,
                  slack: int = 2, cover: float = 0.8, drift: int = 24, text_cover: float = 0.5) -> DataFrame:
    """One row per document row: ``doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are their smallest and largest start.  ``labels`` adds the
    notices of which at least ``cover`` of the words, and all marked ones, lie
    on diagonals no more than ``slack`` apart, and the licence ``texts`` (label
    to text) of whose runs of three words at least ``text_cover`` lie on
    diagonals no more than ``drift`` from one of them.  ``score`` is the largest covered share of any
    template, 1 for a phrase.  A NULL or empty text has no words, no labels
    and score 0; repeated rows each get their row; other columns are ignored.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_words(F.col("text")).alias("words"))
    places = words.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(F.arrays_zip(
        F.col("words").alias("first"), F.expr("slice(words, 2, size(words))").alias("next"), F.expr("slice(words, 3, size(words))").alias("after"))))
    pairs = places.select("row", "doc_id", "n_words", "pos", F.col("col")["first"].alias("first"), F.col("col")["next"].alias("middle"),
                          F.posexplode(F.array(F.col("col")["next"], F.col("col")["after"])).alias("skipped", "second"))
    templates = _template_pairs(docs.sparkSession, phrases, notices)
    if texts:
        templates = templates.unionByName(_text_runs(docs.sparkSession, texts), allowMissingColumns=True)
    else:
        templates = templates.withColumn("t_middle", F.lit(None).cast("string"))
    # The templates are the function's own arguments, a row per word of them.
    votes = pairs.join(F.broadcast(templates), (F.xxhash64("first", "second") == F.col("pair"))
                       & (F.col("first") == F.col("t_first")) & (F.col("second") == F.col("t_second"))
                       & (~F.col("exact") | (F.col("skipped") == 0))
                       & (F.col("t_middle").isNull() | (F.col("skipped") == 1) & (F.col("middle") == F.col("t_middle"))), "left")
    # Most pairs match nothing; those of one document fold into one row before the shuffle.
    diagonals = votes.withColumn("start_word", F.when(F.col("template").isNotNull(), F.col("pos") - F.col("t"))) \
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "size", "needed", "start_word") \
        .agg(F.bit_or("both").alias("seen"), F.count("t_middle").alias("runs"))
    near = Window.partitionBy("row", "doc_id", "template").orderBy("start_word")
    merged = diagonals.withColumn("runs", F.sum("runs").over(near.rangeBetween(-drift, drift))).withColumn("opens", F.coalesce(F.col("start_word") - F.lag("start_word").over(near) > slack, F.lit(True))
                                  | F.col("exact")) \
        .withColumn("span", F.sum(F.col("opens").cast("int")).over(near)) \
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "size", "needed", "span") \
        .agg(F.min("start_word").alias("start_word"), F.bit_or("seen").alias("seen"), F.max("runs").alias("runs")) \
        .withColumn("share", F.when(F.col("runs") > 0, F.least(F.col("runs") / F.col("size"), F.lit(1.0))).otherwise(F.bit_count("seen") / F.col("size")))
    phrase = F.col("exact") & (F.col("share") == 1)
    whole = (F.col("runs") > 0) & (F.col("share") >= text_cover)
    notice = ~F.col("exact") & (F.col("share") >= cover) & (F.col("seen").bitwiseAND(F.col("needed")) == F.col("needed"))
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    return merged.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(phrase, True)).alias("n_base"),
        F.min(F.when(phrase, F.col("start_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(phrase | notice | whole, F.col("label")))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def run_scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
