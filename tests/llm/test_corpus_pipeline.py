"""All stages of the corpus pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

INSULTS = ["zorkface", "blimwit", "grubhead"]  # made up for the test


def corpus(r):
    """doc_id, text and what should become of the document."""
    words = [f"word{i}" for i in range(2000)]
    text = lambda n: " ".join(r.choices(words, k=n))
    passage, line, copied = text(30), "this line stands in two documents", text(80)
    rows = [(i, text(60), "kept") for i in range(300)]
    rows += [(300 + i, f"{text(30)} {INSULTS[i % 3]} {text(20)}", "toxic") for i in range(90)]
    rows += [(400, f"{text(40)}\n{line}", "kept"), (401, f"{text(40)}\n{line}", "line lost"), (402, copied, "kept")]
    # Copies lose their only line to the first; one of the empty texts then stands for all.
    rows += [(403, copied, "kept"), (404, copied, "copy")]
    rows += [(405, f"{text(20)} {passage} {text(20)}", "leaked"), (406, None, "copy"), (407, "", "copy"), (408, text(20_000), "kept")]
    return rows, passage


def test_stages_remove_what_they_should(spark, scratch):
    rows, passage = corpus(random.Random(8))
    stored = [(i, t, "en", "s", len(t or ""), 0.7, "x") for i, t, _ in rows]
    stored.append(stored[0])  # a repeated row
    spark.createDataFrame(stored, "doc_id long, text string, lang string, source string, n_chars long, toxicity double, ids string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(kind == "toxic")) for i, _, kind in rows if i < 390], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    ids = sorted(r.doc_id for r in got.select("doc_id").collect())
    assert ids == sorted([0] + [i for i, _, kind in rows if kind in ("kept", "line lost")])
    texts = {r.doc_id: r.decoded for r in got.where(F.col("doc_id") >= 390).collect()}
    assert texts[401] == rows[391][1].split("\n")[0] and texts[400] == rows[390][1] and texts[403] == ""


def test_every_stage_takes_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs.write.parquet(f"{scratch}/{name}")
        assert stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch).collect() == [], name
