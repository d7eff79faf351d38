"""The draw towards a target set, against a plain version of the same sums."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from carlot.llm.spans import crc32_spans, hash_spans
from carlot.llm.target_resampling import intern_spans, resample
from tests.llm import plain


def plain_draw(docs, target, percent=25, buckets=10_000):
    def features(text):
        w = plain.plain_words(text)
        return w + [f"{a} {b}" for a, b in zip(w, w[1:])]

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for _, text in rows for f in features(text)) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc, text in docs:
        f = features(text)
        weight = sum(gain(bucket(x)) for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(plain.plain_words(text)) >= 20))
    best = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = [*range(1, len(best) * percent // 100 + 1)]
    return [(*r[:4], rank) for r, rank in zip(best, ranks + [None] * len(best))] + [(*r[:4], None) for r in rows if not r[4]]


@pytest.mark.parametrize("percent", [25, 100])
def test_draw_equals_the_plain_version(spark, percent):
    # Made up for the test: also long words, a missing id and rows that repeat.
    docs = plain.made_up_docs(150, seed=5) + [(None, "w1 w2 " * 15), (500, "ß" * 70 + " the " + "ß" * 70), (501, "the of " * 20_000)]
    docs += docs[:10]
    target = [(f"i{i}", t) for i, (_, t) in enumerate(plain.made_up_docs(40, seed=6))]
    frame = spark.createDataFrame([(i, t, "other", 1) for i, t in docs], "doc_id long, text string, score string, part long").repartition(5)
    got = resample(frame, spark.createDataFrame(target, "item_id string, text string"), percent).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got), key=key) == sorted(plain_draw(docs, target, percent), key=key)


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in resample(docs, docs.where("false"), 100).collect()] == [1]
    assert resample(docs.where("false"), docs).collect() == []


def test_equal_keys_of_different_bytes_stay_apart():
    data = np.frombuffer(b"same hash but other bytes same hash", np.uint8)
    starts, ends = np.array([0, 5, 10, 14, 20, 26, 31]), np.array([4, 9, 13, 19, 25, 30, 35])
    table, slots = intern_spans(data, starts, ends, np.full(7, 3, np.uint64))
    words = [bytes(data[i:j]) for i, j in zip(starts, ends)]
    assert len(set(slots.tolist())) == len(set(words)) == 5 and slots[0] == slots[5] and slots[1] == slots[6]
    assert (hash_spans(data, starts, ends)[[0, 1]] == hash_spans(data, starts, ends)[[5, 6]]).all()


def test_hashes_equal_those_of_the_libraries():
    data = np.frombuffer(np.random.default_rng(1).bytes(4000), np.uint8)
    starts = np.arange(0, 3900, 13)
    ends = starts + np.arange(len(starts)) % 90
    spans = [bytes(data[i:j]) for i, j in zip(starts, ends)]
    assert hash_spans(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(s, seed=42) for s in spans]
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(s) for s in spans]
    assert len(crc32_spans(data, starts[:0], ends[:0])) == len(hash_spans(data, starts[:0], ends[:0])) == 0
