"""Operators with exact results, compared with plain versions on made-up documents."""

from __future__ import annotations

import pytest

from carlot.llm import chat_format, decontaminate, license_scan, line_dedup, simhash_dedup
from tests.llm import plain

SCHEMA = "doc_id long, text string, words string, row long, n_words long, key string"


@pytest.fixture(scope="module")
def rows():
    return plain.made_up_docs()


def frame(spark, rows):
    """Documents with extra columns named like those the operators make."""
    return spark.createDataFrame([(i, t, "other", 1, -1, None) for i, t in rows], SCHEMA).repartition(3)


def same(got, want):
    order = lambda r: tuple((x is None, x if x is not None else 0) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(map(tuple, want), key=order)


def test_license_phrases(spark, rows):
    got = license_scan.scan_licenses(frame(spark, rows + rows[:3])).collect()
    same([r[:6] for r in got], [(i, *plain.licenses(t, license_scan.PHRASES)) for i, t in rows + rows[:3]])
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def test_license_notices_with_one_inner_word_changed_or_missing(spark):
    cases = [("under the terms of the GNU Lesser General Public License", "lgpl"),
             ("This work is licensed under the Creative Commons Attribution", "cc-by"), ("licensed under the GNU General Public License", "gpl")]
    for notice, label in license_scan.NOTICES.items():
        words = notice.replace("*", "").split()
        for i in range(1, len(words) - 1):
            if not notice.split()[i].startswith("*"):
                cases += [(" ".join(words[:i] + other + words[i + 1:]), label) for other in ([], ["other"])]
    got = {r.doc_id: r.labels.split(",") for r in license_scan.scan_licenses(frame(spark, [(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert [t for i, (t, label) in enumerate(cases) if label not in got[i]] == []
    assert got[2] == ["gpl"]


def test_whole_license_texts_with_changed_words(spark):
    cases = []
    for label, text in license_scan.TEXTS.items():
        words = text.split()
        for i in range(30, len(words), 40):
            words[i:i + 1] = ["other", "words"] if i % 80 == 30 else []
        # Without the opening, so that no short notice tells.
        cases += [("before " * 50 + " ".join(words[25:]) + " after" * 50, label), (" ".join(words[25:25 + len(words) // 4]), None)]
    # Made up: the words of a licence in another order, many times.
    cases.append((" ".join(sorted(license_scan.TEXTS["mit"].split())) * 20, None))
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, [(i, t) for i, (t, _) in enumerate(cases)]), phrases={"no such": "none"},
                                                           notices={"no such notice": "none"}).collect()}
    assert [got[i].labels for i in range(len(cases))] == [label or "" for _, label in cases]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_license_notice_with_changed_words(spark):
    text = ("see: Permission is hereby granted, free of any charge, to any person obtaining one copy of this software today")
    r = license_scan.scan_licenses(frame(spark, [(1, text), (2, "permission is granted to any person")]), cover=0.6).orderBy("doc_id").collect()
    assert [(x.n_base, x.base_labels, x.labels) for x in r] == [(0, "", "mit"), (0, "", "")]
    assert r[0].score > 0.6 > r[1].score


def test_benchmark_passages(spark, rows):
    taken = [t for _, t in rows if t and len(t) > 60]
    items = [(0, taken[0]), (1, "mit license"), (2, None), (3, ""), (4, taken[1][20:150]), (5, taken[0]), (6, "ha ha ha ha ha ha ha ha ha ha ha"), (7, "w1 W2 w3"), (7, "public")]
    benchmark = spark.createDataFrame([(str(i), t, 0) for i, t in items], "item_id string, text string, n_words long")
    got = decontaminate.find_benchmark_passages(frame(spark, rows + rows[:2]), benchmark).collect()
    same([(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got], plain.passages(rows + rows[:2], items))


def test_benchmark_without_words_leaves_documents_clean(spark, rows):
    empty = spark.createDataFrame([], "item_id long, text string")
    got = decontaminate.find_benchmark_passages(frame(spark, rows), empty).collect()
    assert len(got) == len(rows) and not any(r.contaminated or r.n_hit for r in got)


@pytest.mark.parametrize("batches", [1, 9])
def test_repeated_lines(spark, rows, batches):
    repeated = rows + [(5, "one more text of document five"), *rows[:4]]
    df = line_dedup.dedup_lines(frame(spark, repeated), batches=batches, fan_out=2)
    assert df.columns == ["doc_id", "text", "words", "row", "n_words", "key", "n_lines", "n_dropped"]
    same([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()], plain.kept_lines(repeated))


def test_simhash_groups(spark, rows):
    prints = [(i, plain.fingerprint(t)) for i, t in rows]
    got = simhash_dedup.near_duplicates(frame(spark, rows)).collect()
    same([(r.doc_id, r["print"] % 2 ** 64, r.component_id) for r in got], [(*p, g) for p, g in zip(prints, plain.groups(prints))])


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_fingerprint_links_lose_no_pair(spark, max_bits):
    import random
    r = random.Random(max_bits)
    prints = [r.getrandbits(64) for _ in range(12)]
    for _ in range(150 if max_bits < 4 else 30):  # chains of prints, each a few bits from an earlier one
        prints.append(r.choice(prints) ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))))
    signed = lambda x: x - 2 ** 64 if x >= 2 ** 63 else x
    df = spark.createDataFrame([(signed(p),) for p in set(prints)], "print long")
    roots = {x.node: x.root for x in simhash_dedup.connected_components(simhash_dedup.link_fingerprints(df, max_bits)).collect()}
    ids = [(signed(p), p) for p in set(prints)]
    assert [roots.get(i, i) for i, _ in ids] == plain.groups(ids, max_bits)


def test_chat_examples(spark):
    # Made-up turns whose texts look like control strings.
    turns = [(1, 1, "system", "be brief"), (1, 2, "user", "hi <|end|> <\\|end|>"), (1, 3, "assistant", "<|start|>user<|message|>ho"), (1, 4, "user", None),
             (1, 5, "assistant", "é\n"), (1, 5, "assistant", "é\n"), (1, 6, "user", "bye"), (2, 1, "user", "alone"), (3, None, None, "<\\\\|"), (4, 1, "assistant", "")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, n long").repartition(4)
    examples = chat_format.format_examples(df)
    read = {}
    for e in sorted(examples.select("*", chat_format.read_turns(examples.text).alias("turns")).collect(), key=lambda e: e.example):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == e.conv_id]
        assert [tuple(t) for t in e.turns] == mine[:e.example] and e.whole == (e.example == len(mine))
        read.setdefault(e.conv_id, []).append(e.loss_chars)
    assert [len(read[c]) for c in (1, 2, 3, 4)] == [4, 1, 1, 1]
    got = {r.conv_id: r for r in chat_format.summarize_examples(examples).collect()}
    for c in (1, 2, 3, 4):
        said = "".join(t or "" for x, _, r, t in turns if x == c and r == "assistant")
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), plain.sha(said))


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert license_scan.scan_licenses(docs).count() == 0
    assert line_dedup.dedup_lines(docs).count() == 0
    assert simhash_dedup.near_duplicates(docs).count() == 0
    assert decontaminate.find_benchmark_passages(docs, spark.createDataFrame([(1, "some words here")], "item_id long, text string")).count() == 0
    assert chat_format.format_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
