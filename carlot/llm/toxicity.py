"""Toxicity by weak supervision.

Labelled texts give lexicons: words and word beginnings that surely mark toxic
texts, however few of all toxic texts hold them.  The lexicons are dealt to voters;
two more voters look at patterns, insults close together and their share of
the text.  Over all texts, labelled or not, a generative model of the votes
estimates how often each voter fires on toxic and on clean texts and how the
voters repeat each other.  Its posterior labels train a linear classifier
over the lexicon entries, which scores every text.
"""

from __future__ import annotations

import math
import os
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.spans import slices
from carlot.llm.texts import bind, positions, stored
from carlot.llm.word_blocks import Block, _column, blocks

LEXICON_VOTERS = 12
VOTERS = LEXICON_VOTERS + 2  # at most 2 ** VOTERS different votes
BEGINNINGS = (4, 5, 6)
BLOCK_WORDS = 250_000
SKETCHES = 4  # near copies share at least one of so many
REPEATS = 0.3  # correlation, given the label, from which one voter counts as repeating another
EDGES = string.punctuation + "«»“”„’…¡¿"


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights; a text's score is the logistic of
    ``bias`` and the weights of the entries it holds."""
    lexicon: dict[str, int]
    weights: np.ndarray
    bias: float


def _entries(word: str) -> list[str]:
    """The lexicon entries a word can match: itself and its beginnings."""
    word = word.strip(EDGES).lower()
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def _split(rows: pa.Table) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.fill_null(_column(rows, "text"), ""))


def _hits(block: Block, lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place among all words, and lexicon entry of every match."""
    found = [[lexicon[e] for e in _entries(w) if e in lexicon] for w in block.words.to_pylist()]
    places = np.flatnonzero(np.fromiter(map(len, found), np.int64, len(found))[block.codes]) if found else np.zeros(0, np.int64)
    per_place = [found[c] for c in block.codes[places]]
    places = np.repeat(places, [len(x) for x in per_place])
    rows = np.searchsorted(np.cumsum(block.lengths), places, side="right")
    return rows, places, np.fromiter((e for x in per_place for e in x), np.int64, len(places))


def _count_entries(batches):
    """Texts per lexicon entry, by label; words that a text has in ``common`` with its near copies don't count."""
    for block in blocks(slices(batches, "text"), _split, BLOCK_WORDS):
        toxic, common = _column(block.rows, "toxic").to_numpy(), _column(block.rows, "common")
        words, counts = block.words.to_pylist(), {}
        entries = {w: _entries(w) for w in words}
        ends = np.cumsum(block.lengths).tolist()
        for i, j, label, shared in zip([0, *ends], ends, toxic, common):
            own = {words[c] for c in np.unique(block.codes[i:j]).tolist()}
            own.difference_update(shared.as_py() or ())
            for entry in {e for w in own for e in entries[w]}:
                counts.setdefault(entry, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array([c[label] for c in counts.values()], pa.int64()) for label in (1, 0))],
                                         names=["entry", "toxic", "clean"])


def _with_common_words(texts: DataFrame) -> DataFrame:
    """``toxic, text, common`` of every text: where near copies with smaller ids
    exist, the words that the near copies with the smallest and the greatest id
    both hold.  Near copies mostly share the smallest hashes of their runs of
    three words.  The ids of near copies are broadcast, as the labels are."""
    smallest = lambda hashes, k: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.xxhash64(F.lit(k)))))
    runs = lambda w: F.transform(positions(F.greatest(F.size(w) - 2, F.lit(1))), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    sketches = stored(texts.select("doc_id", F.explode(bind(bind(F.split(F.coalesce("text", F.lit("")), " "), runs), lambda hashes: F.array(
        *[F.xxhash64(F.lit(k), smallest(hashes, 2 * k), smallest(hashes, 2 * k + 1)) for k in range(SKETCHES)]))).alias("sketch")), "sketches")
    least = sketches.groupBy("sketch").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    twins = sketches.join(least, "sketch").where("first_id < doc_id").groupBy("doc_id").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    twins = stored(twins, "near-copies")
    pairs = twins.select("first_id", "last_id").distinct()
    compared = texts.join(F.broadcast(twins.select(F.explode(F.array("first_id", "last_id")).alias("doc_id")).distinct()), "doc_id", "left_semi")
    for twin in ("first", "last"):
        pairs = pairs.join(compared.select(F.col("doc_id").alias(f"{twin}_id"), F.split(F.coalesce("text", F.lit("")), r"\s+").alias(twin)), f"{twin}_id")
    pairs = pairs.groupBy("first_id", "last_id").agg(F.first(F.array_intersect("first", "last")).alias("common"))  # an id may repeat
    found = texts.join(F.broadcast(twins), "doc_id", "left")
    alone = found.where("first_id IS NULL").select("toxic", "text", F.lit(None).cast("array<string>").alias("common"))
    return alone.unionByName(found.where("first_id IS NOT NULL").join(pairs, ["first_id", "last_id"]).select("toxic", "text", "common"))


def find_lexicon(docs: DataFrame, chosen: DataFrame) -> list[str]:
    """Entries that mark toxic texts more surely than chance would bring forth
    among all entries, with ten toxic texts or more to a clean one.  Of near
    copies, one counts in full and the others by what they say otherwise, so
    neither a copied text nor a form letter speaks for itself many times.
    ``chosen`` is small enough to broadcast and bounds the lexicon."""
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    n_toxic, n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counted = stored(_with_common_words(texts).mapInArrow(_count_entries, "entry string, toxic long, clean long")
                     .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "entry-counts")
    # Log-likelihood ratio of the entry's own toxic share against that of all texts.
    share, holders = (n_toxic + 1) / (n + 2), F.col("toxic") + F.col("clean")
    gain = lambda count, usual: F.when(count > 0, count * F.log(count / (holders * usual))).otherwise(0.0)
    surety = gain(F.col("toxic"), share) + gain(F.col("clean"), 1 - share)
    found = counted.withColumn("surety", surety).where((F.col("toxic") > holders * share) & (F.col("toxic") >= 10 * F.col("clean"))
                                                       & (F.col("surety") > math.log(max(counted.count(), 1))))
    names = [r.entry for r in found.orderBy(F.desc("surety"), "entry").collect()]
    # A beginning already matches every word and longer beginning that starts with it.
    known = set(names)
    return [e for e in names if not any(e.removesuffix("*")[:n] + "*" in known for n in BEGINNINGS if n < len(e.removesuffix("*")))]


def _vote(lexicon: dict[str, int]):
    """The votes of each text as bits, and the lexicon entries it holds."""
    # Entries that begin alike go to one voter, for they fire on the same words.
    voter = np.array([zlib.crc32(e[:BEGINNINGS[0]].encode()) % LEXICON_VOTERS for e in lexicon])

    def run(batches):
        for block in blocks(slices(batches, "text"), _split, BLOCK_WORDS):
            rows, places, entries = _hits(block, lexicon)
            votes = np.zeros(len(block.lengths), np.int64)
            np.bitwise_or.at(votes, rows, 1 << voter[entries])
            at, first = np.unique(places, return_index=True)
            close = (np.diff(at) <= 10) & (np.diff(rows[first]) == 0)
            np.bitwise_or.at(votes, rows[first][1:][close], 1 << LEXICON_VOTERS)
            votes |= (np.bincount(rows[first], minlength=len(votes)) * 100 > block.lengths).astype(np.int64) << (LEXICON_VOTERS + 1)
            held = [[] for _ in votes]
            for r, e in np.unique(np.stack([rows, entries], axis=1), axis=0).tolist():
                held[r].append(e)
            yield pa.RecordBatch.from_arrays([_column(block.rows, "toxic"), pa.array(votes), pa.array(held, pa.list_(pa.int32()))], names=["toxic", "votes", "entries"])
    return run


def label_posteriors(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic label for each row of 0/1 ``votes``, seen
    ``counts`` times: expectation maximisation of how often every voter fires
    per label, each vote weighing less the more others of a text repeat it.  ``known``
    holds labels that are given, NaN elsewhere."""
    label = np.where(votes.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        label = np.where(np.isnan(known), label, known)
        rates, repeats = [], np.zeros((votes.shape[1],) * 2)
        for share in (label, 1 - label):
            w = counts * share
            rate = (w @ votes + 0.1) / (w.sum() + 1)
            off = votes - rate
            spread = (off * w[:, None]).T @ off / (w.sum() + 1)
            scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
            repeats = np.maximum(repeats, spread / np.outer(scale, scale))
            rates.append(rate)
        repeats = np.where(repeats > REPEATS, repeats, 0)
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        prior = np.clip(counts @ label / counts.sum(), 1e-4, 1 - 1e-4)
        odds = np.log(prior / (1 - prior))
        for cast, evidence in ((votes, on), (1 - votes, off)):  # those of one text that say the same share their weight
            odds = odds + (cast / np.maximum(cast @ repeats, 1)) @ evidence
        label = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return label


def _fit_linear(held: list[list[int]], labels: np.ndarray, counts: np.ndarray, size: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features by adaptive gradient steps."""
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    entry = np.fromiter((e for x in held for e in x), np.int64, len(row))
    w, squares, share = np.zeros(size + 1), np.full(size + 1, 1e-9), counts / counts.sum()
    for _ in range(rounds):
        sums = np.bincount(row, w[entry], len(held)) + w[size]
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) * share
        step = np.append(np.bincount(entry, error[row], size) + 1e-6 * w[:size], error.sum())
        squares += step * step
        w -= 0.5 * step / np.sqrt(squares)
    return w[:size], float(w[size])


def choose_patterns(patterns: DataFrame, limit: int) -> DataFrame:
    """``entries, votes, weight`` of all patterns, weighing as much as their
    ``count``.  Of more than ``limit``, frequent ones stay as they are and each
    rare one stays with a chance in proportion to its count, weighing as much
    as those it stands for."""
    n, total = patterns.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    least = total / limit if n > limit else 0.0
    chance = F.pmod(F.xxhash64("entries", "votes"), F.lit(1 << 30)) / float(1 << 30)
    return patterns.where(chance * least < F.col("count")).select("entries", "votes", F.greatest(F.col("count").cast("double"), F.lit(least)).alias("weight"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 1_000_000, max_fitted: int = 20_000) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    All labelled texts give the lexicon, or about ``max_labelled`` where there
    are more, for their labels are broadcast.  Texts with equal entries and
    votes train the classifier as one pattern with their number as its weight;
    of more than ``max_fitted`` patterns a representative choice does.  The
    votes are counted over all texts.  Without toxic labels the
    model finds nothing toxic.
    """
    chosen = stored(labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    labelled = chosen.count()
    if labelled > max_labelled:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(labelled)) < max_labelled)
    names = find_lexicon(docs, chosen)
    lexicon = {e: i for i, e in enumerate(names)}
    if not lexicon:
        return ToxicityModel({}, np.zeros(0), -5.0)
    votes = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("toxic", "text")
                   .mapInArrow(_vote(lexicon), "toxic int, votes long, entries array<int>"), "toxicity-votes")
    seen = votes.groupBy("votes", "toxic").count().orderBy("votes", "toxic").collect()  # at most 3 * 2 ** VOTERS rows
    bits = np.array([[r.votes >> v & 1 for v in range(VOTERS)] for r in seen], float)
    counts = np.array([r["count"] for r in seen], float)
    known = np.array([np.nan if r.toxic is None else r.toxic for r in seen], float)
    posterior = dict(zip((r.votes for r in seen), label_posteriors(bits, counts, known)))
    patterns = stored(votes.where("votes > 0").groupBy("entries", "votes").count(), "toxicity-patterns")
    sample = choose_patterns(patterns, max_fitted).collect()  # about max_fitted rows at most
    silent = counts[bits.sum(axis=1) == 0].sum()
    labels_ = np.array([posterior[r.votes] for r in sample] + [posterior.get(0, 0.0)])
    weights = np.array([r.weight for r in sample] + [max(silent, 1)], float)
    return ToxicityModel(lexicon, *_fit_linear([r.entries for r in sample] + [[]], labels_, weights, len(lexicon)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], score: str = "toxicity") -> DataFrame:
    """The columns ``keep`` of every row and the column ``score``, from 0 to 1;
    a NULL or empty text scores as one without any lexicon entry."""
    def run(batches):
        for block in blocks(slices(batches, "text"), _split, BLOCK_WORDS):
            rows, _, entries = _hits(block, model.lexicon)
            pairs = np.unique(np.stack([rows, entries], axis=1), axis=0)
            sums = np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], len(block.lengths)) if len(pairs) else np.zeros(len(block.lengths))
            scores = 1 / (1 + np.exp(-np.clip(sums + model.bias, -30, 30)))
            for batch in block.rows.select(keep).append_column(score, pa.array(scores)).combine_chunks().to_batches():
                yield batch

    columns = [*dict.fromkeys([*keep, "text"])]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*columns).mapInArrow(run, f"{schema}, `{score}` double")


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one in five, by a hash of the id, are held out of learning."""
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
