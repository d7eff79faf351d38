"""The trie of conversation openings: which conversations begin alike.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it.  Keeping the nodes' state once instead of
once per member saves work in training and serving; the trie says how much.

Conversations are sorted by id over all tasks and indexed in shards of a few
thousand: for each position and turn, a bitset of the conversations that have
that turn there.  Walking depth first, the members of a node intersected with
such a posting are the members of a child; popcounts are their numbers.  Nodes
that several shards hold are then merged by a digest of their turns.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.llm.texts import stored

SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000
NO_ID = -(2 ** 63)  # stands for a NULL id, which sorts first
NODE = "conv_id long, depth long, path binary, n_convs long, n_ends long, turn_bytes long, ends array<long>, above array<binary>"


@dataclass
class PrefixTrie:
    """``nodes``: one row per node, named by ``conv_id`` (its smallest member)
    and ``depth``.  ``ends``: per ``path`` of a node, in pieces ordered by
    their first id, the members that have no further turn."""
    nodes: DataFrame
    ends: DataFrame


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: the (role, text) turns of each conversation in order
    of ``turn``, NULL first, then role and text.  A NULL role or text is
    empty; repeated rows stay repeated turns; rows without ``conv_id`` form one
    conversation; other columns are ignored."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def walk_shard(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes (rows as in ``NODE``) of some conversations, given by
    ascending id with a key and the bytes of each turn."""
    holders, ended = defaultdict(int), defaultdict(int)
    for i, keys in enumerate(turns):
        for position, key in enumerate(keys):
            holders[position, key] |= 1 << i
        ended[len(keys)] |= 1 << i
    trail, todo = [], [(b"", 0, (1 << len(ids)) - 1, 0)]
    while todo:
        path, depth, members, size = todo.pop()
        trail[depth:] = [path]
        first, ends = _first(members), members & ended[depth]
        # A node whose first member ends here also tells the nodes above it.
        above = trail[:depth] if ends and _first(ends) == first else None
        yield ids[first], depth, path, members.bit_count(), ends.bit_count(), size, [ids[i] for i in _bits(ends)], above
        rest = members ^ ends
        while rest:
            one = _first(rest)
            child = rest & holders[depth, turns[one][depth]]
            todo.append((hashlib.sha256(path + turns[one][depth]).digest()[:16], depth + 1, child, sizes[one][depth]))
            rest ^= child


def _first(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _first(bits)
        bits &= bits - 1


def build_prefix_trie(chats: DataFrame) -> PrefixTrie:
    """The trie of ``chats``, one row per conversation with its ``turns`` (see
    ``turn_lists``; NULL or no turns: a member of the root only).

    Nodes have ``path, conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves`` (childless nodes in the subtree) and ``saved_bytes``: the text
    bytes that members share, counted for every member but one of each node of
    the subtree.  No conversations give no nodes.  A NULL id sorts before all others.
    """
    keyed = chats.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.substring(F.unhex(F.sha2(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256)), 1, 16).alias("key"),
        F.octet_length(t["text"]).alias("bytes"))).alias("turns"))

    def index(batches):
        ids, turns, sizes, held = [], [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ids.append(row["conv_id"])
                turns.append([t["key"] for t in row["turns"]])
                sizes.append([t["bytes"] for t in row["turns"]])
                held += len(row["turns"])
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield from _rows(walk_shard(ids, turns, sizes))
                    ids, turns, sizes, held = [], [], [], 0
        if ids:
            yield from _rows(walk_shard(ids, turns, sizes))

    shards = stored(keyed.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(index, NODE), "trie-shards")
    merged = stored(shards.groupBy("path").agg(
        F.min_by("above", "conv_id").alias("above"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.min("turn_bytes").alias("turn_bytes")), "trie-nodes")
    return PrefixTrie(_sum_subtrees(merged), shards.where("n_ends > 0").select("path", "ends"))


def _rows(nodes: Iterator[tuple], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("path", pa.binary()), ("n_convs", pa.int64()), ("n_ends", pa.int64()),
                        ("turn_bytes", pa.int64()), ("ends", pa.list_(pa.int64())), ("above", pa.list_(pa.binary()))])
    held = []
    for node in nodes:
        held.append(node)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _sum_subtrees(merged: DataFrame) -> DataFrame:
    """Children, leaves and savings of every node.

    The nodes that a conversation is the smallest member of form a chain down
    to its end.  Within the chain a running sum serves; the chain's total then
    goes to each node above its top, so there is one row per conversation and
    level instead of one for each pair of a node and an ancestor.
    """
    chain = Window.partitionBy("conv_id")
    nodes = merged.select(
        "path", "conv_id", "depth", "n_convs", F.min("depth").over(chain).alias("top"), (F.max("depth").over(chain) > F.col("depth")).cast("long").alias("own_child"),
        F.sum((F.col("n_ends") == F.col("n_convs")).cast("long")).over(chain).alias("own_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("turn_bytes")).over(chain.orderBy(F.desc("depth"))).alias("own_saved"))
    chains = merged.groupBy("conv_id").agg(
        F.min("depth").cast("int").alias("top"), F.max("above").alias("above"), F.sum((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("turn_bytes")).alias("saved")).where("top > 0")
    given = chains.select("top", "leaves", "saved", F.posexplode(F.slice("above", F.lit(1), F.col("top"))).alias("level", "path")) \
        .groupBy("path").agg(F.sum((F.col("level") == F.col("top") - 1).cast("long")).alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parents = chains.select(F.col("conv_id").alias("child_id"), F.get("above", F.col("top") - 1).alias("path")) \
        .join(merged.select("path", F.col("conv_id").alias("parent_id")), "path").select("child_id", "parent_id")
    more = lambda own, given: (F.col(own) + F.coalesce(given, F.lit(0)))
    shown = lambda c: F.nullif(c, F.lit(NO_ID))
    return nodes.join(given, "path", "left").join(parents, (F.col("conv_id") == F.col("child_id")) & (F.col("depth") == F.col("top")), "left").select(
        "path", shown(F.col("conv_id")).alias("conv_id"), "depth",
        shown(F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_id"))).alias("parent_conv_id"),
        "n_convs", more("own_child", "children").alias("n_children"), more("own_leaves", "leaves").alias("n_leaves"), more("own_saved", "saved").alias("saved_bytes"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``path, ends_sha256``: digest of the ids that end at a node, ascending
    and joined by commas.  A digest needs all its ids in order, so those of one
    node pass through one task, a piece at a time."""
    def run(batches):
        path, digest = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = ",".join("" if i == NO_ID else str(i) for i in row["ends"]).encode()
                if row["path"] == path:
                    digest.update(b"," + text)
                    continue
                if digest:
                    out.append((path, digest.hexdigest()))
                path, digest = row["path"], hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in out], pa.binary()), pa.array([d for _, d in out], pa.string())], names=["path", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "ends_sha256"])

    return ends.repartition("path").sortWithinPartitions("path", F.get("ends", F.lit(0))).mapInArrow(run, "path binary, ends_sha256 string")


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """The nodes with the digest of the conversations that end at each."""
    return trie.nodes.join(digest_ends(trie.ends), "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def run_prefix_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trie of the conversations as they are stored."""
    return summarize_trie(build_prefix_trie(turn_lists(spark.read.parquet(os.path.join(sf_dir, "conversations.parquet")))))
