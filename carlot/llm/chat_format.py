"""Conversations as training examples, one per assistant reply.

An example holds every turn before the reply as context, then the reply, and
says which characters are to be learned: those of the reply only.  Turns that
no reply follows are kept in one more example without anything to learn.
A long conversation repeats its beginning in each of its examples, so the
output grows with the square of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: every ``<|``, also one
    escaped before, gets one more backslash between its two characters."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """``conv_id, example, whole, text, loss_start, loss_chars`` per example.

    ``text`` writes each turn as start mark, role, message mark, message and
    end mark; the ``loss_chars`` characters from ``loss_start`` (from 0) are
    the reply to learn.  ``whole`` marks the one example of a conversation that
    has all its turns.  Turns stand in the order of ``turn``, then role and
    text; repeated rows stay repeated turns; a NULL role or text is empty; a
    NULL ``conv_id`` is a conversation of its own; other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    opened = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE))
    chats = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.size("turns").alias("n"), F.transform("turns", lambda t: F.struct(
            (t["role"] == reply_role).alias("reply"), F.char_length(opened(t)).alias("head"), F.char_length(escape(t["text"])).alias("chars"),
            F.concat(opened(t), escape(t["text"]), F.lit(END)).alias("text"))).alias("turns"))
    last = F.sequence(F.lit(1), F.col("n"))
    ends = F.filter(last, lambda i: F.get("turns", i - 1)["reply"] | (i == F.col("n")))
    examples = chats.select("conv_id", "n", "turns", F.explode(ends).alias("example")) \
        .select("conv_id", "example", (F.col("example") == F.col("n")).alias("whole"), F.get("turns", F.col("example") - 1).alias("target"),
                F.array_join(F.slice("turns", F.lit(1), F.col("example"))["text"], "").alias("text"))
    return examples.select(
        "conv_id", "example", "whole", "text",
        (F.char_length("text") - F.lit(len(END)) - F.col("target.chars")).alias("loss_start"),
        F.when(F.col("target.reply"), F.col("target.chars")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as (role, text) structs."""
    parts = F.filter(F.split(text, r"<\|start\|>"), lambda _, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, MESSAGE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, MESSAGE, -1), END, 1)).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: number and digest of the
    turns, characters and digest of everything to learn, characters written."""
    said = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = unescape(F.expr("substring(text, loss_start + 1, loss_chars)"))
    read = examples.select("conv_id", "example", F.when(F.col("whole"), F.size(read_turns(F.col("text")))).alias("n_turns"),
                           F.when(F.col("whole"), F.sha2(said, 256)).alias("turns_sha256"), learned.alias("learned"),
                           F.char_length("text").cast("long").alias("chars"))
    loss = F.array_join(F.array_sort(F.collect_list(F.struct("example", "learned")))["learned"], "")
    return read.groupBy("conv_id").agg(F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                       loss.alias("loss"), F.sum("chars").alias("formatted_chars")) \
        .select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
