"""Byte-pair encoding and decoding of whole tables.

Encoding splits texts into words in Spark, encodes every distinct word of the
table once and joins the ids back to the places where the words stand.
Decoding joins the ids with the table of the bytes each id stands for.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm.tokenizer import WORDS, ByteLevelBpe, tokenizer_path
from carlot.llm.word_blocks import _column, answer_words, apply_answers, bucket_count

ENCODE_WORDS = 4096


def encode(docs: DataFrame, bpe: ByteLevelBpe, decoded: bool = False) -> DataFrame:
    """``doc_id, ids, ids_sha256`` per document row, and on request
    ``decoded``, the ids turned back into text in the same step (see ``decode``).

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit
    integers.  The ids are those the vocabulary's own library gives without added tokens.
    NULL and empty texts have no ids; repeated rows each get their row; other
    columns are ignored.  ``docs`` must come from files (see ``word_blocks``).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A text that words cannot be told apart in is one long word to the library.
    words = F.when(text == "", F.array().cast("array<string>")).when(text.rlike(bpe.whole_text_pattern()), F.array(text)) \
        .otherwise(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))
    content, buckets = bpe.content, bucket_count(rows)
    split = lambda table: _column(table, "words")
    decode_lists = _decoder(bpe) if decoded else None

    read = []  # the library's tokenizer, read once a task

    def word_ids(words: pa.Array, _):
        if not read:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            read.append(Tokenizer.from_str(content))
            read[0].no_truncation()
            read[0].no_padding()
        tokenizer, encoded = read[0], []
        for i in range(0, len(words), ENCODE_WORDS):  # the library's results are many times as large as the ids
            found = tokenizer.encode_batch_fast(words.slice(i, ENCODE_WORDS).to_pylist(), add_special_tokens=False)
            encoded.append(pa.array([e.ids for e in found], pa.list_(pa.int32())))
        return pa.concat_arrays(encoded) if encoded else pa.array([], pa.list_(pa.int32())), {}

    def join_ids(kept: pa.Table, lengths: np.ndarray, codes: np.ndarray, values: pa.Array) -> pa.Table:
        ids = values.take(pa.array(codes)) if len(codes) else pa.array([], pa.list_(pa.int32()))
        ends = _row_ends(ids)[np.concatenate([[0], np.cumsum(lengths)])]
        flat = ids.flatten()
        raw, cuts = flat.to_numpy().astype("<u4"), ends.tolist()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        out = kept.append_column("ids", lists).append_column("ids_sha256", pa.array([hashlib.sha256(raw[i:j]).hexdigest() for i, j in zip(cuts, cuts[1:])], pa.string()))
        return out.append_column("decoded", decode_lists(lists)) if decode_lists else out

    answers = answer_words(rows, split, word_ids, buckets)
    return apply_answers(rows, split, answers, lambda b: b.rows.select(["doc_id"]), join_ids, "doc_id long, ids array<int>, ids_sha256 string" + (", decoded string" if decoded else ""), buckets)


def _row_ends(lists: pa.ListArray) -> np.ndarray:
    """Where the values of each row begin and end among all values."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)


def _decoder(bpe: ByteLevelBpe):
    """A function from a list-of-ids array to the decoded texts."""
    pieces = pa.array(bpe.pieces(), pa.binary())

    def decode_lists(ids: pa.ListArray) -> pa.Array:
        found = pieces.take(ids.flatten())  # one run of bytes for all rows
        _, ends, joined = found.buffers()
        ends = np.frombuffer(ends, np.int32, len(found) + 1)[_row_ends(ids)] if len(found) else np.zeros(len(ids) + 1, np.int32)
        texts = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(ends), joined])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # ids that no text gives can stand for broken UTF-8
            texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts.view(pa.binary())], pa.string())
        return texts
    return decode_lists


def decode(encoded: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text its ``ids`` stand for,
    special tokens included; empty for NULL or no ids.  Bytes that are not
    UTF-8 become replacement characters."""
    decode_lists = _decoder(bpe)
    kept = encoded.drop("decoded")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_lists(batch.column("ids"))], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, decoded string")


def run_encode_decode(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; number and digests of ids and decoded texts."""
    bpe = ByteLevelBpe.read(tokenizer or tokenizer_path("byte_bpe_50k.json"))
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return encode(docs, bpe, decoded=True).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
