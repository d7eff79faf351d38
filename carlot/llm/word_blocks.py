"""Looking up something for every word of every text, without a row per word.

Texts are taken in *blocks* of about a million words.  A block is its distinct
words and, per text, the places of its words in that list.  Only the distinct
words travel: each block sends them, in parts by hash bucket, to the task that
knows the bucket; there equal words of all blocks meet, are looked up once, and
the answers go back in the order the words came.  A word as common as "the"
is one entry per block, so it burdens no task more than others.

Both passes over the texts must cut the same blocks: read them from files.
"""

from __future__ import annotations

import contextlib
import ctypes
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 1_000_000


def give_back() -> None:
    """Return freed memory to the system.  Python workers serve many tasks, and
    what the allocators keep after each would add up."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # only glibc has it
        ctypes.CDLL(None).malloc_trim(0)


def pack(table: pa.Table) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    c = table.column(name)
    return c.chunk(0) if c.num_chunks == 1 else pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)


class Block:
    """Some rows whose words (a list of strings per row) are numbered by a common word list."""

    def __init__(self, rows: pa.Table, words: pa.ListArray):
        self.rows = rows
        self.lengths = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        numbered = words.flatten().dictionary_encode()
        self.codes, self.words = numbered.indices.to_numpy(), numbered.dictionary

    def name(self) -> str:
        """A digest of the word list: equal lists get equal answers."""
        joined = pack(pa.table({"w": self.words}))
        return xxhash.xxh3_128_hexdigest(joined)

    def order(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The word list sorted by bucket: bucket of each word, and the order."""
        bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in self.words.to_pylist()), np.int32, len(self.words))
        order = np.argsort(bucket, kind="stable")
        return bucket[order], order.astype(np.int32)


def blocks(batches, split, block_words: int = BLOCK_WORDS):
    """Blocks of a task's Arrow batches; ``split`` turns a table of rows into a list of words per row."""
    held, count = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        words = split(rows)
        before = np.cumsum(words.value_lengths().fill_null(0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(before // block_words)) + 1).tolist(), len(words)]
        for i, j in zip(cuts, cuts[1:]):
            held.append((rows.slice(i, j - i), words.slice(i, j - i)))
            count += int(before[j - 1] - (before[i - 1] if i else 0))
            if count >= block_words:
                yield Block(pa.concat_tables(r for r, _ in held), pa.concat_arrays([w for _, w in held]))
                held, count = [], 0
                give_back()
    if held:
        yield Block(pa.concat_tables(r for r, _ in held), pa.concat_arrays([w for _, w in held]))


def _bytes_apart(prefix: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """32-bit numbers as one column per byte, which compresses far better."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return {f"{prefix}{i}": np.ascontiguousarray(planes[:, i]) for i in range(4)}


def _bytes_together(table: pa.Table, prefix: str) -> np.ndarray:
    return np.stack([_column(table, f"{prefix}{i}").to_numpy() for i in range(4)], axis=1).view("<u4").reshape(-1).astype(np.int64)


def answer_words(rows: DataFrame, split, answer, buckets: int, weight: str | None = None, totals: str = "") -> DataFrame:
    """Look every distinct word up once: ``bucket, block, answers`` and the ``totals`` columns.

    ``answer(words, counts)`` gets the distinct words of a bucket with how
    often they occur in rows (times the ``weight`` column) and returns one
    value per word, and a dict of totals for the bucket's first row.
    """
    def send(batches):
        for b in blocks(batches, split):
            weights = np.repeat(_column(b.rows, weight).to_numpy(), b.lengths) if weight else None
            counts = np.bincount(b.codes, weights, len(b.words)).astype(np.int64)
            bucket, order = b.order(buckets)
            words, counts, name = b.words.take(pa.array(order)), counts[order], b.name()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else [0]
            parts = [pack(pa.table({"word": words[i:j], "count": counts[i:j]})) for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]], pa.int32()), pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.binary())],
                                             names=["bucket", "block", "words"])

    columns = [c.split()[0] for c in totals.split(",") if c]

    def look_up(group: pa.Table) -> pa.Table:
        sent = [unpack(x.as_py()) for x in group.column("words")]
        numbered = pa.concat_arrays([_column(t, "word") for t in sent]).dictionary_encode()
        codes = numbered.indices
        counts = np.bincount(codes.to_numpy(), np.concatenate([_column(t, "count").to_numpy() for t in sent]), len(numbered.dictionary))
        values, sums = answer(numbered.dictionary, counts.astype(np.int64))
        ends = np.cumsum([0, *map(len, sent)]).tolist()
        answers = [pack(pa.table({"value": values.take(codes[i:j])})) for i, j in zip(ends, ends[1:])]
        first = lambda c: pa.array([sums[c]] + [None] * (len(sent) - 1))
        del numbered, codes, values
        give_back()
        return pa.table({"bucket": group.column("bucket"), "block": group.column("block"), "answers": pa.array(answers, pa.binary())} | {c: first(c) for c in columns})

    schema = "bucket int, block string, answers binary" + (f", {totals}" if totals else "")
    return rows.mapInArrow(send, "bucket int, block string, words binary").groupBy("bucket").applyInArrow(look_up, schema)


def apply_answers(rows: DataFrame, split, answers: DataFrame, keep, finish, schema: str, buckets: int) -> DataFrame:
    """Bring the answers back to the texts.

    ``keep(block)`` is the table of what to carry of each row; ``finish(kept,
    lengths, codes, values)`` gets it with the number of words per row, all
    words as positions in ``values``, and returns a table of ``schema``.
    """
    def leave(batches):
        for b in blocks(batches, split):
            _, order = b.order(buckets)
            parts = [keep(b), pa.table({"length": b.lengths}), pa.table(_bytes_apart("c", b.codes)), pa.table(_bytes_apart("o", order))]
            yield pa.RecordBatch.from_arrays([pa.array([b.name()])] + [pa.array([pack(p)], pa.binary()) for p in parts], names=["block", "kept", "lengths", "codes", "order"])

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        by_bucket = dict(zip(right.column("bucket").to_pylist(), right.column("answers").to_pylist()))
        out = []
        for row in left.to_pylist():
            order = _bytes_together(unpack(row["order"]), "o")
            sent = [_column(unpack(by_bucket[k]), "value") for k in sorted(by_bucket)]
            if sum(map(len, sent)) != len(order):
                raise RuntimeError("the texts changed between the two passes over them")
            places = np.empty(len(order), np.int64)
            places[order] = np.arange(len(order))
            values = pa.concat_arrays(sent).take(pa.array(places)) if sent else pa.array([], pa.null())
            out.append(finish(unpack(row["kept"]), _column(unpack(row["lengths"]), "length").to_numpy(), _bytes_together(unpack(row["codes"]), "c"), values))
        give_back()
        return pa.concat_tables(out) if out else None

    left = rows.mapInArrow(leave, "block string, kept binary, lengths binary, codes binary, order binary")
    return left.groupBy("block").cogroup(answers.select("block", "bucket", "answers").groupBy("block")).applyInArrow(meet, schema)


def bucket_count(rows: DataFrame) -> int:
    """Buckets for the distinct words: a few for each shuffle partition, which are sized to the data."""
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
