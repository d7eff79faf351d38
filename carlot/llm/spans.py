"""Words as places in a run of bytes, so that numpy handles many texts at once.

Texts are taken a few megabytes at a time; a longer text is taken alone and
whole.  Each text is followed by a line break, so no word crosses two texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4_000_000
SEED = 42
# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), batch.num_rows]
        for i, j in zip(cuts, cuts[1:]):
            if j > i:
                yield batch.slice(i, j - i)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, each followed by a line break, and where each text begins (and the last ends).  NULL is empty."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_table(inside) -> np.ndarray:
    """A table of 256 flags: whether ``inside(byte)`` holds."""
    return np.array([bool(inside(b)) for b in range(256)])


def word_spans(inside: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of set flags, the last of which is unset, and
    for each text the number of runs before it (and of all)."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, begins)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of every span of ``data``.  Spans of 32 bytes and more, which
    words seldom reach, go through the library one by one."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    h = np.uint64(SEED) + P5 + lengths.astype(np.uint64)
    order = np.flatnonzero(lengths < 32)
    for k in range(0, 24, 8):
        order = order[lengths[order] >= k + 8]
        h[order] = _turn(h[order] ^ (_turn(eight[starts[order] + k] * P2, 31) * P1), 27) * P1 + P4
    rest, at = lengths & 7, starts + (lengths & ~7)
    four = np.flatnonzero((rest >= 4) & (lengths < 32))
    h[four] = _turn(h[four] ^ ((eight[at[four]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at = at + (rest & 4)
    rest = rest & 3
    for k in range(3):
        one = np.flatnonzero(rest > k)
        h[one] = _turn(h[one] ^ (padded[at[one] + k].astype(np.uint64) * P5), 11) * P1
    h ^= h >> np.uint64(33)
    h *= P2
    h ^= h >> np.uint64(29)
    h *= P3
    h ^= h >> np.uint64(32)
    view = memoryview(np.ascontiguousarray(data))
    for i in np.flatnonzero(lengths >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(view[starts[i]:ends[i]], seed=SEED)
    return h


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``, a byte of all spans at a time; the few
    spans of 64 bytes and more go through the library one by one."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    order = np.argsort(starts - ends)  # the longest first
    at, lengths = starts[order], (ends - starts)[order]
    long = int(np.count_nonzero(lengths >= 64))
    left = np.searchsorted(-lengths[long:], -np.arange(64))  # how many have a byte at each place
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(left.tolist()):
        part = slice(long, long + n)
        crc[part] = table[(crc[part] ^ data[at[part] + k]) & np.uint32(255)] ^ (crc[part] >> np.uint32(8))
    crc = ~crc
    view = memoryview(np.ascontiguousarray(data))
    crc[:long] = [zlib.crc32(view[i:i + n]) for i, n in zip(at[:long].tolist(), lengths[:long].tolist())]
    out = np.empty_like(crc)
    out[order] = crc
    return out
