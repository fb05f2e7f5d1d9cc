"""Vectorised word hashing over the UTF-8 bytes of whole Arrow text columns.

Tasks receive texts as Arrow batches.  Their bytes already lie in one buffer, so words are
found and hashed with a few numpy passes over that buffer, without a Python string for
each word.  Texts are handled in chunks of about ``CHUNK_BYTES``, which bounds memory; a
longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; every other byte stays."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: space, tab, and the line and page breaks."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_STEP, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


@dataclass
class Chunk:
    """Rows ``first`` to ``last`` (exclusive) of a batch: bytes, and each row's limits."""

    first: int
    last: int
    data: np.ndarray
    limits: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.limits)


@dataclass
class Words:
    """Words of a chunk in order: byte limits, 64-bit hashes, and each row's word range."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    limits: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.limits) - 1), np.diff(self.limits))


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's whole texts, null as empty, as chunks of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(limits, limits[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        low, high = limits[first], limits[last]
        yield Chunk(first, last, data[low:high], limits[first : last + 1] - low)
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; with ``fold``, A-Z count as a-z."""
    power, inverse = _powers_to(len(data) + 1)
    codes = (fold_case(data) if fold else data).astype(np.uint64)
    codes += np.uint64(1)  # so that a zero byte counts too
    codes *= power[:-1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def split_words(chunk: Chunk, fold: bool = True) -> Words:
    """Words between ASCII white space; no word crosses from one row into the next."""
    inside = ~is_space(chunk.data)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first_bytes = chunk.limits[:-1][chunk.lengths() > 0]
    begins[first_bytes] = inside[first_bytes]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last_bytes = chunk.limits[1:][chunk.lengths() > 0] - 1
    stops[last_bytes] = inside[last_bytes]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    limits = np.searchsorted(starts, chunk.limits)
    return Words(starts, ends, hash_spans(chunk.data, starts, ends, fold), limits)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each row's range of them.

    A row with fewer words, but not none, has one shingle: its whole word sequence.
    """
    counts = np.diff(words.limits)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    limits = np.concatenate(([0], np.cumsum(per_row)))
    rows = np.repeat(np.arange(len(counts)), per_row)
    at = words.limits[:-1][rows] + np.arange(limits[-1]) - limits[:-1][rows]
    stop = words.limits[1:][rows]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < stop
        value = words.hashes[np.minimum(at + k, len(words.hashes) - 1)] if len(words.hashes) else out
        out = out * _STEP + np.where(there, value, np.uint64(0))
    return mix(out), limits
