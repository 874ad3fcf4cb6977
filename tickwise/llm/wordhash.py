"""Hashes of words and word shingles, computed for many texts at once.

Texts stay in Arrow's flat UTF-8 buffer: a lookup table says which bytes belong
to words, and a polynomial hash over prefix sums gives every word of the buffer
its 64-bit hash without a Python loop over rows or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # texts handled together, which takes about 100 times the memory; one longer text forms a chunk of its own
CHUNK_ROWS = 4096
SHINGLE_WORDS = 5

_WORD_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(word_byte) -> np.ndarray:
    """Lookup table: a random odd code for each byte of words, upper case as lower case; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[not word_byte(b) for b in range(256)]] = 0
    return codes


#: Letters and digits form words; so does every character outside ASCII.
LETTERS = byte_codes(lambda b: b >= 128 or chr(b).isalnum())
#: Everything but ASCII white space forms words.
NON_SPACE = byte_codes(lambda b: b != 32 and not 9 <= b <= 13)


class Powers:
    """Powers of the word base and of its inverse, grown on demand and kept for the worker's lifetime."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = pow(_WORD_BASE, -1, 1 << 64)
            for name, base in (("up", _WORD_BASE), ("down", inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:n], cls.down[:n]


@dataclass
class Words:
    """The words of some rows, in order."""

    rows: int
    row: np.ndarray  # of each word
    hash: np.ndarray
    start: np.ndarray  # byte offsets in the chunk
    stop: np.ndarray
    counts: np.ndarray  # words of each row


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of successive runs of rows; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, len(column))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = LETTERS) -> Words:
    """Find and hash the words of one chunk."""
    rows, n = len(offsets) - 1, len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(rows, none, none.astype(np.uint64), none, none, np.zeros(rows, np.int64))
    code = codes[data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = code != 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True  # a word never runs on into the next row
    start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    stop = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    up, down = Powers.upto(n + 1)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(code * up[:n], out=prefix[1:])
    counts = np.searchsorted(start, offsets[1:]) - np.searchsorted(start, offsets[:-1])
    return Words(rows, np.repeat(np.arange(rows), counts), mix((prefix[stop] - prefix[start]) * down[start]),
                 start, stop, counts)


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, index of the first word, hash) of every run of ``size`` words.

    A row of fewer words has one shingle of them all; a row without words has none.
    """
    n = len(found.hash)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    owner = np.concatenate([found.row, np.full(size, -1)])
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * _SHINGLE_BASE + np.where(owner[k: n + k] == found.row, padded[k: n + k], np.uint64(k))
    first = np.cumsum(found.counts) - found.counts
    whole = owner[size - 1: n + size - 1] == found.row
    short = first[(found.counts > 0) & (found.counts < size)]
    whole[short] = True
    at = np.flatnonzero(whole)
    return found.row[at], at, mix(value[at])
