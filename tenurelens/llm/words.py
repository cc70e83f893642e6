"""Vectorised word and word-sequence hashing over Arrow text columns.

Texts are hashed as UTF-8 bytes, a slice of rows at a time, without creating
Python strings.  A word is a maximal run of word bytes inside one text; A-Z
count as a-z.  Hashes are 64 bits wide and depend only on the word's bytes,
so they agree between tasks, tables and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this many bytes; one longer text is one slice.
SLICE_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_BYTE_VALUES = _byte_values()
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_bytes(pattern: str) -> np.ndarray:
    """Which of the 256 byte values belong to a word.

    'unspaced': all but white space (0x20, 0x09-0x0D).  'letters': digits,
    letters and every byte of a non-ASCII character.
    """
    inside = np.zeros(256, bool)
    if pattern == "unspaced":
        inside[:] = True
        inside[[0x20, *range(0x09, 0x0E)]] = False
    elif pattern == "letters":
        inside[0x30:0x3A] = inside[0x41:0x5B] = inside[0x61:0x7B] = True
        inside[0x80:] = True
    else:
        raise ValueError(f"unknown word pattern {pattern!r}")
    return inside


@dataclass
class HashedWords:
    """Word hashes of consecutive texts: text i owns words[first[i]:first[i + 1]]."""

    start: int
    words: np.ndarray
    first: np.ndarray


def _text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def hashed_words(column: pa.Array, inside: np.ndarray) -> Iterator[HashedWords]:
    """Hash every word of every text of an Arrow string column, in slices of rows."""
    if not len(column):
        return
    data, offsets = _text_buffers(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        base = offsets[row]
        edges = offsets[row:stop + 1] - base
        yield HashedWords(row, *_hash_slice(data[base:offsets[stop]], edges, inside))
        row = stop


def _hash_slice(data: np.ndarray, edges: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    word = inside[data]
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    before[edges[:-1][edges[:-1] < len(data)]] = False
    after = np.empty_like(word)
    after[-1] = False
    after[:-1] = word[1:]
    after[edges[1:][edges[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, edges)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; runs may cross texts."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64(length), np.uint64)
    factor = 1
    for i in range(length):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += words[i:i + count] * np.uint64(factor)
    return mix(total)
