"""Word and word n-gram hashes of whole Arrow text columns, without Python loops per word.

Words are runs of bytes other than the separators: the six ASCII white-space
characters or, for words without punctuation, every ASCII character but letters and
digits. A-Z are lower-cased and all other characters stay as they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: A random 64-bit value for each byte; A-Z share those of a-z.
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a column in text order: their row, hash and byte range in ``data``."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    first: np.ndarray  # index of each row's first word, and the total at the end


class Grams(NamedTuple):
    row: np.ndarray
    hash: np.ndarray
    word: np.ndarray  # index of the n-gram's first word within its row


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 21), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split each text into words; a null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[low:high] if raw else np.empty(0, np.uint8)
    offsets = offsets - low
    letter = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], letter))
    after = np.concatenate((letter, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(row, hashes, start, end, data, first)


def grams(found: Words, size: int) -> Grams:
    """All ``size``-word sequences; a row with fewer words gives them all as one."""
    if size < 1:
        raise ValueError("an n-gram has at least one word")
    counts = np.diff(found.first)
    left = np.repeat(found.first[1:], counts) - np.arange(len(found.row))
    at = np.arange(len(found.row)) - np.repeat(found.first[:-1], counts)
    keep = (left >= size) | (at == 0)
    index, left = np.flatnonzero(keep), np.minimum(left[keep], size)
    value = found.hash[index].copy()
    for k in range(1, size):
        more = np.flatnonzero(left > k)
        value[more] = mix(value[more] * np.uint64(_BASE) + found.hash[index[more] + k])
    return Grams(found.row[index], value, at[index])
