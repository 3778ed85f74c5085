"""Counts of id pairs as short byte strings, for shuffles and files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> bytes:
    """Counts in order of their left id in about 3 bytes each, for the shuffle."""
    planes = np.stack([np.diff(left, prepend=0), right, n]).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, length: int) -> np.ndarray:
    """Left ids, right ids and counts as three rows."""
    planes = np.frombuffer(pa.decompress(data, 24 * length, codec="zstd", asbytes=True), np.uint8)
    rows = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).reshape(3, -1)
    return np.stack([np.cumsum(rows[0]), rows[1], rows[2]])
