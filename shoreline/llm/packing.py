"""Numbers of a block packed into binary columns, smaller than lists and quick to read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def packed_steps(values: np.ndarray) -> bytes:
    """Mostly rising values, as the steps between them."""
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def unpacked_steps(data: bytes, count: int, kind: type) -> np.ndarray:
    return np.cumsum(unpacked(data, count, kind), dtype=kind)
