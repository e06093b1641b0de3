"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes of a word class; every class
here keeps or drops all bytes of a non-ASCII character together, so byte runs and character
runs are the same. A hash depends only on the word's bytes, never on its place, the process
or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Everything but the ASCII white space 09-0D and 20.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Bytes hashed at a time; the arrays of one step stay in the processor's cache.
CHUNK = 1 << 16
#: Texts are handled together up to this many bytes; a longer text goes alone.
GROUP_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE, CHUNK)
_INVERSES = _powers(pow(_BASE, -1, _WORD), CHUNK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_spans(data: np.ndarray, word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_class[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; the spans are in order and do not overlap.

    Differences of a running polynomial sum give every span's own sum, whatever its length,
    in one pass over the bytes.
    """
    bounds = np.empty(2 * len(starts), np.int64)
    bounds[::2], bounds[1::2] = starts, ends
    sums = np.zeros(len(bounds), np.uint64)
    total, scale, inverse_scales = 0, 1, []
    chunk_power, chunk_inverse = pow(_BASE, CHUNK, _WORD), pow(_BASE, -CHUNK, _WORD)
    first = np.searchsorted(bounds, 0, "right")
    for begin in range(0, len(data), CHUNK):
        part = data[begin : begin + CHUNK]
        running = np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)])
        last = np.searchsorted(bounds, begin + len(part), "right")
        sums[first:last] = running[bounds[first:last] - begin - 1] * np.uint64(scale) + np.uint64(total)
        total = (total + int(running[-1]) * scale) % _WORD
        inverse_scales.append(pow(chunk_inverse, begin // CHUNK, _WORD))
        scale = scale * chunk_power % _WORD
        first = last
    if not len(starts):
        return np.zeros(0, np.uint64)
    shift = _INVERSES[starts % CHUNK] * np.array(inverse_scales, np.uint64)[starts // CHUNK]
    return mix((sums[1::2] - sums[::2]) * shift)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; none when there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


@dataclass
class Texts:
    """Some consecutive rows of a batch with the words of their texts.

    Row ``i`` has the words ``first[i]`` to ``first[i + 1]``; ``starts`` and ``ends`` are
    byte positions in ``data``, where the texts stand one after another.
    """

    begin: int
    raw: list[bytes]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.raw)

    def words(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_groups(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of a column, a bounded number of bytes at a time, and the first one's row."""
    raw: list[bytes] = []
    size = begin = 0
    values = column.cast(pa.large_binary())
    for i in range(len(values)):
        text = values[i].as_py() or b""
        if raw and size + len(text) > GROUP_BYTES:
            yield begin, raw
            raw, size, begin = [], 0, i
        raw.append(text)
        size += len(text) + 1
    if raw:
        yield begin, raw


def read_texts(column: pa.Array, word_class: np.ndarray = NON_SPACE, lower: bool = False) -> Iterator[Texts]:
    """The words of a text column, a bounded number of bytes at a time; NULL has none."""
    for begin, raw in text_groups(column):
        yield _texts(begin, raw, word_class, lower)


def _texts(begin: int, raw: list[bytes], word_class: np.ndarray, lower: bool) -> Texts:
    joined = b"\n".join(raw)
    data = np.frombuffer(joined.translate(LOWER) if lower else joined, np.uint8)
    starts, ends = word_spans(data, word_class)
    offsets = np.cumsum([0, *(len(text) + 1 for text in raw)])
    return Texts(begin, raw, data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))
