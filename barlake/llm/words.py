"""Words of Arrow text columns as numpy arrays, for operators that run in ``mapInArrow``.

A word is a run of bytes other than the ASCII white space (0x20 and 0x09 to 0x0D). UTF-8
never uses those bytes inside a longer character, so words are found on the column's raw
buffer, without making a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text i; starts and ends are byte positions in data."""

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(table: pa.RecordBatch | pa.Table, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in consecutive slices of about ``size`` bytes of text each; a longer text has its own slice."""
    lengths = table.column(column).cast(pa.large_binary())
    offsets = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    start = 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield table.slice(start, end - start)
        start = end


def find_words(texts: pa.Array) -> Words:
    """The words of each text; null has none."""
    filled = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = filled.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a text's first byte never continues the text before
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, bounds, np.searchsorted(starts, bounds), starts, ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so that nothing collides here)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z as a-z if ``lower``; the same on every machine."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    before = np.cumsum(lengths) - lengths
    letters = words.data[~_SPACE[words.data]]
    place = np.arange(len(letters)) - np.repeat(before, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    values = (_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[letters] * powers[place]
    return mix(np.add.reduceat(values, before) + lengths.astype(np.uint64))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive hashes, in order."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = mix(out * _BASE + hashes[k : k + count])
    return out
