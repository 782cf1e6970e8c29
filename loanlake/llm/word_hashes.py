"""Hashing all words of a block of UTF-8 texts at once, and cutting Arrow batches into such blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loanlake.llm.common import ship_with_jobs

ship_with_jobs(__name__)

_FACTOR = np.uint64(0xD1342543DE82EF95)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that equal ones stay equal and others have nothing in common."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _FACTOR


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from that of its beginning and that of the word behind it."""
    return mix(left * _FACTOR + right)


def hash_runs(data: np.ndarray, begins: np.ndarray, inside: np.ndarray | None = None) -> np.ndarray:
    """64-bit hash of each run of bytes from one of ``begins`` to the next, counting bytes ``inside`` alone."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(begins, len(data)))
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(int(sizes.max()), _FACTOR))), dtype=np.uint64)
    value = powers[np.arange(begins[0], len(data)) - np.repeat(begins, sizes)]
    value *= data[begins[0]:] + np.uint64(1)
    if inside is not None:
        value *= inside[begins[0]:]
    return mix(np.add.reduceat(value, begins - begins[0]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and, for each text, the first of them; last, the end of all."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def blocks(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts in ``column`` hold at most ``limit`` bytes, or one longer text each."""
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
