"""Hashing all words of a character array at once."""

from __future__ import annotations

import numpy as np

from loanlake.llm.common import ship_with_jobs

ship_with_jobs(__name__)

_POWERS = np.cumprod(np.concatenate(([1], np.full(63, 0x100000001B3, np.uint64))).astype(np.uint64))


def hash_words(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and 64-bit hash of every run of characters that are ``inside`` a word."""
    begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(begins):
        return begins, np.zeros(0, np.uint64)
    opened = np.zeros(len(codes), np.int64)
    opened[begins] = begins
    place = np.arange(len(codes)) - np.maximum.accumulate(opened)
    value = (codes.astype(np.uint64) + np.uint64(7)) * _POWERS[place & 63] * inside
    words = np.add.reduceat(value, begins)
    words ^= words >> np.uint64(31)
    return begins, words * np.uint64(0x9E3779B97F4A7C15)
