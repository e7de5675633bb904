"""NumPy helpers for many short sequences concatenated into a flat array."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one where any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(is_run_start(*keys))


def run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each element's run of equal keys."""
    starts = run_starts(keys)
    lengths = np.diff(starts, append=len(keys))
    return np.repeat(starts, lengths), np.repeat(starts + lengths, lengths)


def offsets(lengths) -> np.ndarray:
    """Return the start offsets for sequences of the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, returning the merged starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class RollingHash:
    """Computes the 64-bit polynomial hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        bits = max(len(values).bit_length(), 19)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(_HASH_BASE, bits)[: len(values)], out=self._prefix[1:]
        )
        self._unshift = _powers(_HASH_BASE_INVERSE, bits)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length."""
        sums = self._prefix[length:] - self._prefix[:-length]
        return sums * self._unshift[: len(sums)]
