"""Sparse suffix sorting of a byte string using hash-based comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search on the
length finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. A mergesort vectorizes these comparisons within each step. The result is verified against the
raw bytes, so a hash collision causes a retry and never an incorrect result.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tidemark.llm.arrays import is_run_start, run_bounds

MODULUS = (1 << 31) - 1

_MAX_ATTEMPTS = 100


@dataclass(frozen=True)
class SortedSuffixes:
    """Sorted suffix indices (``order``) and their LCP array (``lcp``, -1 at each group's start)."""

    order: np.ndarray
    lcp: np.ndarray

    def common_prefix(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the LCP length of the entries at ``low < high``, as a range minimum of ``lcp``."""
        result = np.empty(len(low), np.int64)
        window_min = self.lcp
        width = 1
        while (active := np.flatnonzero(high - low >= width)).size:
            result[active] = np.minimum(
                window_min[low[active] + 1], window_min[high[active] + 1 - width]
            )
            window_min = np.minimum(window_min[:-width], window_min[width:])
            width *= 2
        return result


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    modulus: int = MODULUS,
) -> SortedSuffixes:
    """Sort the suffixes ``data[start : start + length]`` within each run of equal ``groups``."""
    rng = random.Random(0)
    non_first = np.flatnonzero(~is_run_start(groups))
    for _ in range(_MAX_ATTEMPTS):
        suffixes = _HashedSuffixes(
            data, starts, lengths, rng.randrange(2, modulus), modulus
        )
        order = _mergesort(suffixes, groups)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirm(order[non_first - 1], order[non_first], lcp[non_first]):
            return SortedSuffixes(order, lcp)
    raise ArithmeticError(
        f"hashes modulo {modulus} collide too often for {len(starts)} suffixes"
    )


@lru_cache(maxsize=2)
def _powers(base: int, modulus: int, bits: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(bits):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers


class _HashedSuffixes:
    """Vectorized suffix comparisons that take arrays of suffix indices."""

    def __init__(
        self,
        data: bytes,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        self._powers = _powers(base, modulus, len(data).bit_length())
        self._prefix = np.zeros(len(data) + 1, np.int64)
        terms = np.multiply(
            self._bytes[:-1], self._powers[: len(data)], out=self._prefix[1:]
        )
        np.cumsum(np.remainder(terms, modulus, out=terms), out=terms)

    def _hash(
        self, start: np.ndarray, length: np.ndarray, shift: np.ndarray
    ) -> np.ndarray:
        total = (self._prefix[start + length] - self._prefix[start]) % self._modulus
        return total * self._powers[shift] % self._modulus

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = self._starts[left], self._starts[right]
        low = np.zeros_like(a)
        high = np.minimum(self._lengths[left], self._lengths[right])
        while (low < high).any():
            middle = (low + high + 1) >> 1
            is_equal = self._hash(a, middle, b) == self._hash(b, middle, a)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at ``offset`` plus one, or 0 at the suffix's end so it sorts first."""
        byte = self._bytes[self._starts[suffix] + offset].astype(np.int16)
        return np.where(offset < self._lengths[suffix], byte + 1, 0)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def confirm(self, left: np.ndarray, right: np.ndarray, lcps: np.ndarray) -> bool:
        """Check against the raw bytes that each pair is in order and has exactly the given LCP."""
        left_byte = self._byte_at(left, lcps)
        right_byte = self._byte_at(right, lcps)
        pairs = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), lcps.tolist()
        )
        return ((left_byte < right_byte) | (left_byte == 0)).all() and all(
            self._data[a : a + lcp] == self._data[b : b + lcp] for a, b, lcp in pairs
        )


def _mergesort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Sort bottom-up, binary searching the left run for each right entry's insertion point."""
    positions = np.arange(len(groups))
    order = positions
    index_in_group = positions - run_bounds(groups)[0]
    width = 1
    while (right := np.flatnonzero(index_in_group & width)).size:
        end = right - index_in_group[right] % width
        low, high = end - width, end.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            is_after = suffixes.precedes(order[middle], order[right[active]])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        # Left entries sort by position; right entries sort just before their insertion point.
        sort_keys = 2 * positions + 1
        sort_keys[right] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
        width = width * 2
    return order
