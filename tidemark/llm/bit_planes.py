"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest
from operator import or_

import numpy as np

from tidemark.llm.arrays import concat_ranges

_ALL_ONES = ~np.uint64(0)
_LOW_LANE_MASKS = np.array([(1 << lanes) - 1 for lanes in range(65)], np.uint64)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 13


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. The inverse of ``unpack_bits``."""
    return np.packbits(bits, bitorder="little").view(np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs ``(i, j)`` with ``starts[i] <= j < ends[i]`` and Hamming distance <= ``radius``.

    Fingerprints are transposed into bit planes: each word of plane ``b`` holds bit ``b`` of a
    block of 64 fingerprints, one per lane. Index pairs are yielded in batches of bounded size.
    """
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    ).reshape(64, -1)
    counts = np.where(starts < ends, (ends + 63) // 64 - starts // 64, 0)
    queries = np.repeat(np.arange(len(fingerprints)), counts)
    blocks = concat_ranges(starts // 64, counts)
    for offset in range(0, len(queries), _BLOCKS_PER_BATCH):
        query, block = (
            column[offset : offset + _BLOCKS_PER_BATCH] for column in (queries, blocks)
        )
        start_lane, end_lane = (
            np.clip(bound[query] - 64 * block, 0, 64) for bound in (starts, ends)
        )
        out_of_range = _LOW_LANE_MASKS[start_lane] | ~_LOW_LANE_MASKS[end_lane]
        matched, lane_masks = _compare_blocks(
            fingerprints[query], planes, block, out_of_range, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield query[matched[row]], 64 * block[matched[row]] + lane


def _compare_blocks(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    rejected: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each fingerprint with its block and return the matching indices and lane masks.

    Each lane has a small bit-sliced counter, initialized to overflow once the distance exceeds
    the radius. A block is pruned as soon as all of its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    counter = [
        np.full(len(fingerprints), _ALL_ONES * np.uint64(initial >> bit & 1))
        for bit in range(width)
    ]
    active = np.arange(len(fingerprints))
    signed = fingerprints.view(np.int64)
    for start_bit in range(0, 64, _PLANES_PER_CHECK):
        fingerprint, block = signed[active], blocks[active]
        differences = [
            planes[bit][block] ^ (fingerprint << (63 - bit) >> 63).view(np.uint64)
            for bit in range(start_bit, start_bit + _PLANES_PER_CHECK)
        ]
        rejected = rejected | _carry_save_add(counter, differences)
        candidates = np.flatnonzero(rejected != _ALL_ONES)
        active = active[candidates]
        rejected = rejected[candidates]
        counter = [digit[candidates] for digit in counter]
        if not len(active):
            break
    return active, ~rejected


def _carry_save_add(counter: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit addends to the counters in place, two per full adder, and return the overflow."""
    for level in range(len(counter)):
        carries = []
        for a, b in zip_longest(addends[::2], addends[1::2], fillvalue=np.uint64(0)):
            partial_sum = counter[level] ^ a
            carries.append(counter[level] & a | partial_sum & b)
            counter[level] = partial_sum ^ b
        addends = carries
    return reduce(or_, addends)
