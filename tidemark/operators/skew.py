"""Profile data skew from a sample so that work can be partitioned evenly up front.

The sample affects only how rows are partitioned, never the results.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

MAX_ROWS_PER_TASK = 500_000
PARTS_PER_TASK = 16
MAX_PARTS = 65_536
SAMPLE_ROWS_PER_PART = 16
MIN_SAMPLE_ROWS = 1024


@dataclass(frozen=True)
class SkewProfile:
    """A plan for splitting a table into roughly equal ``parts``, distributed across ``tasks``.

    ``cuts`` are the range boundaries: the order column values, as parsed JSON, where each new part
    begins. ``hot_hashes`` are the hashes of hot keys, which have more rows than fit in one part.
    Neither has more than ``parts`` entries.
    """

    tasks: int = 1
    parts: int = 1
    cuts: tuple[dict, ...] = ()
    hot_hashes: tuple[int, ...] = ()

    def is_hot(self, keys: Sequence[Column | str]) -> Column:
        return xxhash64(*keys).isin(*self.hot_hashes) if self.hot_hashes else lit(False)

    def has_hot_value(self, leading_cols: Sequence[str]) -> bool:
        """Return whether a single value of the leading order columns fills an entire part."""
        values = [
            [boundary.get(column) for column in leading_cols] for boundary in self.cuts
        ]
        return any(a == b for a, b in pairwise(values))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exceeds_task_capacity(df: DataFrame) -> bool:
    """Return whether ``df`` has more rows than a single task should process."""
    return df.count() > MAX_ROWS_PER_TASK


def choose_task_count(row_count: int, configured: int) -> int:
    """Return the configured task count, adjusted if tasks would be nearly empty or overloaded."""
    min_tasks = min(
        math.ceil(row_count / MAX_ROWS_PER_TASK), MAX_PARTS // PARTS_PER_TASK
    )
    return max(2, min_tasks, min(configured, math.isqrt(row_count) // PARTS_PER_TASK))


def profile_skew(
    df: DataFrame,
    keys: Sequence[str] = (),
    order: Sequence[str] = (),
    num_parts: int | None = None,
) -> SkewProfile:
    """Find hot keys and balanced range boundaries from a sample of up to about a million rows.

    By default, ``num_parts`` is capped at the square root of the row count, so that a table with
    one row per hot key and part is never larger than the input.
    """
    return profile_skew_by_groupings(df, [keys], order, num_parts)[0]


def profile_skew_by_groupings(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    order: Sequence[str] = (),
    num_parts: int | None = None,
) -> list[SkewProfile]:
    """Compute the ``profile_skew`` result for each set of grouping keys from a single sample."""
    row_count = df.count()
    num_tasks = choose_task_count(row_count, get_shuffle_partitions(df))
    if num_parts is None:
        num_parts = min(PARTS_PER_TASK * num_tasks, math.isqrt(row_count))
    num_parts = min(num_parts, row_count, MAX_PARTS)
    if num_parts < 2:
        return [SkewProfile() for _ in groupings]

    fraction = min(
        1.0, max(num_parts * SAMPLE_ROWS_PER_PART, MIN_SAMPLE_ROWS) / row_count
    )
    sort_keys = sort_array(collect_list(struct(*order))) if order else array()
    hashes = [collect_list(xxhash64(*keys)) if keys else array() for keys in groupings]
    (sample_json,) = (
        df.sample(fraction, seed=0).agg(to_json(struct(sort_keys, *hashes))).first()
    )
    sort_keys, *hashes = json.loads(sample_json).values()
    boundaries = (
        [sort_keys[len(sort_keys) * part // num_parts] for part in range(1, num_parts)]
        if sort_keys
        else []
    )
    return [
        SkewProfile(
            num_tasks,
            num_parts,
            tuple(boundaries),
            _find_hot_keys(key_hashes, num_parts),
        )
        for key_hashes in hashes
    ]


def _find_hot_keys(hashes: Sequence[int], num_parts: int) -> tuple[int, ...]:
    return tuple(
        sorted(
            key
            for key, count in Counter(hashes).items()
            if count * num_parts > len(hashes)
        )
    )
