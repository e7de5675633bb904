"""Sliding and tumbling time windows over batch data, aligned to the epoch."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tidemark.functions.numeric import floor_divide
from tidemark.functions.time import (
    to_interval_string,
    to_micros,
    period_no,
    period_start,
)
from tidemark.operators.ranking import presort
from tidemark.operators.skew import get_shuffle_partitions, choose_task_count
from tidemark.storage import materialize

_WINDOW_LENGTHS_PER_BLOCK = 16

# The cost of window frames is quadratic in the number of panes per window. Above this limit,
# it is cheaper to replicate each pane once per window.
_MAX_FRAMES = 12


class PaneAggregate(NamedTuple):
    """A two-stage aggregate: a partial aggregate per pane, then a merge of each window's panes.

    Set ``is_costly`` for expensive merges, such as sketch unions, so that each pane is merged
    only once per window.
    """

    per_pane: Column
    merge: Callable[[str], Column] = F.sum
    is_costly: bool = False


def sliding_windows(
    df: DataFrame,
    ts: str,
    by: Sequence[str],
    size: timedelta,
    slide: timedelta,
    input_rows: int | None = None,
    **aggregates: PaneAggregate,
) -> DataFrame:
    """Aggregate per group and half-open window ``[window_start, window_end)``.

    Spark's ``window`` replicates every row once per window, then shuffles and groups the copies.
    This function first pre-aggregates rows into panes, which never cross a window boundary. When
    ``size`` is a small multiple of ``slide`` and no merge is costly, results are computed with
    window functions over the sorted panes, avoiding the per-window replication.

    The task count for that step is based on the estimated output size. The estimate triggers a
    count of ``df`` unless ``input_rows`` provides an approximate row count.
    """
    if not timedelta(0) < slide <= size:
        raise ValueError("the slide must be positive and no longer than the window")
    pane_size = timedelta(microseconds=math.gcd(to_micros(size), to_micros(slide)))
    panes = df.groupBy(*by, period_no(col(ts), pane_size).alias("_pane")).agg(
        *(agg.per_pane.alias(name) for name, agg in aggregates.items())
    )
    merge_exprs = {name: agg.merge(name) for name, agg in aggregates.items()}
    has_costly_merge = any(agg.is_costly for agg in aggregates.values())
    if pane_size == slide and size // pane_size <= _MAX_FRAMES and not has_costly_merge:
        row_count = df.count() if input_rows is None else input_rows
        num_tasks = choose_task_count(
            row_count * (size // pane_size), get_shuffle_partitions(df)
        )
        windows = _merge_panes_into_windows(
            panes, by, size // pane_size, merge_exprs, num_tasks
        )
        start, end = (
            period_start(col("_window") + n, pane_size) for n in (0, size // pane_size)
        )
    else:
        pane_start = period_start(col("_pane"), pane_size)
        window = F.window(
            pane_start, to_interval_string(size), to_interval_string(slide)
        )
        windows = panes.groupBy(window, *by).agg(
            *(m.alias(name) for name, m in merge_exprs.items())
        )
        start = col("window.start")
        end = col("window.end")
    return windows.select(
        start.alias("window_start"), end.alias("window_end"), *by, *aggregates
    )


def _merge_panes_into_windows(
    panes: DataFrame,
    by: Sequence[str],
    panes_per_window: int,
    merge_exprs: Mapping[str, Column],
    num_tasks: int,
) -> DataFrame:
    """Return one row per group and ``_window``, the index of the window's first pane.

    Each window is emitted by its earliest non-empty pane and aggregates a range frame starting at
    that pane. Groups are split into time blocks, and panes needed by two blocks are copied to both.
    The partition count is explicit because Spark would otherwise size tasks by the compressed
    panes rather than by the windows they expand into.
    """
    pane_index = col("_pane")
    window_index = col("_window")
    block_size = _WINDOW_LENGTHS_PER_BLOCK * panes_per_window
    earliest_window = pane_index - (panes_per_window - 1)
    block_ids = sequence(
        floor_divide(earliest_window, block_size), floor_divide(pane_index, block_size)
    )
    partitioned = (
        panes.withColumn("_stretch", explode(block_ids))
        .withColumn("_lane", F.hash("_stretch", *by))
        .repartition(num_tasks, "_lane")
        .transform(presort, "_lane")
    )

    window_spec = Window.partitionBy("_lane", "_stretch", *by).orderBy(pane_index)
    frame_aggregates = {
        name: array(
            *(
                merge.over(window_spec.rangeBetween(0, offset))
                for offset in range(panes_per_window)
            )
        )
        for name, merge in merge_exprs.items()
    }
    first_emitted_window = greatest(
        earliest_window, lag(pane_index).over(window_spec) + 1
    )
    return (
        partitioned.withColumns({**frame_aggregates, "_first": first_emitted_window})
        .withColumn("_window", explode(sequence("_first", pane_index)))
        .filter(floor_divide(window_index, block_size) == col("_stretch"))
        .withColumns(
            {
                name: get(name, (window_index - earliest_window).cast("int"))
                for name in merge_exprs
            }
        )
    )


def get_time_bounds(df: DataFrame, ts: str) -> tuple[Column, Column]:
    """Return the min and max timestamps as literals for file skipping; null if ``df`` is empty."""
    bounds = df.agg(unix_micros(F.min(ts)), unix_micros(F.max(ts))).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    return min_ts, max_ts


def category_counts(category_col: str, categories: Sequence[str]) -> list[Column]:
    """Return one row-count aggregate per category, aliased to the category name."""
    return [count_if(col(category_col) == name).alias(name) for name in categories]


def fill_missing_periods(
    counts: DataFrame, start_col: str, length: timedelta
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and the last."""
    materialized = materialize(counts)
    index = period_no(col(start_col), length)
    min_index, max_index = materialized.agg(F.min(index), F.max(index)).first()
    if min_index is None:
        return materialized
    periods = materialized.sparkSession.range(min_index, max_index + 1)
    time_spine = periods.select(period_start(col("id"), length).alias(start_col))
    return time_spine.join(materialized, start_col, "left").fillna(0)
