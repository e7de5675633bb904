"""Skew-tolerant window functions for series that are too large for one task.

A standard window sends each group to a single task, or the whole table if it is unpartitioned.
This module range-partitions hot groups into blocks and processes the blocks in parallel. The state
that a block needs from earlier blocks is precomputed and prepended as carryover rows:

* for ``add_running_aggregates``, one row with the aggregate of all earlier blocks;
* for ``add_lookback_columns``, copies of the last few rows before the block.

One shuffle and a standard window then give exactly the same result as a sequential pass. Groups
that are not hot stay in a single block and get no carryover rows.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    inline,
    last,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidemark.operators.ranking import last_n_per_group, presort
from tidemark.operators.search import add_search_index
from tidemark.operators.skew import SkewProfile, profile_skew

BLOCK = "_block"
_IS_CARRYOVER = "_carried"

WindowColumnsBuilder = Callable[[WindowSpec], dict[str, Column]]


@dataclass(frozen=True)
class WindowOrdering:
    """A window's partition and order columns, with a skew profile for splitting hot groups.

    The ``order`` columns must be unique within a group unless ``has_copies`` is set. In that case,
    rows that tie on them must be exact duplicates, and the operators deduplicate them.
    With ``has_few_groups``, every group is split, whether or not the sample marks it as hot.
    """

    order: tuple[str, ...]
    by: tuple[str, ...]
    spread: SkewProfile
    has_copies: bool = False
    has_few_groups: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        *,
        has_copies: bool = False,
        blocks: int | None = None,
    ) -> WindowOrdering:
        """Build an ordering from a sample of ``df``.

        The result is valid for any DataFrame with these columns and balanced for any with a similar
        distribution, so build it from a stored table and reuse it on derived DataFrames.
        """
        return cls(
            tuple(order), tuple(by), profile_skew(df, by, order, blocks), has_copies
        )

    @property
    def _splits_all(self) -> bool:
        return self.has_few_groups or not self.by

    @property
    def splits_groups(self) -> bool:
        return bool(self.spread.cuts and (self.spread.hot_hashes or self._splits_all))

    @cached_property
    def is_hot(self) -> Column:
        """Whether the row's group is split into blocks."""
        return lit(True) if self._splits_all else self.spread.is_hot(self.by)

    def ungrouped(self) -> WindowOrdering:
        """Return the same ordering without partition columns."""
        return replace(self, by=())

    def with_block(self, df: DataFrame, name: str = BLOCK) -> DataFrame:
        """Add each row's block index, which is non-decreasing in a group's sort order."""
        if not self.splits_groups:
            return df.withColumn(name, lit(0))
        first_col, *other_cols = self.order
        if other_cols and self.spread.has_hot_value([first_col]):
            sort_key_type = StructType([df.schema[column] for column in self.order])
            sort_key = struct(*self.order)
            boundaries = self.spread.cuts
        else:
            sort_key_type = df.schema[first_col].dataType
            sort_key = col(first_col)
            boundaries = [boundary.get(first_col) for boundary in self.spread.cuts]
        indexed_df = add_search_index(df, name, sort_key, boundaries, sort_key_type)
        return indexed_df.withColumn(name, when(self.is_hot, col(name)).otherwise(0))


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A running aggregate of ``value`` that ignores nulls.

    The frame includes the current row, or only the preceding rows if ``before=True``.
    """

    value: Column
    before: bool = False

    @abstractmethod
    def fold(self, column: str) -> Column:
        """Return the aggregate expression for sorted rows."""

    def total(self, column: str, order: Sequence[str]) -> Column:
        """Return the aggregate expression for unsorted rows."""
        return self.fold(column)


class RunningSum(RunningAggregate):
    """Cumulative sum."""

    def fold(self, column: str) -> Column:
        return F.sum(column)


class RunningMax(RunningAggregate):
    """Cumulative maximum."""

    def fold(self, column: str) -> Column:
        return F.max(column)


class RunningLast(RunningAggregate):
    """Most recent non-null value (forward fill)."""

    def fold(self, column: str) -> Column:
        return last(column, ignorenulls=True)

    def total(self, column: str, order: Sequence[str]) -> Column:
        return max_by(column, when(col(column).isNotNull(), struct(*order)))


def is_duplicate_sensitive(aggregates: Mapping[str, RunningAggregate]) -> bool:
    """Return whether duplicate rows would change the result of any of the aggregates."""
    return any(isinstance(aggregate, RunningSum) for aggregate in aggregates.values())


def add_running_aggregates(
    df: DataFrame,
    ordering: WindowOrdering,
    start: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed in each group's sort order.

    ``start`` is the initial state for resuming an earlier series. It has one row per group, with
    the group columns and the last value of each aggregate.
    """
    df, ordering = deduplicate_if_skewed(
        df, ordering, always=is_duplicate_sensitive(aggregates)
    )
    rows_df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    rows_df = ordering.with_block(rows_df).withColumn(_IS_CARRYOVER, lit(False))
    if start is not None:
        rows_df = _union_carryover_rows(rows_df, start.withColumn(BLOCK, lit(0)))
    if ordering.splits_groups:
        rows_df = _union_carryover_rows(
            rows_df, _block_prefix_totals(rows_df, ordering, aggregates)
        )

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate.fold(name).over(
                window.rowsBetween(
                    Window.unboundedPreceding, -1 if aggregate.before else 0
                )
            )
            for name, aggregate in aggregates.items()
        }

    return _apply_window_per_block(rows_df, ordering, build_running_columns)


def add_row_numbers(df: DataFrame, ordering: WindowOrdering, name: str) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return add_running_aggregates(df, ordering, **{name: RunningSum(lit(1))})


def add_lookback_columns(
    df: DataFrame,
    ordering: WindowOrdering,
    reach: int,
    build_columns: WindowColumnsBuilder,
) -> DataFrame:
    """Add window expressions that read at most ``reach`` rows before the current one."""
    df, ordering = deduplicate_if_skewed(df, ordering)
    rows_df = ordering.with_block(df).withColumn(_IS_CARRYOVER, lit(False))
    if ordering.splits_groups and reach > 0:
        rows_df = _union_carryover_rows(
            rows_df, _block_lookback_rows(rows_df.drop(_IS_CARRYOVER), ordering, reach)
        )
    return _apply_window_per_block(rows_df, ordering, build_columns)


def deduplicate_if_skewed(
    df: DataFrame, ordering: WindowOrdering, always: bool = False
) -> tuple[DataFrame, WindowOrdering]:
    """Deduplicate with an extra shuffle if one row's duplicates fill a block, or if ``always``."""
    if ordering.has_copies and (
        always or ordering.spread.has_hot_value(ordering.order)
    ):
        return df.distinct(), replace(ordering, has_copies=False)
    return df, ordering


def _apply_window_per_block(
    df: DataFrame, ordering: WindowOrdering, build_columns: WindowColumnsBuilder
) -> DataFrame:
    """Evaluate the window per block, with carryover rows sorted first, then drop those rows."""
    window = Window.partitionBy(*ordering.by, BLOCK).orderBy(*ordering.order)
    df = presort(
        df.repartition(ordering.spread.tasks, *ordering.by, BLOCK), ordering.order[0]
    )
    if ordering.has_copies:
        is_first = row_number().over(window) == rank().over(window)
        df = df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    return (
        df.withColumns(build_columns(window))
        .filter(~col(_IS_CARRYOVER))
        .drop(BLOCK, _IS_CARRYOVER)
    )


def _union_carryover_rows(df: DataFrame, carryover_df: DataFrame) -> DataFrame:
    return df.unionByName(
        carryover_df.withColumn(_IS_CARRYOVER, lit(True)), allowMissingColumns=True
    )


def _block_prefix_totals(
    df: DataFrame, ordering: WindowOrdering, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each block of a hot group, compute the aggregates over all earlier blocks.

    The window here sees only one row per block. Each prefix total is forward-filled up to the next
    block that has values, so rows with only null values can be filtered out up front.
    """
    has_value = reduce(operator.or_, (col(name).isNotNull() for name in aggregates))
    block_totals_df = (
        df.filter(ordering.is_hot & has_value)
        .groupBy(*ordering.by, BLOCK)
        .agg(
            *(
                aggregate.total(name, ordering.order).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )
    block_window = Window.partitionBy(*ordering.by).orderBy(BLOCK)
    past_last_block = len(ordering.spread.cuts) + 1
    prefix_totals_df = block_totals_df.withColumns(
        {
            **{
                name: aggregate.fold(name).over(block_window)
                for name, aggregate in aggregates.items()
            },
            "_until": lead(BLOCK, 1, past_last_block).over(block_window),
        }
    )
    target_block = explode(sequence(col(BLOCK) + 1, col("_until")))
    return prefix_totals_df.select(*ordering.by, *aggregates, target_block.alias(BLOCK))


def _block_lookback_rows(
    df: DataFrame, ordering: WindowOrdering, reach: int
) -> DataFrame:
    """For each block of a hot group, return the ``reach`` rows that precede it.

    These rows may span several small blocks, but never more than ``reach`` blocks.
    """
    block_keys = [*ordering.by, BLOCK]
    value_cols = [
        column for column in df.columns if column not in (*block_keys, *ordering.order)
    ]
    tails_df = (
        last_n_per_group(
            df.filter(ordering.is_hot), ordering.order, block_keys, reach, "_recency"
        )
        .distinct()
        .groupBy(*block_keys)
        .agg(collect_list(struct(*ordering.order, *value_cols)).alias("_tail"))
    )
    block_window = Window.partitionBy(*ordering.by).orderBy(BLOCK)
    preceding_rows = flatten(
        collect_list("_tail").over(block_window.rowsBetween(-reach, -1))
    )
    latest_rows = F.slice(sort_array("_tail", asc=False), 1, reach)
    return tails_df.withColumn("_tail", preceding_rows).select(
        *block_keys, inline(latest_rows)
    )
