"""Running and moving means, change detection and first arrivals over an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from tidemark.functions.numeric import nullify_sentinel
from tidemark.operators.ordering import (
    RunningLast,
    RunningAggregate,
    WindowOrdering,
    WindowColumnsBuilder,
    RunningSum,
    add_lookback_columns,
    add_row_numbers,
    add_running_aggregates,
)
from tidemark.operators.skew import SkewProfile, profile_skew
from tidemark.storage import materialize


def mean_aggregates(value: Column) -> dict[str, RunningAggregate]:
    """Return the running ``total`` and ``count`` of non-null values, used to compute the mean."""
    return {
        "total": RunningSum(value),
        "count": RunningSum(value.isNotNull().cast("bigint")),
    }


def add_mean(df: DataFrame, name: str = "mean") -> DataFrame:
    """Add the mean, computed from the ``total`` and ``count`` columns of ``mean_aggregates``."""
    return df.withColumn(name, try_divide("total", "count"))


def add_running_mean(df: DataFrame, value: str, ordering: WindowOrdering) -> DataFrame:
    """Add each group's running ``total``, ``count`` and ``mean``, including the current row."""
    return add_mean(add_running_aggregates(df, ordering, **mean_aggregates(col(value))))


def moving_mean(
    df: DataFrame,
    value: str,
    ordering: WindowOrdering,
    n: int = 10,
    sentinel: float | None = 0,
) -> DataFrame:
    """Add the ``moving_mean`` and ``moving_count`` over the group's last ``n`` values.

    A value equal to ``sentinel`` counts toward the window size but is excluded from both. Pass
    ``None`` to include every value.
    """
    return add_lookback_columns(
        df, ordering, n - 1, moving_mean_columns(value, n, sentinel)
    )


def moving_mean_columns(
    value: str, n: int, sentinel: float | None = 0
) -> WindowColumnsBuilder:
    """Return the window column builder for ``moving_mean``."""
    valid_value = nullify_sentinel(col(value), sentinel)

    def build_moving_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - n, 0)
        return {
            "moving_mean": avg(valid_value).over(frame),
            "moving_count": count(valid_value).over(frame).cast("int"),
        }

    return build_moving_columns


def previous_value_aggregates(value: str) -> dict[str, RunningAggregate]:
    """Return the aggregate for ``previous_<value>``, the last non-null value before each row."""
    return {f"previous_{value}": RunningLast(col(value), before=True)}


def add_change_status(df: DataFrame, value: str) -> DataFrame:
    """Add ``status`` by comparing ``value`` with the column from ``previous_value_aggregates``."""
    previous = col(f"previous_{value}")
    status = when(previous.isNull(), "first").when(previous == col(value), "same")
    return df.withColumn("status", status.otherwise("changed"))


def detect_change(df: DataFrame, value: str, ordering: WindowOrdering) -> DataFrame:
    """Compare each non-null value with the previous one in its group.

    Adds ``previous_<value>`` and a ``status`` of ``first``, ``same`` or ``changed``. Rows with a
    null value are dropped.
    """
    non_null_df = df.filter(col(value).isNotNull())
    return add_change_status(
        add_running_aggregates(
            non_null_df, ordering, **previous_value_aggregates(value)
        ),
        value,
    )


def first_arrival_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return each key's minimum order value as ``first_<order>``, with its ``row_count``."""
    return df.groupBy(*keys).agg(
        F.min(order).alias(f"first_{order}"), count("*").alias("row_count")
    )


def number_arrivals(
    arrivals_df: DataFrame,
    order: str,
    by: Sequence[str] = (),
    spread: SkewProfile | None = None,
) -> DataFrame:
    """Add a 1-based ``arrival_no`` per ``by`` group to the output of ``first_arrival_per_key``.

    If the source data's skew profile is available, pass it as ``spread`` to avoid resampling.
    """
    materialized_df = materialize(arrivals_df).withColumn(order, col(f"first_{order}"))
    ordering = WindowOrdering(
        (order,), tuple(by), spread or profile_skew(materialized_df, by, [order])
    )
    return add_row_numbers(materialized_df, ordering, "arrival_no").drop(order)


def rank_keys_by_arrival(
    df: DataFrame, key: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct keys of each ``by`` group, numbered in order of first arrival."""
    return number_arrivals(first_arrival_per_key(df, [*by, key], order), order, by)
