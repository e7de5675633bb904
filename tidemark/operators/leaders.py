"""Track the most frequent keys after each record of an ordered log.

The running maximum count is called the level. A key is a top key from the record where its count
reaches the level until the level increases, so only those entry records need to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, sequence, when

from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import (
    BLOCK,
    RunningMax,
    WindowOrdering,
    RunningSum,
    add_row_numbers,
    add_running_aggregates,
)
from tidemark.storage import materialize


def running_count(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return each record's running ``key_count`` and the running ``max_count`` over all keys."""
    ordering = WindowOrdering.of(df, [order], [key])
    counts_df = add_row_numbers(df.select(order, key), ordering, "key_count")
    return add_running_aggregates(
        counts_df, ordering.ungrouped(), max_count=RunningMax(col("key_count"))
    )


def running_top_keys(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return one row per record and top key at that point, with the key's ``record_count``.

    Records are joined to entry records on level and block. Including the block in the join key
    splits up long-lasting levels and keeps the work proportional to the output size.
    """
    counts_df = materialize(running_count(df, key, order))
    records_df = WindowOrdering.of(counts_df, [order]).with_block(counts_df)
    levels_df = records_df.groupBy("max_count").agg(F.max(BLOCK).alias("last_block"))
    entries_df = records_df.filter(col("key_count") == col("max_count"))
    top_keys_df = lookup_join(entries_df, levels_df, ["max_count"]).select(
        "max_count",
        explode(sequence(BLOCK, "last_block")).alias(BLOCK),
        col(order).alias("entered"),
        key,
    )
    return (
        records_df.select(order, "max_count", BLOCK)
        .join(top_keys_df, ["max_count", BLOCK])
        .filter(col("entered") <= col(order))
        .select(order, key, col("max_count").alias("record_count"))
    )


def top_key_intervals(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return one row per key and contiguous interval of records in which it is a top key.

    An interval starts when a key ties the running maximum, and extends to the end of the last
    consecutive level that the key reaches first. The result has ``from_<order>``, ``to_<order>``,
    ``records_led`` and ``is_current``.
    """
    start_col = f"from_{order}"
    end_col = f"to_{order}"
    ordering = WindowOrdering.of(df, [order], [key])
    records_df = add_running_aggregates(
        add_row_numbers(df.select(order, key), ordering, "key_count"),
        ordering.ungrouped(),
        level_before=RunningMax(col("key_count"), before=True),
        record_no=RunningSum(lit(1)),
    )
    records_df = materialize(records_df).withColumn(
        "level", greatest("key_count", "level_before")
    )
    level_ends_df = records_df.groupBy("level").agg(
        F.max(order).alias(end_col), F.max("record_no").alias("last_no")
    )

    entries_df = records_df.filter(col("key_count") == col("level"))
    ties_max_count = col("key_count") == coalesce("level_before", lit(1))
    intervals_df = (
        add_running_aggregates(
            entries_df,
            WindowOrdering.of(entries_df, [order], [key]),
            first_no=RunningMax(when(ties_max_count, col("record_no"))),
        )
        .groupBy(key, "first_no")
        .agg(F.min(order).alias(start_col), F.max("level").alias("level"))
    )
    max_record_no = records_df.agg(F.max("record_no")).scalar()
    return lookup_join(intervals_df, level_ends_df, ["level"], like=entries_df).select(
        key,
        start_col,
        end_col,
        (col("last_no") - col("first_no") + 1).alias("records_led"),
        (col("last_no") == max_record_no).alias("is_current"),
    )
