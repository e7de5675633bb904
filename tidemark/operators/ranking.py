"""Select the first, last or top-ranked rows of each group.

Spark pushes a rank limit into each map task before the shuffle (window group limit), so the final
task for a large group receives only the candidates from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, spark_partition_id

from tidemark.operators.joins import lookup_join
from tidemark.storage import materialize


def presort(df: DataFrame, key: Column | str) -> DataFrame:
    """Sort each partition by a single key to speed up a subsequent window sort.

    Spark uses radix sort only for a single numeric key. On presorted data, the window's multi-key
    sort sees long runs and few cache misses, so both sorts together take about a third of the time
    of the window sort alone.
    """
    return df.sortWithinPartitions(key)


def first_n_per_group(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str], n: int, name: str
) -> DataFrame:
    """Return each group's first ``n`` rows by dense rank, added as ``name``. Ties share a rank."""
    rank = dense_rank().over(Window.partitionBy(*by).orderBy(*order))
    return presort(df, order[0]).withColumn(name, rank).filter(col(name) <= n)


def last_n_per_group(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    n: int = 10,
    name: str = "recency",
) -> DataFrame:
    """Return each group's last ``n`` rows, ranked from 1 for the latest."""
    return first_n_per_group(df, [desc(column) for column in order], by, n, name)


def top_rows_with_ties(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return all rows tied for the maximum ``value`` of their group, or of the whole table.

    The number of ties is unbounded, so a group is never shuffled to a single task. Each input
    partition keeps its local top rows, which are then semi-joined with the group maximum.
    """
    if not by:
        return df.filter(col(value) == df.agg(F.max(value)).scalar())
    rank = F.rank().over(Window.partitionBy(*by, "_part").orderBy(desc(value)))
    candidates_df = materialize(
        presort(df, by[0])
        .withColumn("_part", spark_partition_id())
        .withColumn("_rank", rank)
        .filter(col("_rank") == 1)
        .select(*df.columns)
    )
    group_max_df = (
        candidates_df.groupBy(*by).agg(F.max(value).alias(value)).dropna(subset=value)
    )
    return lookup_join(
        candidates_df, group_max_df, [*by, value], "left_semi", match_nulls=True
    )
