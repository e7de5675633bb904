"""Round-robin and sticky assignment of rows and keys to a fixed number of buckets.

A bucket is a column value, not a Spark partition: the same input always gives the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.operators.joins import join_on, lookup_join
from tidemark.operators.ordering import WindowOrdering, add_row_numbers
from tidemark.operators.series import first_arrival_per_key, number_arrivals
from tidemark.operators.skew import SkewProfile

NUM_BUCKETS = 3


def _round_robin_bucket(row_number_col: str, buckets: int, dealt: int) -> Column:
    return ((col(row_number_col) + (dealt - 1)) % buckets).cast("int")


def assign_round_robin(
    df: DataFrame, ordering: WindowOrdering, buckets: int = NUM_BUCKETS, dealt: int = 0
) -> DataFrame:
    """Assign each row a ``bucket`` round-robin, resuming after ``dealt`` already assigned rows."""
    numbered = add_row_numbers(df, ordering, "_turn")
    return numbered.withColumn(
        "bucket", _round_robin_bucket("_turn", buckets, dealt)
    ).drop("_turn")


def assign_new_keys(
    df: DataFrame,
    key: str,
    order_col: str,
    buckets: int = NUM_BUCKETS,
    known: DataFrame | None = None,
    dealt: int = 0,
    spread: SkewProfile | None = None,
) -> DataFrame:
    """Return one row per new key, with its ``row_count`` and sticky ``bucket``.

    A new key goes to the bucket with the fewest keys, or the lowest-numbered one on ties. Since
    keys are never removed, this is equivalent to round-robin in order of first arrival. Keys in
    ``known`` are excluded, and ``dealt`` is the number of keys already assigned. Pass ``spread``,
    the skew profile of ``df`` over ``order_col``, to avoid a sampling pass.
    """
    arrivals = first_arrival_per_key(df, [key], order_col)
    if known is not None:
        arrivals = join_on(arrivals, known.select(key), [key], "left_anti")
    bucket = _round_robin_bucket("arrival_no", buckets, dealt)
    numbered = number_arrivals(arrivals, order_col, spread=spread)
    return numbered.select(key, "row_count", bucket.alias("bucket"))


def with_sticky_bucket(df: DataFrame, assignments: DataFrame, key: str) -> DataFrame:
    """Look up each row's ``bucket`` in ``assignments``, treating null as a regular key."""
    return lookup_join(df, assignments.select(key, "bucket"), [key], match_nulls=True)


def assign_sticky(
    df: DataFrame, key: str, order_col: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Assign all rows of a key to the same ``bucket``, balancing the number of keys per bucket."""
    return with_sticky_bucket(df, assign_new_keys(df, key, order_col, buckets), key)


def aggregate_by_bucket(df: DataFrame, buckets: int, *aggregates: Column) -> DataFrame:
    """Aggregate by ``bucket``, including empty buckets.

    An empty bucket is aggregated as a single row of nulls, so count a column rather than ``*``.
    """
    bucket_ids = df.sparkSession.range(buckets, numPartitions=1)
    placeholders = bucket_ids.select(col("id").cast("int").alias("bucket"))
    return (
        df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(*aggregates)
    )


def load_spread(load_col: str) -> Column:
    """Return an aggregate expression for the maximum load minus the minimum load."""
    return F.max(load_col) - F.min(load_col)


def rebalance(
    assignments: DataFrame, key: str, buckets: int = NUM_BUCKETS, spread: int = 2
) -> DataFrame:
    """Reassign all keys round-robin in key order if bucket sizes differ by ``spread`` or more.

    Keys are also reassigned if any is in a bucket that no longer exists. ``assignments`` has one
    row per key; the result has each key's ``old_bucket``, ``new_bucket`` and ``moved`` flag.
    """
    before = assignments.select(key, "bucket", col("bucket").alias("old_bucket"))
    loads = aggregate_by_bucket(before, buckets, count("old_bucket").alias("load"))
    (needs_rebalance,) = loads.agg(
        (load_spread("load") >= spread) | (count("*") > buckets)
    ).first()
    after = (
        assign_round_robin(before, WindowOrdering.of(before, [key]), buckets)
        if needs_rebalance
        else before
    )
    moved = col("bucket") != col("old_bucket")
    return after.select(
        key, "old_bucket", col("bucket").alias("new_bucket"), moved.alias("moved")
    )
