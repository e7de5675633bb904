"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from tidemark.operators.skew import SkewProfile, profile_skew, get_shuffle_partitions
from tidemark.storage import materialize

# Tables below this size, such as rules and offsets, are broadcast even with auto-broadcast off.
TINY_TABLE_BYTES = 16 * 1024

_SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: file size scaled to the columns in use."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table to broadcast in this session."""
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return max(threshold, TINY_TABLE_BYTES)


def fits_broadcast(table: DataFrame, pieces: int = 1) -> bool:
    """Check whether each of ``pieces`` equal partitions is within the broadcast threshold."""
    return (
        estimate_size_bytes(table)
        <= get_broadcast_threshold(table.sparkSession) * pieces
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = True,
) -> DataFrame:
    """Join on the shared ``keys`` columns, using null-safe equality by default."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``batch_df``, in one scan and without shuffling it.

    A micro-batch can then broadcast the result. The table is returned unchanged if it is already
    small enough to broadcast, or if there are too many keys to broadcast.
    """
    distinct_keys = batch_df.select(*keys).distinct()
    if fits_broadcast(table) or not fits_broadcast(distinct_keys):
        return table
    return materialize(join_on(table, broadcast(distinct_keys), keys, "left_semi"))


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    like: DataFrame | None = None,
    bound_tasks: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``table`` without sending all rows of a hot key to one task.

    A table within the broadcast threshold is broadcast, and the facts are not shuffled. Otherwise
    hot keys in the facts are salted, and only their table rows are replicated. The salt is a hash
    of the row, so partitioning is deterministic across task retries. Skew in the table is left to
    Spark's adaptive skew join, so pass the more skewed side as ``facts``.

    If ``like`` is given, it is sampled for hot keys instead of ``facts``. Use a cheaper DataFrame
    with the same key distribution, or the stored history of ``facts`` if they are streaming.

    With ``bound_tasks``, the partition count is increased if the facts are too large for the
    session's shuffle partitions. Spark does not split the resulting partitions any further, so use
    this only for tables with few rows per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(table):
        return join_on(facts, broadcast(table), keys, how, match_nulls)

    df_to_profile = facts if like is None else like
    skew = None if df_to_profile.isStreaming else profile_skew(df_to_profile, keys)
    if skew and skew.hot_hashes:
        facts, table = _salt_hot_keys(facts, table, keys, skew)
        keys = [*keys, _SALT_COLUMN]
    num_partitions = get_shuffle_partitions(facts)
    if bound_tasks and skew and skew.tasks > num_partitions:
        num_partitions = skew.tasks
        facts = facts.repartition(num_partitions, *keys)
        table = table.repartition(num_partitions, *keys)
    # A shuffle hash join avoids sorting the facts, but each table partition must fit in memory.
    if fits_broadcast(table, pieces=num_partitions):
        table = table.hint("shuffle_hash")
    return join_on(facts, table, keys, how, match_nulls).drop(_SALT_COLUMN)


def _salt_hot_keys(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], skew: SkewProfile
) -> tuple[DataFrame, DataFrame]:
    salt = when(skew.is_hot(keys), pmod(F.hash(*facts.columns), lit(skew.parts)))
    table_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
    max_salt = when(skew.is_hot(table_keys), skew.parts - 1).otherwise(0)
    return (
        facts.withColumn(_SALT_COLUMN, salt.otherwise(0)),
        table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt))),
    )


def split_by_key_match(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by whether their key is in ``lookup_df``."""
    lookup_keys = lookup_df.select(*keys)
    return (
        lookup_join(df, lookup_keys, keys, "left_semi", match_nulls=True),
        lookup_join(df, lookup_keys, keys, "left_anti", match_nulls=True),
    )
