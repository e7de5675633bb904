import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tidemark.operators.asof import asof_join
from tidemark.operators.joins import (
    fits_broadcast,
    join_on,
    lookup_join,
    prefilter_by_keys,
    split_by_key_match,
)
from tidemark.session import session_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where key 7 and the null key each hold a third of the rows."""
    remainder = col("id") % 3
    key = when(remainder == 0, 7).when(remainder == 1, col("id") % 500)
    return spark.range(9000).withColumn("key", key.cast("int"))


@pytest.fixture
def table(spark):
    rows = [(7, "a"), (7, "b"), (None, "c"), (1, "d"), (2**40, "e")]
    return create_df(spark, rows, "key long, label string")


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_matches_unsalted_join(facts, table, how, match_nulls):
    salted_df = lookup_join(facts, table, ["key"], how, match_nulls=match_nulls)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        join_on(facts, table, ["key"], how, match_nulls)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_hot_keys_are_spread_across_partitions(spark, facts, table):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts, table, ["key"], "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_table_is_broadcast_only_within_threshold(spark, facts, table):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, table, ["key"], "left")
    )
    large_df = spark.range(10**9).toDF("key")
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(facts, large_df, ["key"], "left")
    )


def test_prefilter_applies_only_to_large_table_with_small_key_set(spark, table):
    large_df = spark.range(5_000_000).toDF("key")
    filtered_df = prefilter_by_keys(large_df, table, ["key"])
    assert collect_sorted_rows(filtered_df) == [(1,), (7,)]
    assert fits_broadcast(filtered_df)
    assert prefilter_by_keys(large_df, large_df, ["key"]) is large_df
    assert prefilter_by_keys(table, table, ["key"]) is table


def test_rejects_join_types_that_would_emit_replicated_lookup_rows(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, ["key"], "full")


def test_splits_rows_into_matched_and_unmatched(spark, table):
    df = create_df(spark, [(1,), (2,), (7,), (None,)], "key long")
    matched_df, unmatched_df = split_by_key_match(df, table, ["key"])
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [(1,), (7,), (None,)],
        [(2,)],
    )


@pytest.mark.parametrize("seed", range(3))
def test_asof_join_matches_brute_force(spark, seed):
    rng = random.Random(seed)

    def generate_rows(count):
        keys = ["a", "a", "a", "b", None]
        times = [None, *range(12), *[5] * 12]
        return [(n, rng.choice(keys), rng.choice(times)) for n in range(count)]

    def find_version_as_of(key, time):
        candidates = [
            (t, n) for n, k, t in versions if None not in (k, t, time) and k == key
        ]
        return max(
            (pair for pair in candidates if pair[0] <= time), default=(None, None)
        )[1]

    rows = generate_rows(300)
    versions = generate_rows(25)
    joined_df = asof_join(
        create_df(spark, rows + rows[:40], "id long, key string, time int"),
        create_df(spark, versions, "version long, key string, since int"),
        ["key"],
        at="time",
        valid_from="since",
        version_id="version",
        row_id="id",
    )
    assert collect_sorted_rows(joined_df, "id", "version") == [
        (n, find_version_as_of(key, time)) for n, key, time in rows
    ]
