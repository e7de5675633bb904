"""Tests that window results match a sequential pass for any range boundaries and hot keys."""

from bisect import bisect_right
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64
from pyspark.sql.types import LongType

from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tidemark.operators.ordering import (
    RunningLast,
    RunningMax,
    WindowOrdering,
    RunningSum,
    add_lookback_columns,
    add_row_numbers,
    add_running_aggregates,
)
from tidemark.operators.search import add_search_index
from tidemark.operators.skew import (
    MAX_PARTS,
    SkewProfile,
    profile_skew,
    choose_task_count,
)

SCHEMA = "seq long, key string, value int"
KEYS = [None, "", "a"]

property_test_settings = settings(
    max_examples=20, deadline=None, database=None, derandomize=True
)
given_event_series = given(
    events=st.dictionaries(
        st.integers(-20, 60),
        st.tuples(
            st.sampled_from(KEYS), st.none() | st.integers(-9, 9), st.integers(1, 3)
        ),
        min_size=8,
        max_size=50,
    ),
    cuts=st.lists(st.integers(-25, 65), max_size=20),
    hot=st.sets(st.sampled_from(KEYS), min_size=1),
)


def build_partitioned_events(spark, events, cuts, hot_keys):
    """Return the events, each repeated by its count, and an ordering that splits hot keys at `cuts`."""
    rows = [
        (seq, key, value)
        for seq, (key, value, repeat_count) in events.items()
        for _ in range(repeat_count)
    ]
    hot_keys_df = create_df(spark, [(key,) for key in hot_keys], "key string")
    hot_hashes = tuple(
        key_hash for (key_hash,) in hot_keys_df.select(xxhash64("key")).collect()
    )
    skew_profile = SkewProfile(
        3, len(cuts) + 1, tuple({"seq": cut} for cut in sorted(cuts)), hot_hashes
    )
    return create_df(spark, rows, SCHEMA), WindowOrdering(
        ("seq",), ("key",), skew_profile, has_copies=True
    )


def get_group_histories(events):
    """Yield each event's sequence number and its group's values up to and including that event."""
    values_by_key = defaultdict(list)
    for seq, (key, value, _) in sorted(events.items()):
        values_by_key[key].append(value)
        yield seq, list(values_by_key[key])


def fold(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


@property_test_settings
@given_event_series
def test_running_sum(spark, events, cuts, hot):
    events_df, ordering = build_partitioned_events(spark, events, cuts, hot)
    result = add_running_aggregates(events_df, ordering, total=RunningSum(col("value")))
    expected = [
        (seq, fold(sum, history)) for seq, history in get_group_histories(events)
    ]
    assert collect_sorted_rows(result, "seq", "total") == expected


@property_test_settings
@given_event_series
def test_running_max_and_previous_value(spark, events, cuts, hot):
    events_df, ordering = build_partitioned_events(spark, events, cuts, hot)
    value = col("value")
    result = add_running_aggregates(
        events_df,
        ordering,
        top=RunningMax(value),
        previous=RunningLast(value, before=True),
    )
    assert collect_sorted_rows(result, "seq", "top", "previous") == [
        (seq, fold(max, history), fold(list.pop, history[:-1]))
        for seq, history in get_group_histories(events)
    ]


@property_test_settings
@given_event_series
def test_lookback_spans_short_and_empty_blocks(spark, events, cuts, hot):
    def sum_last_four_rows(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-3, 0))}

    result = add_lookback_columns(
        *build_partitioned_events(spark, events, cuts, hot), 3, sum_last_four_rows
    )
    expected = [
        (seq, fold(sum, history[-4:])) for seq, history in get_group_histories(events)
    ]
    assert collect_sorted_rows(result, "seq", "recent") == expected


def test_running_aggregates_resume_from_initial_state(spark):
    events_df = create_df(
        spark, [(n, None, None if n < 70 else 1) for n in range(100)], SCHEMA
    )
    initial_state_df = create_df(
        spark, [(None, 10, 5), ("absent", 1, 1)], "key string, total long, latest int"
    )
    ordering = WindowOrdering.of(events_df, ["seq"], ["key"])
    value = col("value")
    result = add_running_aggregates(
        events_df,
        ordering,
        initial_state_df,
        total=RunningSum(value),
        latest=RunningLast(value),
    )
    assert ordering.splits_groups
    assert collect_sorted_rows(result, "seq", "total", "latest") == [
        (n, 10, 5) if n < 70 else (n, n - 59, 1) for n in range(100)
    ]


def test_row_numbers_follow_byte_order_for_strings(spark):
    chars = ["", "A", "a", '"', "\\", "\n", "\N{FULLWIDTH TILDE}", "\U0001f642"]
    names = sorted({a + b for a in chars for b in chars}, key=str.encode)
    df = create_df(spark, [(name,) for name in reversed(names)], "name string")
    result = add_row_numbers(df, WindowOrdering.of(df, ["name"]), "number")
    assert collect_sorted_rows(result, "number", "name") == list(enumerate(names, 1))


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one key holds half the rows and `seq` grows cubically."""
    row_id = col("id")
    key = when(row_id % 2 == 0, -1).otherwise(row_id % 5000)
    return spark.range(60_000).select(
        (row_id * row_id * row_id).alias("seq"), key.alias("key")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_partitions_stay_balanced_under_skew(skewed, by):
    assert (
        max_partition_fraction(
            add_row_numbers(skewed, WindowOrdering.of(skewed, ["seq"], by), "n")
        )
        < 0.25
    )


def test_hot_value_in_first_sort_column_is_split_by_next_column(skewed):
    assert (
        max_partition_fraction(
            add_row_numbers(skewed, WindowOrdering.of(skewed, ["key", "seq"]), "n")
        )
        < 0.25
    )


def test_only_hot_keys_are_split(skewed):
    assert len(profile_skew(skewed, ["key"]).hot_hashes) == 1
    assert not WindowOrdering.of(
        skewed.filter("key >= 0"), ["seq"], ["key"]
    ).splits_groups


def test_deduplication_adds_shuffle_only_for_heavily_duplicated_rows(skewed):
    def has_dedup_aggregate(df):
        ordering = WindowOrdering.of(df, ["seq"], ["key"], has_copies=True)
        return "functions=[]" in get_executed_plan(
            add_running_aggregates(df, ordering, top=RunningMax(col("seq")))
        )

    duplicated_df = skewed.withColumn(
        "seq", when(col("key") < 0, 0).otherwise(col("seq"))
    )
    assert not has_dedup_aggregate(skewed)
    assert has_dedup_aggregate(duplicated_df)


def test_task_count_scales_with_data_when_configured_value_is_unsuitable():
    assert choose_task_count(1000, configured=200) == 2
    assert choose_task_count(10**7, configured=100) == 100
    assert choose_task_count(10**9, configured=8) == 2000
    assert choose_task_count(10**13, configured=20_000) == 20_000
    assert choose_task_count(10**13, configured=8) < MAX_PARTS


@pytest.mark.parametrize(
    "bounds", [[], [5], [2, 2, 9], list(range(0, 40, 5)), list(range(33))]
)
def test_search_index_matches_bisect_right(spark, bounds):
    result = add_search_index(
        spark.range(-2, 42), "position", col("id"), bounds, LongType()
    )
    assert collect_sorted_rows(result) == [
        (n, bisect_right(bounds, n)) for n in range(-2, 42)
    ]


def test_filter_on_search_index_does_not_duplicate_search_expression(spark):
    result = add_search_index(
        spark.range(99), "position", col("id"), range(60_000), LongType()
    )
    assert get_executed_plan(result.filter("position = 7")).count("CASE WHEN") <= 16
