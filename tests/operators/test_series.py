"""Tests for ordered-series operators, using small inputs with hand-computed results."""

from collections import Counter

import pytest

from tests.support import create_df, collect_sorted_rows
from tidemark.operators import buckets, leaders, outages, series
from tidemark.operators.ordering import WindowOrdering
from tidemark.operators.ranking import top_rows_with_ties


def create_ordered_df(spark, items, schema):
    """Return a DataFrame of the items with a 1-based ``seq`` column, and its window ordering."""
    rows = [
        (n, *item) if isinstance(item, tuple) else (n, item)
        for n, item in enumerate(items, 1)
    ]
    df = create_df(spark, rows[::-1], f"seq long, {schema}")
    return df, WindowOrdering.of(df, ["seq"])


def collect_column(df, name):
    return [value for _, value in collect_sorted_rows(df, "seq", name)]


def test_moving_mean_counts_zeros_toward_window_size_but_not_mean(spark):
    df, ordering = create_ordered_df(spark, [0, 10, 20, 0, 30, 0, 0, 0], "value int")
    means_df = series.moving_mean(df, "value", ordering, n=3)
    assert collect_column(means_df, "moving_mean") == [
        None,
        10,
        15,
        15,
        25,
        30,
        30,
        None,
    ]
    assert collect_column(means_df, "moving_count") == [0, 1, 2, 2, 2, 1, 1, 0]


def test_moving_mean_includes_zeros_without_sentinel(spark):
    df, ordering = create_ordered_df(spark, [0, 10, 20, 0], "value int")
    means_df = series.moving_mean(df, "value", ordering, n=2, sentinel=None)
    assert collect_column(means_df, "moving_mean") == [0, 5, 15, 10]


def test_running_mean_skips_nulls(spark):
    df, ordering = create_ordered_df(spark, [None, 10, 40, None, 10], "value int")
    assert collect_column(series.add_running_mean(df, "value", ordering), "mean") == [
        None,
        10,
        25,
        25,
        20,
    ]


def test_detect_change_skips_nulls(spark):
    df, ordering = create_ordered_df(
        spark, ["rain", None, "rain", "Rain"], "sky string"
    )
    assert collect_sorted_rows(series.detect_change(df, "sky", ordering)) == [
        (1, "rain", None, "first"),
        (3, "rain", "rain", "same"),
        (4, "Rain", "rain", "changed"),
    ]


def test_running_top_keys_and_top_key_intervals(spark):
    log_df, _ = create_ordered_df(spark, "abbac", "key string")
    history = collect_sorted_rows(leaders.running_top_keys(log_df, "key", "seq"))
    top_keys = [
        "".join(key for seq, key, _ in history if seq == n) for n in range(1, 6)
    ]
    assert top_keys == ["a", "ab", "b", "ab", "ab"]
    assert collect_sorted_rows(leaders.top_key_intervals(log_df, "key", "seq")) == [
        ("a", 1, 2, 2, False),
        ("a", 4, 5, 2, True),
        ("b", 2, 5, 4, True),
    ]


def test_running_top_keys_includes_all_keys_when_unique(spark):
    log_df, _ = create_ordered_df(spark, range(40), "key int")
    history_df = leaders.running_top_keys(log_df, "key", "seq")
    assert collect_sorted_rows(history_df) == [
        (n, key, 1) for n in range(1, 41) for key in range(n)
    ]


def test_top_rows_keeps_all_ties(spark):
    df = create_df(
        spark, [("a", 2), ("a", 2), ("a", 1), (None, 1), ("c", None)], "k string, v int"
    )
    assert collect_sorted_rows(top_rows_with_ties(df, "v")) == [("a", 2), ("a", 2)]
    assert collect_sorted_rows(top_rows_with_ties(df, "v", ["k"])) == [
        ("a", 2),
        ("a", 2),
        (None, 1),
    ]


def test_outage_is_summarized_from_last_ten_values_on_recovery(spark):
    offline_readings = [(value, False) for value in [30] * 2 + [10] * 5 + [20] * 5]
    readings = [(30, True), *offline_readings, (25, True), (15, False)]
    df, ordering = create_ordered_df(spark, readings, "value int, online boolean")
    assert collect_sorted_rows(
        outages.merge_backfill(df, "value", "online", ordering)
    ) == [
        (1, "live", 30, 1),
        (14, "backfill", 15, 10),
        (14, "live", 25, 1),
    ]
    summaries_df = outages.summarize_outages(df, "value", "online", ordering)
    assert collect_sorted_rows(summaries_df) == [(14, 2, 12, 10, 15)]


def test_round_robin_resumes_from_previous_assignment_count(spark):
    df, ordering = create_ordered_df(spark, "abcde", "key string")
    assigned_df = buckets.assign_round_robin(df, ordering, buckets=4, dealt=2**40 + 2)
    assert collect_column(assigned_df, "bucket") == [2, 3, 0, 1, 2]


def test_sticky_assignment_keeps_key_in_same_bucket(spark):
    df, _ = create_ordered_df(
        spark, ["z", None, "z", "a", "b", None, "c"], "key string"
    )
    assert collect_column(buckets.assign_sticky(df, "key", "seq"), "bucket") == [
        0,
        1,
        0,
        2,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "before, loads_after, moves",
    [
        ([0, 0, 0, 0, 1], [2, 2, 1], True),
        ([2, 1, 1, 0, 0], [2, 2, 1], False),
        ([3, 2, 1, 0], [2, 1, 1], True),
        ([1], [0, 1, 0], False),
    ],
)
def test_rebalance_reassigns_keys_only_when_needed(spark, before, loads_after, moves):
    assigned_df, _ = create_ordered_df(spark, before, "bucket int")
    result_df = buckets.rebalance(assigned_df, "seq")
    loads = Counter(collect_column(result_df, "new_bucket"))
    assert [loads[n] for n in range(3)] == loads_after
    assert any(collect_column(result_df, "moved")) == moves
