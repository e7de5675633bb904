"""Test approximate queries against exact results, and trained models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.support import timestamp_at, create_df, collect_sorted_rows, fetch_sql_rows
from tidemark.plans.chat import queries as chat
from tidemark.plans.chat.expected_sql import MINUTE_COUNT_BOUNDS
from tidemark.plans.engagement import queries as engagement
from tidemark.plans.engagement.expected_sql import WATCH_TIME_BOUNDS
from tidemark.plans.engagement.reports import approx_distinct_videos
from tidemark.plans.keyed_log import queries as keyed_log
from tidemark.plans.keyed_log.reports import approx_popular_keys
from tidemark.plans.telemetry import outage_model
from tidemark.plans.telemetry import queries as telemetry
from tidemark.plans.telemetry.expected_sql import OUTAGE_EXAMPLES, SORTED_TEMPERATURES
from tidemark.sources.tables import read_table


def test_approx_popular_keys_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {None: 1200, b"": 1000, b"hot": 33_000, b"close": 499}
    keys = [key for key, count in counts.items() for _ in range(count)]
    keys += [b"rare-%d" % n for n in range(100_000 - len(keys))]
    random.Random(0).shuffle(keys)
    estimates = dict(
        collect_sorted_rows(
            approx_popular_keys(create_df(spark, zip(keys), "key_bytes binary"))
        )
    )
    assert estimates == pytest.approx({None: 1200, "": 1000, "hot": 33_000}, abs=100)


def test_approx_distinct_videos_in_dense_and_sparse_windows(spark):
    rng = random.Random(0)
    plays = [
        (rng.randrange(100), rng.randrange(-(10**4), 3 * 10**4)) for _ in range(50_000)
    ]
    plays += [(500, 2**40), (500, 2**40), (510, None), (900, None)]
    videos_by_window = defaultdict(list)
    for second, video_id in plays:
        for start in (
            range(second - second % 10, second - 60, -10)
            if video_id is not None
            else ()
        ):
            videos_by_window[timestamp_at(start)].append(video_id)
    plays_df = create_df(
        spark,
        [(n, timestamp_at(s), video_id) for n, (s, video_id) in enumerate(plays)],
        "plays",
    )
    result = collect_sorted_rows(approx_distinct_videos(plays_df))
    assert [start for start, *_ in result] == sorted(videos_by_window)
    for start, _, views, estimate in result:
        assert views == len(videos_by_window[start])
        assert estimate == pytest.approx(len(set(videos_by_window[start])), rel=0.05)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_collector = dict(fetch_sql_rows(data_dir, SORTED_TEMPERATURES))
    for collector, n, *estimates in collect_sorted_rows(
        telemetry.approx_temperature_quantiles(spark, data_dir)
    ):
        sorted_values = values_by_collector.pop(collector)
        assert n == len(sorted_values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )
    assert not values_by_collector


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_watermark_drops_only_late_plays(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = collect_sorted_rows(
        engagement.stream_watch_time_late_limit(spark, data_dir)
    )
    metrics_by_window = {
        (start, course): metrics for start, _, course, *metrics in result
    }
    assert len(metrics_by_window) == len(result)
    for start, course, min_views, max_views, expected_duration in fetch_sql_rows(
        data_dir, WATCH_TIME_BOUNDS
    ):
        views, total_duration = metrics_by_window.pop((start, course), (0, None))
        assert min_views <= views <= max_views
        assert views < max_views or total_duration == expected_duration
    assert not metrics_by_window


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_finalized_minute_counts_omit_only_late_requests(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = collect_sorted_rows(chat.stream_closed_minute_counts(spark, data_dir))
    counts_by_minute = {start: counts for start, *counts in result}
    assert len(counts_by_minute) == len(result)
    for start, is_closed, min_counts, max_counts in fetch_sql_rows(
        data_dir, MINUTE_COUNT_BOUNDS
    ):
        if is_closed or start in counts_by_minute:
            counts = counts_by_minute.pop(start, (0, 0))
            assert all(
                low <= n <= high for low, n, high in zip(min_counts, counts, max_counts)
            )
    assert not counts_by_minute


def test_outage_model_beats_baseline_on_held_out_readings(spark, medium_dir, tmp_path):
    examples = fetch_sql_rows(medium_dir, OUTAGE_EXAMPLES)
    training, held_out = np.split(np.array(examples), [len(examples) * 8 // 10])
    offline_rates = [training[training[:, 1] == state, 2].mean() for state in (0, 1)]
    baseline_error = np.mean(
        (np.take(offline_rates, held_out[:, 1]) - held_out[:, 2]) ** 2
    )

    readings_df = read_table(spark, medium_dir, "mote_readings")
    predictions = np.array(
        collect_sorted_rows(outage_model.train_and_evaluate(readings_df, tmp_path))
    )
    model_error = np.mean((predictions[:, 2] - predictions[:, 1]) ** 2)
    np.testing.assert_array_equal(predictions[:, :2], held_out[:, [0, 2]])
    assert model_error < baseline_error
    (reported_metrics,) = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/errors"))
    assert reported_metrics == pytest.approx(
        (len(held_out), model_error, baseline_error)
    )
    assert spark.read.parquet(f"{tmp_path}/model").count() == 2 * len(
        outage_model.RUN_LENGTHS
    )


def test_outage_predictions_cover_held_out_split_of_edge_case_readings(
    spark, awkward_dir
):
    examples = fetch_sql_rows(awkward_dir, OUTAGE_EXAMPLES)
    predictions = collect_sorted_rows(telemetry.predict_outage(spark, awkward_dir))
    held_out = [
        (seq, offline) for seq, _, offline in examples[len(examples) * 8 // 10 :]
    ]
    assert [row[:2] for row in predictions] == held_out
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_outage_features_do_not_leak_future_readings(spark):
    online_flags = [True, False, False, False, False, True, True]
    readings = [
        (n, timestamp_at(n), 1, "a", None, is_online)
        for n, is_online in enumerate(online_flags)
    ]
    assert collect_sorted_rows(
        outage_model.build_outage_examples(create_df(spark, readings, "mote_readings"))
    ) == [
        (0, True, 1, True),
        (1, False, 1, True),
        (2, False, 2, True),
        (3, False, 2, True),
        (4, False, 4, False),
        (5, True, 1, False),
    ]


@pytest.mark.parametrize(
    "query",
    [
        engagement.approx_distinct_videos,
        engagement.stream_watch_time_late_limit,
        keyed_log.approx_popular_keys,
        keyed_log.log_publish_job,
        telemetry.approx_temperature_quantiles,
        telemetry.predict_outage,
        chat.stream_closed_minute_counts,
        chat.suggest_phrase_for_fallback,
        chat.suggestion_accuracy,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
