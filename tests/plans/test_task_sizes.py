"""Test that task sizes stay bounded as inputs grow and that unnecessary shuffles are avoided."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    StreamInputDir,
    timestamp_at,
    create_df,
    measured,
    collect_sorted_rows,
)
from tidemark.operators.joins import lookup_join
from tidemark.operators.time_windows import sliding_windows
from tidemark.plans.engagement import jobs, reports
from tidemark.session import session_settings
from tidemark.storage import SharedPath
from tidemark.streaming.tables import KeyedTable

ROWS_PER_TASK = 1000


@pytest.fixture
def small_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr("tidemark.operators.skew.MAX_ROWS_PER_TASK", ROWS_PER_TASK)


def get_partition_sizes(df):
    arrow_table = df.withColumn("part", spark_partition_id()).toArrow()
    return arrow_table["part"].value_counts().field("counts").to_pylist()


@pytest.mark.usefixtures("small_tasks")
def test_sliding_windows_keep_partition_sizes_bounded(spark):
    plays_df = spark.range(4000).selectExpr(
        "timestamp_seconds(100) as ts", "id as video_id"
    )
    videos_df = spark.range(4000).selectExpr(
        "id as video_id", "int(id) as video_duration", "string(id) as course_name"
    )
    sizes = get_partition_sizes(reports.sliding_watch_time(plays_df, videos_df))
    assert sum(sizes) == 24_000 and max(sizes) < 1.5 * ROWS_PER_TASK
    top_courses_df = reports.top_course_per_window(plays_df, videos_df)
    assert (
        collect_sorted_rows(top_courses_df, "course_name", "total_duration")
        == [("3999", 3999)] * 6
    )


@pytest.mark.usefixtures("small_tasks")
def test_large_lookup_join_scales_beyond_session_shuffle_partitions(spark):
    facts_df = spark.range(24_000).selectExpr("id", "if(id % 10 = 0, 0, id) as key")
    lookup_df = spark.range(24_000).selectExpr("id as key", "-id as label")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], bound_tasks=True)
    assert max(get_partition_sizes(joined_df)) < 1.5 * ROWS_PER_TASK
    assert collect_sorted_rows(joined_df, "id", "label") == [
        (n, -n if n % 10 else 0) for n in range(24_000)
    ]


@pytest.mark.usefixtures("small_tasks")
def test_large_keyed_table_add_and_read_keep_task_sizes_bounded(spark, tmp_path):
    table = KeyedTable(
        SharedPath(spark, tmp_path / "totals"), "key long, value long", ["key"]
    )
    increments_df = spark.range(24_000).selectExpr("id as key", "id as value")
    table.add(increments_df, 0)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), measured(
        spark, tmp_path
    ) as metrics:
        table.add(increments_df, 1)
    assert metrics["most_rows_fetched"] < 3 * ROWS_PER_TASK
    totals_df = table.read()
    assert max(get_partition_sizes(totals_df)) < ROWS_PER_TASK
    assert collect_sorted_rows(totals_df) == [(n, 2 * n) for n in range(24_000)]


@pytest.mark.usefixtures("no_broadcast")
def test_read_shuffles_only_overlapping_key_ranges(spark, tmp_path):
    schema, expected = "key long, value long", {}
    table = KeyedTable(SharedPath(spark, tmp_path / "totals"), schema, ["key"])
    for batch_id, keys in enumerate(
        [[*range(1000), None], [], range(990, 2000), [None], [1999]]
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(create_df(spark, changes.items(), schema), batch_id)
        expected |= changes
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(table.read())
    assert len(actual) == len(expected) and dict(actual) == expected
    assert metrics["rows_fetched"] < 200


def test_reaggregates_only_panes_near_changed_panes(spark, tmp_path, monkeypatch):
    aggregated_panes = []

    def spy_sliding_windows(panes_df, *args, **kwargs):
        aggregated_panes.extend(collect_sorted_rows(panes_df, "start"))
        return sliding_windows(panes_df, *args, **kwargs)

    monkeypatch.setattr(jobs, "sliding_windows", spy_sliding_windows)
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "plays")
    job = jobs.RecentWatchTime(
        spark, tmp_path / "job", create_df(spark, [(1, 9, "db")], "videos")
    )
    job.run(
        input_dir.land(
            [
                (0, timestamp_at(0), 1),
                (1, timestamp_at(150), 1),
                (2, timestamp_at(250), 1),
            ]
        )
    )
    job.run(input_dir.land([(3, timestamp_at(200), 1)]))
    assert aggregated_panes == [
        (timestamp_at(second),) for second in (0, 150, 250, 150, 200, 250)
    ]
    assert collect_sorted_rows(job.totals.read(), "window_start", "views") == [
        (timestamp_at(second), 2 if second in (150, 200) else 1)
        for second in (*range(-50, 10, 10), *range(100, 260, 10))
    ]
