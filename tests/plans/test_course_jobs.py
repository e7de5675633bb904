"""End-to-end course job tests, from CSV input to streaming reports, with hand-computed results."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.support import (
    StreamInputDir,
    timestamp_at,
    crash_after_processing,
    get_executed_plan,
    collect_sorted_rows,
)
from tidemark.operators.joins import fits_broadcast
from tidemark.plans.engagement import jobs, reports
from tidemark.plans.engagement.catalog import read_catalog, store_catalog
from tidemark.sources.rate import read_rate_stream

FILES = {
    "profs": "ada,db\nada,os\nbo,db\nbo,db\ncy,ghost\n,ghost\n",
    "courses": "db,40,64\nos,30,2\nml,20,0\nart,n/a,5\n",
    "videos": "1,100,db\n2,50,os\n3,70,ml\n4,10,ghost\n",
}
PLAYS = [(5, 1), (10, 1), (65, 1), (5, 2), (6, 2), (7, 2), (20, 3), (20, 4), (20, 99)]


def make_play_events(*plays):
    return [
        (seq, timestamp_at(second), video_id)
        for seq, (second, video_id) in enumerate(plays)
    ]


@pytest.fixture
def catalog(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return read_catalog(spark, str(tmp_path))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "plays")


def test_produces_hours_views_and_watch_time_reports(
    spark, tmp_path, catalog, inbox, capsys
):
    for batch in (PLAYS[:2], PLAYS[2:]):
        job = jobs.CourseEngagement(spark, tmp_path / "job", catalog)
        job.run(inbox.land(make_play_events(*batch)))

    result_df = job.current_reports()
    hours_df = result_df.filter("report = 'hours'")
    views_df = result_df.filter("report = 'views'")
    assert collect_sorted_rows(hours_df, "label", "amount") == [("ada", 70), ("bo", 80)]
    assert collect_sorted_rows(views_df, "video_id", "view_pct") == [
        (1, "4.688"),
        (2, "150.000"),
        (3, None),
    ]
    watch_times = collect_sorted_rows(
        result_df.filter("report = 'watch' AND label = 'db'"), "window_start", "amount"
    )
    assert watch_times == [
        (timestamp_at(s), 200 if -40 <= s <= 10 else 100) for s in range(-50, 70, 10)
    ]

    stdout = capsys.readouterr().out
    assert all(
        stdout.count(header) == 2
        for header in ("total_hours", "total_duration", "view_pct")
    )
    assert not catalog.videos.storageLevel.useMemory
    assert "FileScan csv" not in get_executed_plan(result_df)


def test_batch_emits_only_changed_rows(spark, tmp_path, catalog, inbox):
    job = jobs.WatchTime(spark, tmp_path / "job", catalog.videos)
    job.run(inbox.land(make_play_events((5, 1), (5, 2), (90_000, 1))))
    job.run(inbox.land(make_play_events((55, 1))))
    changed_rows = collect_sorted_rows(
        job.totals.changed(1), "window_start", "total_duration"
    )
    assert changed_rows == [
        (timestamp_at(0), 200),
        *((timestamp_at(second), 100) for second in range(10, 60, 10)),
    ]


def test_small_batch_prunes_large_catalog_before_join(
    spark, tmp_path, inbox, monkeypatch
):
    ids_df = spark.range(3_000_000)
    name_col = col("id").cast("string").alias("course_name")
    videos_df = ids_df.select(
        col("id").alias("video_id"), lit(9).alias("video_duration"), name_col
    )
    courses_df = ids_df.select(
        name_col, *(lit(4).alias(f"course_{n}") for n in ("hours", "students"))
    )
    enrich_spy = Mock(wraps=reports.enrich_plays)
    monkeypatch.setattr(reports, "enrich_plays", enrich_spy)

    job = jobs.PlayEnrichment(spark, tmp_path / "job", videos_df, courses_df)
    job.run(inbox.land(make_play_events((5, 1), (6, None), (7, -1))))
    assert collect_sorted_rows(job.enriched.read()) == [
        (0, timestamp_at(5), 1, 9, "1", 4, 4)
    ]
    assert all(map(fits_broadcast, enrich_spy.call_args.args[1:]))


def test_watermark_evicts_state_of_old_windows(spark, tmp_path, catalog, inbox):
    job = jobs.RecentWatchTime(spark, tmp_path / "job", catalog.videos)
    job.run(inbox.land(make_play_events((5, 1), (3600, 1))))
    query = job.start(inbox.land(make_play_events((6, 1), (3000, 1))))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert collect_sorted_rows(job.totals.read(), "views") == [(1,)] * 18

    job.run(inbox.land(make_play_events((3650, 1))))
    changed_rows = collect_sorted_rows(
        job.totals.changed(query.lastProgress.batchId + 1), "window_start", "views"
    )
    assert changed_rows == [
        (timestamp_at(3600), 2),
        *((timestamp_at(second), 1) for second in range(3610, 3660, 10)),
    ]
    assert collect_sorted_rows(job.panes.read(), "start") == [
        (timestamp_at(3000),),
        (timestamp_at(3600),),
        (timestamp_at(3650),),
    ]


@pytest.mark.parametrize("failing", ["watch_time", "views"])
def test_failure_in_either_report_stops_all_streams(
    spark, tmp_path, catalog, inbox, failing
):
    job = jobs.CourseEngagement(spark, tmp_path / "job", catalog)
    crash_after_processing(getattr(job, failing))
    with pytest.raises(StreamingQueryException, match="crash"):
        job.run(inbox.land(make_play_events(*PLAYS)), every="1 second")
    assert not spark.streams.active


def test_rate_stream_cycles_through_video_ids(spark, tmp_path, catalog):
    stream = jobs.counter_as_plays(
        read_rate_stream(spark, seconds_per_batch=1), video_ids=4
    )
    for _ in range(2):
        job = jobs.ViewPercentage(
            spark, tmp_path / "job", catalog.videos, catalog.courses
        )
        job.run(stream)
    assert collect_sorted_rows(job.percentages.read(), "video_id", "views") == [
        (1, 5),
        (2, 5),
        (3, 5),
    ]


def test_incomplete_catalog_rows_are_quarantined(spark, tmp_path, catalog):
    store_catalog(catalog, tmp_path / "stored")

    def read_partition(name, partition):
        return spark.read.parquet(f"{tmp_path}/stored/{name}/table={partition}").drop(
            "is_valid"
        )

    assert collect_sorted_rows(read_partition("profs", "quarantine")) == [
        (None, "ghost")
    ]
    assert collect_sorted_rows(read_partition("courses", "quarantine")) == [
        ("art", None, 5)
    ]
    assert [read_partition(name, "valid").count() for name in FILES] == [5, 3, 4]
