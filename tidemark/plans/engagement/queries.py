"""Entry points that run the course reports and jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.engagement import jobs, reports
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table, read_tables, read_table_stream
from tidemark.storage import create_scratch_path


def hours_per_prof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total lecture hours per professor."""
    return reports.hours_per_prof(*read_tables(spark, data_dir, "profs", "courses"))


def sliding_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch time per course in one-minute windows that slide every ten seconds."""
    return reports.sliding_watch_time(*read_tables(spark, data_dir, "plays", "videos"))


def top_course_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most watched courses in each one-minute sliding window."""
    return reports.top_course_per_window(
        *read_tables(spark, data_dir, "plays", "videos")
    )


def view_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's views as a percentage of its course's enrolment."""
    plays, videos, courses = read_tables(spark, data_dir, "plays", "videos", "courses")
    percentages = reports.view_percentages(
        reports.views_per_video(plays), videos, courses
    )
    return percentages.select("video_id", "view_pct")


def prof_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lecture hours, views and watch time per professor."""
    tables = read_tables(spark, data_dir, "profs", "courses", "videos", "plays")
    return reports.prof_watch_time(*tables)


def course_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed and watched video counts and views per student for each course."""
    tables = read_tables(spark, data_dir, "courses", "videos", "plays")
    return reports.course_engagement_summary(*tables)


def top_videos_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's most viewed videos."""
    return reports.top_videos_per_course(
        *read_tables(spark, data_dir, "plays", "videos")
    )


def catalog_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate and unmatched join keys that distort the reports."""
    tables = read_tables(spark, data_dir, "profs", "courses", "videos", "plays")
    return reports.catalog_join_audit(*tables)


def late_play_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly lateness statistics for plays, to help choose a watermark delay."""
    return reports.late_play_profile(read_table(spark, data_dir, "plays"))


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos played in each one-minute sliding window."""
    return reports.approx_distinct_videos(read_table(spark, data_dir, "plays"))


def wrap_and_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each play's sequence number to one of 3,000 ids and its record key."""
    return reports.wrap_and_label_ids(read_table(spark, data_dir, "plays"))


def stream_sliding_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watch time job on all available plays and return its totals."""
    videos = read_table(spark, data_dir, "videos")
    job = jobs.WatchTime(spark, create_scratch_path(spark, "watch-time"), videos)
    job.run(read_table_stream(spark, data_dir, "plays"))
    return job.totals.read()


def stream_watch_time_late_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays in order with a ten-minute watermark and return the watch time totals."""
    plays, videos = read_tables(spark, data_dir, "plays", "videos")
    job = jobs.RecentWatchTime(spark, create_scratch_path(spark, "watch-time"), videos)
    replay_in_order(plays, "seq", job.run)
    return job.totals.read()


def stream_view_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the view percentage job on all available plays and return its result table."""
    videos, courses = read_tables(spark, data_dir, "videos", "courses")
    job = jobs.ViewPercentage(
        spark, create_scratch_path(spark, "view-percentage"), videos, courses
    )
    job.run(read_table_stream(spark, data_dir, "plays"))
    return job.percentages.read()


def upsert_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-video view counts from all available plays and return the result table."""
    job = jobs.ViewCounts(spark, create_scratch_path(spark, "view-counts"))
    job.run(read_table_stream(spark, data_dir, "plays"))
    return job.counts.read()


def enrich_play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the play stream with video and course attributes and return the result table."""
    videos, courses = read_tables(spark, data_dir, "videos", "courses")
    job = jobs.PlayEnrichment(
        spark, create_scratch_path(spark, "enriched-plays"), videos, courses
    )
    job.run(read_table_stream(spark, data_dir, "plays"))
    return job.enriched.read()
