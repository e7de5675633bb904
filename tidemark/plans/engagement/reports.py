"""Course reports computed from the catalog and stored play events.

The catalog has no key constraints. Names are compared exactly, null keys never match, and every
duplicate row is counted. Duplicates are pre-aggregated into a multiplier before joining, so they
scale the results without causing join fan-out.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from tidemark.functions.numeric import percentage, wrap_id
from tidemark.functions.text import format_decimal, format_key
from tidemark.functions.time import HOUR, MINUTE, floor_time, to_micros, micros_between
from tidemark.operators.joins import fits_broadcast, lookup_join
from tidemark.operators.ordering import (
    RunningMax,
    WindowOrdering,
    add_running_aggregates,
)
from tidemark.operators.ranking import top_rows_with_ties
from tidemark.operators.time_windows import PaneAggregate, sliding_windows
from tidemark.storage import materialize

# Watch time is summed over one-minute windows that slide every ten seconds.
WINDOW = timedelta(seconds=60)
SLIDE = timedelta(seconds=10)

# Log2 of the HyperLogLog register count, giving a standard error of about 1%.
_SKETCH_PRECISION = 13


def video_listings(videos: DataFrame) -> DataFrame:
    """Return the row count (``listings``) and total ``duration`` per video and course."""
    return videos.groupBy("video_id", "course_name").agg(
        count("*").alias("listings"), F.sum("video_duration").alias("duration")
    )


def views_per_video(plays: DataFrame) -> DataFrame:
    """Count plays per video. Supports both batch and streaming DataFrames."""
    valid_plays = plays.filter(col("video_id").isNotNull())
    return valid_plays.groupBy("video_id").agg(count("*").alias("views"))


def _sum_per_prof(profs: DataFrame, metrics: DataFrame, how: str) -> DataFrame:
    """Join ``metrics`` to ``profs`` on ``course_name`` and sum its other columns per professor."""
    columns = metrics.drop("course_name").columns
    per_course = metrics.groupBy("course_name").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    prof_courses = profs.groupBy("prof_name", "course_name").agg(
        count("*").alias("copies")
    )
    return (
        lookup_join(prof_courses, per_course, ["course_name"], how, like=profs)
        .groupBy("prof_name")
        .agg(*(F.sum(col(name) * col("copies")).alias(name) for name in columns))
    )


def _course_hours(courses: DataFrame) -> DataFrame:
    return courses.select("course_name", col("course_hours").alias("total_hours"))


def hours_per_prof(profs: DataFrame, courses: DataFrame) -> DataFrame:
    """Return total lecture hours per professor. Each co-teacher gets a course's full hours."""
    return _sum_per_prof(profs, _course_hours(courses), "inner")


def sliding_watch_time(
    plays: DataFrame,
    videos: DataFrame,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
) -> DataFrame:
    """Sum the duration of the videos started in each sliding window, per course."""
    durations = video_listings(videos).drop("listings")
    play_durations = lookup_join(plays, durations, ["video_id"], bound_tasks=True)
    total = PaneAggregate(F.sum("duration"))
    return sliding_windows(
        play_durations,
        "ts",
        ["course_name"],
        size,
        slide,
        plays.count(),
        total_duration=total,
    )


def top_course_per_window(plays: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the courses with the most watch time in each sliding window, including ties."""
    valid_videos = videos.dropna(subset=["course_name", "video_duration"])
    return top_rows_with_ties(
        sliding_watch_time(plays, valid_videos), "total_duration", ["window_start"]
    )


def view_percentages(
    views: DataFrame, videos: DataFrame, courses: DataFrame
) -> DataFrame:
    """Express the counts from ``views_per_video`` as a percentage of each course's enrolment."""
    enrolments = courses.groupBy("course_name", "course_students").agg(
        count("*").alias("copies")
    )
    viewed = lookup_join(
        video_listings(videos).drop("duration"), views, ["video_id"], like=videos
    )
    weighted_views = col("views") * col("listings") * col("copies")
    return lookup_join(viewed, enrolments, ["course_name"], like=videos).select(
        "video_id",
        "course_name",
        "course_students",
        weighted_views.alias("views"),
        format_decimal(percentage(weighted_views, col("course_students"))).alias(
            "view_pct"
        ),
    )


def enrich_plays(plays: DataFrame, videos: DataFrame, courses: DataFrame) -> DataFrame:
    """Join plays to videos and courses, one row per match. Supports streaming DataFrames."""
    with_video = lookup_join(plays, videos, ["video_id"])
    if not (plays.isStreaming or fits_broadcast(courses)):
        # Skewed course keys only appear after the first join, which sampling would recompute.
        with_video = materialize(with_video)
    return lookup_join(with_video, courses, ["course_name"]).select(
        *plays.columns,
        "video_duration",
        "course_name",
        "course_hours",
        "course_students",
    )


def prof_watch_time(
    profs: DataFrame, courses: DataFrame, videos: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return lecture hours, views and watch time per professor.

    Metrics are aggregated to one row per course first, so join fan-out cannot inflate the hours.
    """
    viewed = lookup_join(
        video_listings(videos), views_per_video(plays), ["video_id"], like=videos
    )
    view_metrics = viewed.select(
        "course_name",
        (col("views") * col("listings")).alias("views"),
        (col("views") * col("duration")).alias("total_duration"),
    )
    metrics = _course_hours(courses).unionByName(view_metrics, allowMissingColumns=True)
    return _sum_per_prof(profs, metrics, "left").fillna(0, ["views"])


def _course_videos(videos: DataFrame, plays: DataFrame, how: str) -> DataFrame:
    """Return the distinct videos of each course with their view counts."""
    listed = videos.select("course_name", "video_id").dropna()
    return lookup_join(
        listed.distinct(), views_per_video(plays), ["video_id"], how, like=listed
    )


def course_engagement_summary(
    courses: DataFrame, videos: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return listed and watched video counts and views per student for each course."""
    enrolments = (
        courses.dropna(subset="course_name")
        .groupBy("course_name")
        .agg(F.max("course_students").alias("students"))
    )
    view_metrics = (
        _course_videos(videos, plays, "left")
        .groupBy("course_name")
        .agg(
            count("*").alias("listed_videos"),
            count("views").alias("watched_videos"),
            F.sum("views").alias("views"),
        )
    )
    return (
        enrolments.join(view_metrics, "course_name", "left")
        .fillna(0, ["listed_videos", "watched_videos", "views"])
        .withColumn("views_per_student", try_divide("views", "students"))
    )


def top_videos_per_course(plays: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the most viewed videos of each course, including ties."""
    top_videos = top_rows_with_ties(
        _course_videos(videos, plays, "inner"), "views", ["course_name"]
    )
    return top_videos.select("course_name", "video_id", "views")


def catalog_join_audit(
    profs: DataFrame, courses: DataFrame, videos: DataFrame, plays: DataFrame
) -> DataFrame:
    """Find duplicate join keys, which multiply report rows, and unmatched keys, which drop them."""

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return df.dropna(subset=key).groupBy(key).count().filter(col("count") > 1)

    def find_unmatched_keys(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key)
            .count()
            .join(lookup_df.select(key).distinct(), key, "left_anti")
        )

    issues = {
        "repeated_course": find_duplicate_keys(courses, "course_name"),
        "repeated_video": find_duplicate_keys(videos, "video_id"),
        "prof_without_course": find_unmatched_keys(profs, "course_name", courses),
        "video_without_course": find_unmatched_keys(videos, "course_name", courses),
        "play_without_video": find_unmatched_keys(plays, "video_id", videos),
    }
    issue_dfs = (
        df.select(lit(issue), df[0].cast("string"), "count")
        for issue, df in issues.items()
    )
    return reduce(DataFrame.union, issue_dfs).toDF("issue", "subject", "row_count")


def late_play_profile(plays: DataFrame) -> DataFrame:
    """Summarize, per hour, how far plays lag the maximum event time seen when they arrive."""
    arrivals = plays.select("seq", "ts")
    with_max_ts = add_running_aggregates(
        arrivals, WindowOrdering.of(arrivals, ["seq"]), newest=RunningMax(col("ts"))
    )
    lateness = micros_between(col("ts"), col("newest"))
    return with_max_ts.groupBy(floor_time(col("ts"), HOUR).alias("hour_start")).agg(
        count("*").alias("play_count"),
        count_if(lateness > to_micros(MINUTE)).alias("over_minute"),
        count_if(lateness > to_micros(HOUR)).alias("over_hour"),
        F.max(lateness).alias("max_lateness_us"),
    )


def approx_distinct_videos(
    plays: DataFrame, size: timedelta = WINDOW, slide: timedelta = SLIDE
) -> DataFrame:
    """Return exact views and a HyperLogLog estimate of distinct videos per sliding window."""
    pane_sketch = hll_sketch_agg("video_id", _SKETCH_PRECISION)
    windows = sliding_windows(
        plays.filter(col("video_id").isNotNull()),
        "ts",
        [],
        size,
        slide,
        views=PaneAggregate(count("*")),
        sketch=PaneAggregate(pane_sketch, hll_union_agg, is_costly=True),
    )
    return windows.withColumn("estimated_videos", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def wrap_and_label_ids(
    counter_df: DataFrame, ids: int = 3000, prefix: str = "Key"
) -> DataFrame:
    """Wrap ``seq`` into a fixed range of ids and derive a record key for the keyed log."""
    wrapped = wrap_id(col("seq"), ids)
    return counter_df.select(
        "seq",
        "ts",
        wrapped.alias("wrapped_id"),
        format_key(prefix, wrapped).alias("record_key"),
    )
