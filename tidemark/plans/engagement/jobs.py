"""Streaming jobs that incrementally update the course reports from play events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, window

from tidemark.functions.numeric import wrap_id
from tidemark.functions.time import to_interval_string
from tidemark.operators.joins import lookup_join, prefilter_by_keys
from tidemark.operators.time_windows import (
    PaneAggregate,
    sliding_windows,
    get_time_bounds,
)
from tidemark.plans.engagement import reports
from tidemark.plans.engagement.catalog import Catalog
from tidemark.storage import SharedPath, cache_in_scope, materialize
from tidemark.streaming.job import StreamJob, run_jobs_concurrently
from tidemark.streaming.tables import AppendTable, KeyedTable, SnapshotTable

REPORT_ROWS_SHOWN = 20
CHANGED_ROWS_SHOWN = 30

_WINDOW_KEY_COLUMNS = ("window_start", "window_end", "course_name")
_WINDOW_KEY_SCHEMA = "window_start timestamp, window_end timestamp, course_name string"


def counter_as_plays(counter_df: DataFrame, video_ids: int = 3000) -> DataFrame:
    """Convert a counter stream into play events that cycle through the video ids."""
    return counter_df.withColumn("video_id", wrap_id(col("seq"), video_ids))


def _prune_catalog(
    batch: DataFrame, videos: DataFrame, courses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter videos and courses so that a small batch does not shuffle a large catalog."""
    batch_videos = prefilter_by_keys(videos, batch, ["video_id"])
    return batch_videos, prefilter_by_keys(courses, batch_videos, ["course_name"])


def _show_changes(changed: DataFrame) -> None:
    changed.show(CHANGED_ROWS_SHOWN, truncate=False)


class WatchTime(StreamJob):
    """Maintains sliding-window watch time per course, with no limit on late data.

    Windows are never finalized, so totals are kept in the result table rather than in Spark's state
    store. Each micro-batch adds its partial totals to the stored windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        videos: DataFrame,
        size: timedelta = reports.WINDOW,
        slide: timedelta = reports.SLIDE,
    ):
        super().__init__(spark, folder, size=size, slide=slide)
        self.videos = videos
        self.size = size
        self.slide = slide
        schema = f"{_WINDOW_KEY_SCHEMA}, total_duration bigint"
        self.totals = KeyedTable(self.folder / "totals", schema, _WINDOW_KEY_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        videos = prefilter_by_keys(self.videos, batch, ["video_id"])
        batch_totals = reports.sliding_watch_time(batch, videos, self.size, self.slide)
        _show_changes(self.totals.add(batch_totals, batch_id))


class RecentWatchTime(StreamJob):
    """Maintains sliding-window views and watch time per course, with a ``late_limit`` watermark.

    Spark's state store counts plays per video in ten-second panes, so a play updates one pane
    instead of six windows. After each micro-batch, the windows overlapping the updated panes are
    recomputed from a snapshot of the panes. Both the state store and the snapshot evict panes that
    no window needs anymore.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        videos: DataFrame,
        late_limit: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder, late_limit=late_limit)
        self.videos, self.late_limit = videos, late_limit
        schema = f"{_WINDOW_KEY_SCHEMA}, views bigint, total_duration bigint"
        self.totals = KeyedTable(self.folder / "totals", schema, _WINDOW_KEY_COLUMNS)
        self.panes = SnapshotTable(
            self.folder / "panes",
            "start timestamp, video_id bigint, plays bigint, is_new boolean",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.withWatermark("ts", to_interval_string(self.late_limit))
            .groupBy(window("ts", to_interval_string(reports.SLIDE)), "video_id")
            .agg(count("*").alias("plays"))
            .select("window.start", "video_id", "plays", lit(True).alias("is_new"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_panes = self.panes.read(before=batch_id).withColumn(
            "is_new", lit(False)
        )
        panes = cache_in_scope(
            batch.unionByName(previous_panes)
            .groupBy("start", "video_id")
            .agg(F.max("plays").alias("plays"), bool_or("is_new").alias("is_new"))
        )
        # The next batch drops late plays using this batch's watermark, set by earlier batches.
        _, latest_start = get_time_bounds(previous_panes, "start")
        is_expired = col("start") < latest_start - (self.late_limit + reports.WINDOW)
        self.panes.replace(panes.filter(~is_expired.eqNullSafe(True)), batch_id)

        first, last = get_time_bounds(panes.filter("is_new"), "start")
        in_range = panes.filter(
            col("start").between(first - reports.WINDOW, last + reports.WINDOW)
        )
        listings = reports.video_listings(
            prefilter_by_keys(self.videos, in_range, ["video_id"])
        )
        windows = sliding_windows(
            lookup_join(in_range, listings, ["video_id"], bound_tasks=True),
            "start",
            ["course_name"],
            reports.WINDOW,
            reports.SLIDE,
            in_range.count(),
            views=PaneAggregate(F.sum(col("plays") * col("listings"))),
            total_duration=PaneAggregate(F.sum(col("plays") * col("duration"))),
            is_new=PaneAggregate(bool_or("is_new"), bool_or),
        )
        _show_changes(self.totals.upsert(windows.filter("is_new"), batch_id))


class ViewPercentage(StreamJob):
    """Maintains each video's cumulative views as a percentage of its course's enrolment.

    Plays are aggregated first, so only videos whose count changed are joined to the catalog.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        videos: DataFrame,
        courses: DataFrame,
    ):
        super().__init__(spark, folder)
        self.videos, self.courses = videos, courses
        self.percentages = KeyedTable(
            self.folder / "percentages",
            "video_id bigint, course_name string, course_students int, "
            "views bigint, view_pct string",
            ["video_id", "course_name", "course_students"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reports.views_per_video(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        views = materialize(batch)
        updates = reports.view_percentages(
            views, *_prune_catalog(views, self.videos, self.courses)
        )
        _show_changes(self.percentages.upsert(updates, batch_id))


class ViewCounts(StreamJob):
    """Upserts each video's view count and first and last play timestamps into a table."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        schema = "video_id bigint, views bigint, first_ts timestamp, last_ts timestamp"
        self.counts = KeyedTable(self.folder / "counts", schema, ["video_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(
                count("*").alias("views"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch, batch_id)


class PlayEnrichment(StreamJob):
    """Enriches each play with video and course attributes and appends it to a table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        videos: DataFrame,
        courses: DataFrame,
    ):
        super().__init__(spark, folder)
        self.videos, self.courses = videos, courses
        self.enriched = AppendTable(
            self.folder / "enriched",
            "seq bigint, ts timestamp, video_id bigint, video_duration int, "
            "course_name string, course_hours int, course_students int",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        enriched = reports.enrich_plays(
            batch, *_prune_catalog(batch, self.videos, self.courses)
        )
        self.enriched.append(enriched, batch_id)


class CourseEngagement:
    """Computes the hours report once, then runs both streaming reports concurrently."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath, catalog: Catalog):
        self.catalog = catalog
        self.hours = SnapshotTable(
            SharedPath(spark, folder) / "hours", "prof_name string, total_hours bigint"
        )
        self.watch_time = WatchTime(spark, f"{folder}/watch", catalog.videos)
        self.views = ViewPercentage(
            spark, f"{folder}/views", catalog.videos, catalog.courses
        )

    def run(self, plays: DataFrame, every: str | None = None) -> None:
        """Run until caught up, or until stopped if ``every`` is set. Raise if either job fails."""
        cached_tables = [self.catalog.courses.cache(), self.catalog.videos.cache()]
        try:
            hours = reports.hours_per_prof(self.catalog.profs, self.catalog.courses)
            self.hours.replace(hours).show(REPORT_ROWS_SHOWN)
            run_jobs_concurrently(plays, self.watch_time, self.views, every=every)
        finally:
            for table in cached_tables:
                table.unpersist()

    def current_reports(self) -> DataFrame:
        """Return the union of all three reports, identified by the ``report`` column."""

        def tag_report(
            report: str, df: DataFrame, label_col: str, amount_col: str
        ) -> DataFrame:
            renamed = df.withColumnsRenamed({label_col: "label", amount_col: "amount"})
            return renamed.withColumn("report", lit(report))

        hours = tag_report("hours", self.hours.read(), "prof_name", "total_hours")
        watch = tag_report(
            "watch", self.watch_time.totals.read(), "course_name", "total_duration"
        )
        views = tag_report(
            "views", self.views.percentages.read(), "course_name", "views"
        )
        combined = hours.unionByName(watch, allowMissingColumns=True)
        return combined.unionByName(views, allowMissingColumns=True).select(
            "report",
            "label",
            "window_start",
            "video_id",
            "course_students",
            "amount",
            "view_pct",
        )
