"""Test that streaming job output is unaffected by batch boundaries, restarts and crashes.

Each job receives its input in three chunks and is recreated from its directory for every run. It
crashes on the second chunk after all writes have finished, so Spark replays that micro-batch.
"""

from collections.abc import Callable
from datetime import timedelta
from operator import attrgetter
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, rand

from tests.support import assert_matches_sql, crash_after_processing
from tidemark.plans.chat import counters
from tidemark.plans.chat import expected_sql as chat_sql
from tidemark.plans.chat import jobs as chat
from tidemark.plans.dispatch import expected_sql as dispatch_sql
from tidemark.plans.dispatch import jobs as dispatch
from tidemark.plans.engagement import expected_sql as course_sql
from tidemark.plans.engagement import jobs as course
from tidemark.plans.keyed_log import expected_sql as log_sql
from tidemark.plans.keyed_log import jobs as log
from tidemark.plans.telemetry import expected_sql as telemetry_sql
from tidemark.plans.telemetry import jobs as telemetry
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_tables
from tidemark.storage import materialize
from tidemark.streaming.job import StreamJob


class RestartCase(NamedTuple):
    job: Callable[..., StreamJob]
    tables: list[str]
    result: str
    sql: str


class ReplayedHeartbeat(counters.CounterHeartbeat):
    order = "seq"

    def __init__(self, *args):
        super().__init__(*args, clock=None)

    def ticks_after_silence(self):
        self.let_pass(timedelta(minutes=5))
        return self.ticks.read()


PLAYS = ["plays", "videos"]
COURSES = ["plays", "videos", "courses"]
LOG = ["log_records"]
MESSAGES = ["dispatch_messages"]
MOTES = ["mote_readings"]
CHAT_TABLES = ["chat_requests", "chat_rules", "forecasts"]

CASES = [
    RestartCase(course.WatchTime, PLAYS, "totals.read", course_sql.SLIDING_WATCH_TIME),
    RestartCase(
        course.ViewPercentage,
        COURSES,
        "percentages.read",
        course_sql.VIEW_PERCENTAGE_BY_COURSE,
    ),
    RestartCase(course.ViewCounts, ["plays"], "counts.read", course_sql.VIEW_COUNTS),
    RestartCase(
        course.PlayEnrichment, COURSES, "enriched.read", course_sql.ENRICHED_PLAYS
    ),
    RestartCase(log.ThresholdPrinter, LOG, "lines.read", log_sql.PRINTED_LINES),
    RestartCase(log.KeyCounter, LOG, "leaders.read", log_sql.TOP_KEY_LINES),
    RestartCase(log.LatestValues, LOG, "values.read", log_sql.LATEST_VALUES),
    RestartCase(
        dispatch.SensorDispatch, MESSAGES, "means.read", dispatch_sql.DISPATCHED_MEANS
    ),
    RestartCase(
        dispatch.BucketRouter, MESSAGES, "routed.read", dispatch_sql.ROUTED_READINGS
    ),
    RestartCase(
        dispatch.SensorMeans, MESSAGES, "means.read", dispatch_sql.RUNNING_SENSOR_MEAN
    ),
    RestartCase(
        telemetry.TelemetryCollection,
        MOTES,
        "means.read",
        telemetry_sql.COLLECTED_MESSAGES,
    ),
    RestartCase(telemetry.Backfill, MOTES, "messages.read", telemetry_sql.MESSAGES),
    RestartCase(
        telemetry.CollectorMeans,
        MOTES,
        "means.read",
        telemetry_sql.COLLECTOR_MOVING_MEAN,
    ),
    RestartCase(
        telemetry.SenderAdmission,
        MOTES,
        "registry.table.read",
        telemetry_sql.SENDER_REGISTRY,
    ),
    RestartCase(
        telemetry.LateReadings, MOTES, "flagged.read", telemetry_sql.LATE_READINGS
    ),
    RestartCase(telemetry.ReadingIngest, MOTES, "accounts", telemetry_sql.INGEST_AUDIT),
    RestartCase(chat.WeatherReplies, CHAT_TABLES, "outbox.read", chat_sql.REPLIES),
    RestartCase(
        chat.DeliveryScreen, ["chat_inbox"], "verdicts.read", chat_sql.DELIVERY_STATUSES
    ),
    RestartCase(
        counters.RequestCounter, CHAT_TABLES, "minutes", chat_sql.ANSWERED_PER_MINUTE
    ),
    RestartCase(
        ReplayedHeartbeat, CHAT_TABLES, "ticks_after_silence", chat_sql.COUNTER_TICKS
    ),
    RestartCase(chat.SkyWatch, ["forecasts"], "changes.read", chat_sql.SKY_CHANGES),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_output_matches_sql_after_restarts_and_crash(
    spark, awkward_dir, tmp_path, case
):
    events_df, *static_dfs = read_tables(spark, awkward_dir, *case.tables)
    arrival_order = col(case.job.order) if hasattr(case.job, "order") else rand(seed=0)
    crash_schedule = [False, True, False]

    def create_job():
        return case.job(spark, tmp_path, *static_dfs)

    def consume(stream):
        if crash_schedule.pop():
            with pytest.raises(StreamingQueryException, match="crash"):
                crash_after_processing(create_job()).run(stream.drop("arrival"))
        create_job().run(stream.drop("arrival"))

    replay_df = materialize(events_df.withColumn("arrival", arrival_order))
    replay_in_order(replay_df, "arrival", consume, waves=3)
    assert not crash_schedule
    assert_matches_sql(attrgetter(case.result)(create_job())(), awkward_dir, case.sql)
