"""Compare each query's result with its reference SQL."""

import shutil
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_executed_plan
from tidemark.plans.chat import expected_sql as chat_sql
from tidemark.plans.chat import queries as chat
from tidemark.plans.dispatch import expected_sql as dispatch_sql
from tidemark.plans.dispatch import queries as dispatch
from tidemark.plans.engagement import expected_sql as engagement_sql
from tidemark.plans.engagement import queries as engagement
from tidemark.plans.keyed_log import expected_sql as keyed_log_sql
from tidemark.plans.keyed_log import queries as keyed_log
from tidemark.plans.refinement import expected_sql as refinement_sql
from tidemark.plans.refinement import queries as refinement
from tidemark.plans.telemetry import expected_sql as telemetry_sql
from tidemark.plans.telemetry import queries as telemetry
from tidemark.storage import get_scratch_root

EXPECTED_SQL = {
    engagement.hours_per_prof: engagement_sql.HOURS_PER_PROF,
    engagement.sliding_watch_time: engagement_sql.SLIDING_WATCH_TIME,
    engagement.view_percentage: engagement_sql.VIEW_PERCENTAGE,
    engagement.stream_sliding_watch_time: engagement_sql.SLIDING_WATCH_TIME,
    engagement.stream_view_percentage: engagement_sql.VIEW_PERCENTAGE_BY_COURSE,
    engagement.upsert_view_counts: engagement_sql.VIEW_COUNTS,
    engagement.enrich_play_stream: engagement_sql.ENRICHED_PLAYS,
    engagement.wrap_and_label_ids: engagement_sql.WRAPPED_IDS,
    engagement.prof_watch_time: engagement_sql.PROF_WATCH_TIME,
    engagement.course_engagement_summary: engagement_sql.COURSE_ENGAGEMENT_SUMMARY,
    engagement.top_videos_per_course: engagement_sql.TOP_VIDEOS_PER_COURSE,
    engagement.top_course_per_window: engagement_sql.TOP_COURSE_PER_WINDOW,
    engagement.catalog_join_audit: engagement_sql.CATALOG_JOIN_AUDIT,
    engagement.late_play_profile: engagement_sql.LATE_PLAY_PROFILE,
    keyed_log.threshold_printer_job: keyed_log_sql.PRINTED_LINES,
    keyed_log.popular_keys_job: keyed_log_sql.TOP_KEY_LINES,
    keyed_log.transcode_log: keyed_log_sql.TRANSCODED_LOG,
    keyed_log.log_fan_out: keyed_log_sql.CONSUMER_PROGRESS,
    keyed_log.above_threshold: keyed_log_sql.ABOVE_THRESHOLD,
    keyed_log.count_by_key: keyed_log_sql.COUNT_BY_KEY,
    keyed_log.top_keys: keyed_log_sql.TOP_KEYS,
    keyed_log.running_count: keyed_log_sql.RUNNING_COUNT,
    keyed_log.leader_history: keyed_log_sql.RUNNING_TOP_KEYS,
    keyed_log.leader_reigns: keyed_log_sql.TOP_KEY_INTERVALS,
    keyed_log.upsert_latest_value: keyed_log_sql.LATEST_VALUES,
    keyed_log.log_partition_audit: keyed_log_sql.LOG_PARTITION_AUDIT,
    dispatch.sensor_dispatch_job: dispatch_sql.DISPATCHED_MEANS,
    dispatch.split_valid: dispatch_sql.VALIDATED_READINGS,
    dispatch.first_seen: dispatch_sql.FIRST_SEEN,
    dispatch.assign_round_robin: dispatch_sql.ROUND_ROBIN_BUCKETS,
    dispatch.assign_sticky: dispatch_sql.STICKY_BUCKETS,
    dispatch.policy_asof: dispatch_sql.ACTIVE_POLICIES,
    dispatch.assign_by_policy: dispatch_sql.POLICY_BUCKETS,
    dispatch.bucket_load: dispatch_sql.BUCKET_LOAD,
    dispatch.mean_by_bucket: dispatch_sql.MEAN_BY_BUCKET,
    dispatch.running_mean: dispatch_sql.RUNNING_BUCKET_MEAN,
    dispatch.policy_period_balance: dispatch_sql.POLICY_PERIOD_BALANCE,
    dispatch.faulty_sensor_report: dispatch_sql.FAULTY_SENSORS,
    dispatch.stream_running_mean: dispatch_sql.RUNNING_SENSOR_MEAN,
    dispatch.stream_assign: dispatch_sql.ROUTED_READINGS,
    telemetry.telemetry_collection_job: telemetry_sql.COLLECTED_MESSAGES,
    telemetry.ingest_reading_files: telemetry_sql.INGEST_AUDIT,
    telemetry.split_reachable: telemetry_sql.READING_CHANNELS,
    telemetry.summarize_outages: telemetry_sql.OUTAGE_SUMMARIES,
    telemetry.merge_backfill: telemetry_sql.NUMBERED_MESSAGES,
    telemetry.admit_first_senders: telemetry_sql.SENDER_ADMISSIONS,
    telemetry.last_n_readings: telemetry_sql.LAST_TEN_READINGS,
    telemetry.moving_mean: telemetry_sql.NETWORK_MOVING_MEAN,
    telemetry.hourly_mean_without_zeros: telemetry_sql.HOURLY_MEANS,
    telemetry.collection_history: telemetry_sql.COLLECTED_MESSAGES,
    telemetry.collector_state_rebuild: telemetry_sql.COLLECTOR_STATES,
    telemetry.temperature_alerts: telemetry_sql.TEMPERATURE_ALERTS,
    telemetry.sender_availability: telemetry_sql.SENDER_AVAILABILITY,
    telemetry.stream_moving_mean: telemetry_sql.COLLECTOR_MOVING_MEAN,
    telemetry.stream_backfill: telemetry_sql.MESSAGES,
    telemetry.stream_admit: telemetry_sql.SENDER_REGISTRY,
    telemetry.stream_flag_late_readings: telemetry_sql.LATE_READINGS,
    chat.weather_reply_job: chat_sql.REPLIES,
    chat.request_counter_job: chat_sql.ANSWERED_PER_MINUTE,
    chat.counter_heartbeat_job: chat_sql.COUNTER_TICKS,
    chat.screen_deliveries: chat_sql.DELIVERY_STATUSES,
    chat.tap_requests: chat_sql.REQUEST_METRICS,
    chat.route_exact: chat_sql.ROUTES,
    chat.classify_prefix: chat_sql.PREFIX_CLASSES,
    chat.lookup_asof: chat_sql.CURRENT_SNAPSHOTS,
    chat.forecast_fields: chat_sql.FORECAST_FIELDS,
    chat.detect_change: chat_sql.ANSWER_CHANGES,
    chat.reply_history: chat_sql.REPLIES,
    chat.requests_per_minute: chat_sql.REQUESTS_PER_MINUTE,
    chat.answer_change_rate: chat_sql.ANSWER_CHANGE_RATE,
    chat.fallback_near_misses: chat_sql.NEAR_MISSES,
    chat.stream_detect_change: chat_sql.SKY_CHANGES,
    chat.wind_revision_model: chat_sql.WIND_REVISION_LINES,
    refinement.point_refinement_job: refinement_sql.MEAN_TRACE,
    refinement.nearest_anchor: refinement_sql.NEAREST_ANCHORS,
    refinement.global_mean: refinement_sql.GLOBAL_MEAN,
    refinement.offset_from_mean: refinement_sql.OFFSETS_FROM_MEAN,
    refinement.shrink_step: refinement_sql.SHRUNK_POINTS,
    refinement.refine_points: refinement_sql.REFINED_POINTS,
    refinement.fit_anchors: refinement_sql.FITTED_ANCHORS,
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")

parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED_SQL, ids=lambda query: query.__name__
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame write: intermediate tables, state and output."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, written_plans, query):
    result_df = query(spark, small_dir)
    assert_matches_sql(result_df, small_dir, EXPECTED_SQL[query])
    plans = "".join([*written_plans, get_executed_plan(result_df)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []
    input_files = "".join(result_df.inputFiles())
    assert [
        name
        for name in get_scratch_root(spark).names("table-")
        if name not in input_files
    ] == []


@pytest.mark.parametrize(
    "query",
    [
        engagement.upsert_view_counts,
        engagement.enrich_play_stream,
        keyed_log.threshold_printer_job,
        telemetry.ingest_reading_files,
        chat.request_counter_job,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_on_partitioned_tables(spark, awkward_dir, tmp_path, query):
    for file in Path(awkward_dir).glob("*/*.parquet"):
        partition_dir = tmp_path / file.parent.name / f"day=2024-03-1{file.stem}"
        partition_dir.mkdir(parents=True)
        shutil.copy(file, partition_dir)
    assert_matches_sql(query(spark, str(tmp_path)), awkward_dir, EXPECTED_SQL[query])


@parametrize_queries
@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_case_tables_without_broadcast(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXPECTED_SQL[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXPECTED_SQL[query])
