"""Test the side outputs of the dispatch and telemetry jobs against hand-computed rows."""

import math

import pytest

from tests.support import (
    StreamInputDir,
    assert_matches_sql,
    timestamp_at,
    create_df,
    collect_sorted_rows,
)
from tidemark.plans.dispatch import jobs as dispatch
from tidemark.plans.dispatch import queries
from tidemark.plans.dispatch.assignment import assign_by_policy
from tidemark.plans.dispatch.expected_sql import POLICY_PERIOD_BALANCE, ROUTED_READINGS
from tidemark.plans.telemetry import jobs as telemetry
from tidemark.storage import SharedPath
from tidemark.streaming.tables import SnapshotTable

ROUND_ROBIN, STICKY = 0, 1
MESSAGE_PAYLOADS = [
    *[("s0", 10), ("s1", 20), ("s2", 30), ("s3", 40), ("s0", 0)],
    *[ROUND_ROBIN, ("s0", 50), ("bad", -50), ("s1", 10), ("s2", 20)],
    *[STICKY, ("bad", None), ("s1", 40)],
    *[ROUND_ROBIN, ("s3", 0)],
]
MESSAGES = [
    (
        (seq, "reading", *payload, None)
        if isinstance(payload, tuple)
        else (seq, "policy", None, None, payload)
    )
    for seq, payload in enumerate(MESSAGE_PAYLOADS, 1)
]


def make_reading(seq, sender, temperature=10.0, reachable=True, day=0):
    return seq, timestamp_at(day * 86_400 + seq), 1, sender, temperature, reachable


def test_each_policy_resumes_from_its_previous_state(spark):
    assigned_df = assign_by_policy(create_df(spark, MESSAGES, "dispatch_messages"))
    buckets = [
        bucket for _, bucket in collect_sorted_rows(assigned_df, "seq", "bucket")
    ]
    assert buckets == [0, 1, 2, 0, 0, 0, 1, 2, 0, 1, 1, 1]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.policy_period_balance, POLICY_PERIOD_BALANCE),
        (queries.stream_assign, ROUTED_READINGS),
    ],
    ids=["stored", "streamed"],
)
def test_matches_sql_when_control_messages_exceed_list_limit(
    spark, awkward_dir, monkeypatch, query, sql
):
    monkeypatch.setattr("tidemark.plans.dispatch.assignment.MAX_LISTED_CONTROLS", 5)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_rejected_readings_are_quarantined_and_excluded_from_means(spark, tmp_path):
    job = dispatch.SensorDispatch(spark, tmp_path / "job")
    job.run(
        StreamInputDir(spark, tmp_path / "inbox", "dispatch_messages").land(MESSAGES)
    )
    first_bucket_rows = collect_sorted_rows(
        job.means.read().filter("bucket = 0"), "seq", "mean_text"
    )
    assert [text for _, text in first_bucket_rows] == [
        "10.00",
        "25.00",
        "16.67",
        "25.00",
        "24.00",
    ]
    assert collect_sorted_rows(job.quarantine.read(), "seq", "verdict") == [
        (8, "negative"),
        (12, "missing"),
    ]
    bucket_by_sensor = dict(collect_sorted_rows(job.dispatcher.sensors.read()))
    assert bucket_by_sensor == {"s0": 0, "s1": 1, "s2": 2, "s3": 0, "bad": 1}


def test_policy_persists_across_batches_without_readings(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "dispatch_messages")
    job = dispatch.BucketRouter(spark, tmp_path / "job", buckets=2)
    for rows in (MESSAGES[5:6], [], MESSAGES[6:9]):
        job.run(input_dir.land(rows))
    first_bucket_df = spark.read.parquet(f"{job.routed.folder}/bucket=0")
    assert collect_sorted_rows(first_bucket_df, "seq", "policy") == [
        (7, "round_robin"),
        (9, "round_robin"),
    ]


def test_writes_valid_and_rejected_readings_to_separate_tables(spark, tmp_path):
    dispatch.split_valid(
        create_df(spark, MESSAGES, "dispatch_messages"), tmp_path / "split"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/split/table=quarantine"), "seq"
    ) == [(8,), (12,)]
    assert spark.read.parquet(f"{tmp_path}/split/table=valid").count() == 10


def test_rebalance_is_idempotent(spark, tmp_path):
    table = SnapshotTable(SharedPath(spark, tmp_path), dispatch.SENSOR_BUCKETS_SCHEMA)
    table.replace(
        create_df(spark, zip("abcd", [0, 1, 0, 1]), dispatch.SENSOR_BUCKETS_SCHEMA)
    )
    assert dispatch.rebalance_sensors(table).filter("moved").count() == 2
    assert dispatch.rebalance_sensors(table).filter("moved").isEmpty()
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1), ("c", 2), ("d", 0)]


def test_collector_at_capacity_permanently_ignores_new_senders(spark, tmp_path):
    readings = [make_reading(seq, sender) for seq, sender in enumerate("abcac", 1)]
    telemetry.admit_first_senders(
        create_df(spark, readings, "mote_readings"), tmp_path, max_senders=2
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/senders")) == [
        (1, "a", 1),
        (1, "b", 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/readings/table=ignored"), "seq"
    ) == [(3,), (5,)]


def test_collection_records_readings_excluded_from_means(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "mote_readings")
    job = telemetry.TelemetryCollection(spark, tmp_path / "job", max_senders=1)
    offline_readings = [
        make_reading(1, "b", 7.0, False),
        make_reading(2, "a", 30.0, False),
    ]
    job.run(input_dir.land([*offline_readings, make_reading(3, "b", math.inf)]))
    assert job.means.read().isEmpty()
    job.run(input_dir.land([make_reading(4, "a"), make_reading(5, "b")]))

    means = collect_sorted_rows(job.means.read(), "kind", "temperature", "moving_mean")
    assert means == [("backfill", 30, 30), ("live", 10, 20)]
    assert collect_sorted_rows(job.ignored.read(), "kind", "temperature") == [
        ("backfill", 7),
        ("live", 10),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "seq") == [(3,)]
    assert collect_sorted_rows(job.registry.table.read()) == [(1, "a", 1, 4, 2)]


def test_ingest_deduplicates_and_partitions_by_utc_date(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "mote_readings")
    job = telemetry.ReadingIngest(spark, tmp_path / "job")
    job.run(input_dir.land([make_reading(5, "a", day=1), make_reading(-1, "a")]))
    job.run(
        input_dir.land(
            [
                make_reading(5, "a", day=1),
                make_reading(2, "a", day=1),
                make_reading(3, "a", None),
            ]
        )
    )
    partitions = job.stored.folder.names("reading_date=")
    assert partitions == ["reading_date=2024-03-03", "reading_date=2024-03-05"]
    assert collect_sorted_rows(job.stored.read(), "seq") == [(-1,), (2,), (5,)]
    assert collect_sorted_rows(job.quarantine.read(), "seq") == [(3,)]


@pytest.mark.parametrize(
    "job_type", [telemetry.ReadingIngest, telemetry.TelemetryCollection]
)
def test_nan_reading_is_quarantined(spark, tmp_path, job_type):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "mote_readings")
    job = job_type(spark, tmp_path / "job")
    job.run(input_dir.land([make_reading(1, "a"), make_reading(2, "a", math.nan)]))
    assert collect_sorted_rows(job.quarantine.read(), "seq") == [(2,)]
