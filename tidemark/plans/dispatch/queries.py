"""Entry points that run the dispatch reports and jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import buckets, series
from tidemark.operators.ordering import WindowOrdering
from tidemark.plans.dispatch import assignment, jobs, reports
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table
from tidemark.storage import create_scratch_path


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dispatch_messages")


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.filter_readings(_read_messages(spark, data_dir)).select(
        "seq", "sensor_id"
    )


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings to valid and quarantine tables and read them back with their status."""
    return jobs.split_valid(
        _read_messages(spark, data_dir), create_scratch_path(spark, "readings")
    )


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors in order of first appearance."""
    return series.rank_keys_by_arrival(
        _read_arrivals(spark, data_dir), "sensor_id", "seq"
    ).drop("row_count")


def assign_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's bucket under round-robin assignment."""
    readings = _read_arrivals(spark, data_dir)
    return buckets.assign_round_robin(readings, WindowOrdering.of(readings, ["seq"]))


def assign_sticky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's bucket under sticky assignment by sensor."""
    return buckets.assign_sticky(_read_arrivals(spark, data_dir), "sensor_id", "seq")


def policy_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the policy and period number that were active when it arrived."""
    tagged_df = assignment.tag_policy(
        _read_messages(spark, data_dir).drop("temperature")
    )
    return tagged_df.filter(assignment.is_reading()).select(
        "seq", "sensor_id", "policy", "period_no"
    )


def assign_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's bucket under the policy set by the control messages."""
    assigned_df = assignment.assign_by_policy(
        _read_messages(spark, data_dir).drop("temperature")
    )
    return assigned_df.select("seq", "sensor_id", "policy", "bucket")


def bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load balance across buckets under sticky assignment."""
    return reports.bucket_load(_read_messages(spark, data_dir))


def mean_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's final reading counts and mean temperature."""
    return reports.mean_by_bucket(_read_messages(spark, data_dir))


def running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's running mean after every valid reading in the history."""
    return reports.running_mean(_read_messages(spark, data_dir))


def policy_period_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load balance across buckets for each period between control messages."""
    return reports.policy_period_balance(_read_messages(spark, data_dir))


def faulty_sensor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors that have sent invalid readings and whether they have recovered."""
    return reports.faulty_sensor_report(_read_messages(spark, data_dir))


def sensor_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through ``SensorDispatch`` and return the running bucket means."""
    job = jobs.SensorDispatch(spark, create_scratch_path(spark, "sensor-dispatch"))
    replay_in_order(_read_messages(spark, data_dir), "seq", job.run)
    return job.means.read()


def stream_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through ``BucketRouter`` and return the routed readings."""
    job = jobs.BucketRouter(spark, create_scratch_path(spark, "bucket-router"))
    replay_in_order(_read_messages(spark, data_dir), "seq", job.run)
    return job.routed.read()


def stream_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the messages through ``SensorMeans`` and return the running mean per sensor."""
    job = jobs.SensorMeans(spark, create_scratch_path(spark, "sensor-means"))
    replay_in_order(_read_messages(spark, data_dir), "seq", job.run)
    return job.means.read()
