"""Entry points that run the telemetry reports and jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.telemetry import jobs, outage_model, reports
from tidemark.plans.telemetry.readings import SENDER_KEY
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.storage import create_scratch_path


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mote_readings")


def split_reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its channel, read back from the live and offline tables."""
    return jobs.split_reachable(
        _read_raw_readings(spark, data_dir), create_scratch_path(spark, "channels")
    )


def summarize_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed outage with the mean of its last ten readings."""
    return reports.summarize_outages(_read_raw_readings(spark, data_dir))


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live readings and outage means into one numbered series per collector."""
    return reports.merge_backfill(_read_raw_readings(spark, data_dir))


def admit_first_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each live reading by whether its sender is among its collector's first ten."""
    flagged = jobs.admit_first_senders(
        _read_raw_readings(spark, data_dir), create_scratch_path(spark, "admission")
    )
    return flagged.select("seq", *SENDER_KEY, "sender_no", "admitted")


def last_n_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten readings for each sender."""
    return reports.last_n_readings(_read_raw_readings(spark, data_dir))


def moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide moving mean of live readings."""
    return reports.moving_mean(_read_raw_readings(spark, data_dir))


def hourly_mean_without_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collector's hourly mean, with and without zeros."""
    return reports.hourly_mean_without_zeros(_read_raw_readings(spark, data_dir))


def collection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the collection job's output in one batch, for validation or historical backfill."""
    return reports.collection_history(_read_raw_readings(spark, data_dir))


def collector_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each collector's final state from the full history."""
    return reports.collector_state_rebuild(_read_raw_readings(spark, data_dir))


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings at which a collector's moving mean exceeds 19 degrees."""
    return reports.temperature_alerts(_read_raw_readings(spark, data_dir))


def sender_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's outages and its readings by delivery status."""
    return reports.sender_availability(_read_raw_readings(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each collector's temperature quantiles, for setting alert thresholds."""
    return reports.approx_temperature_quantiles(_read_raw_readings(spark, data_dir))


def predict_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next reading is offline, for the last 20% of readings."""
    folder = create_scratch_path(spark, "outage-model")
    return outage_model.train_and_evaluate(_read_raw_readings(spark, data_dir), folder)


def telemetry_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return the accepted messages with their moving means."""
    job = jobs.TelemetryCollection(spark, create_scratch_path(spark, "collection"))
    replay_in_order(_read_raw_readings(spark, data_dir), "seq", job.run)
    return job.means.read()


def stream_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return the messages that the senders emit."""
    job = jobs.Backfill(spark, create_scratch_path(spark, "backfill"))
    replay_in_order(_read_raw_readings(spark, data_dir).drop("ts"), "seq", job.run)
    return job.messages.read()


def stream_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return each collector's moving means over live readings."""
    job = jobs.CollectorMeans(spark, create_scratch_path(spark, "collector-means"))
    replay_in_order(
        _read_raw_readings(spark, data_dir).drop("ts", "sender_addr"), "seq", job.run
    )
    return job.means.read()


def stream_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return the resulting sender registry."""
    job = jobs.SenderAdmission(spark, create_scratch_path(spark, "admission"))
    replay_in_order(_read_raw_readings(spark, data_dir).drop("ts"), "seq", job.run)
    return job.registry.table.read()


def stream_flag_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return each with its late flag and its sender's running mean."""
    job = jobs.LateReadings(spark, create_scratch_path(spark, "late-readings"))
    replay_in_order(
        _read_raw_readings(spark, data_dir).drop("reachable"), "seq", job.run
    )
    return job.flagged.read()


def ingest_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all reading files and return counts of landed, duplicate, rejected and stored rows."""
    job = jobs.ReadingIngest(spark, create_scratch_path(spark, "reading-ingest"))
    job.run(read_table_stream(spark, data_dir, "mote_readings"))
    return job.accounts()
