"""Entry points that run the keyed log reports and jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.codec import encode_key, encode_value
from tidemark.operators import leaders
from tidemark.plans.keyed_log import jobs, reports
from tidemark.sources.log import decode_records
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.storage import create_scratch_path
from tidemark.streaming.job import side_by_side

_LOG_TABLE = "log_records"


def above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records with a value above 500."""
    return reports.above_threshold(read_table(spark, data_dir, _LOG_TABLE))


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per key."""
    return reports.count_by_key(read_table(spark, data_dir, _LOG_TABLE))


def top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with the most records."""
    return reports.top_keys(read_table(spark, data_dir, _LOG_TABLE))


def approx_popular_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys with roughly 1% or more of the records) using fixed memory."""
    return reports.approx_popular_keys(read_table(spark, data_dir, _LOG_TABLE))


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each log partition."""
    return reports.log_partition_audit(read_table(spark, data_dir, _LOG_TABLE))


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each record, its key's running count and the maximum count so far."""
    keys = reports.record_keys(read_table(spark, data_dir, _LOG_TABLE))
    return leaders.running_count(keys, "record_key", "seq")


def leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keys as of each record, including ties."""
    keys = reports.record_keys(read_table(spark, data_dir, _LOG_TABLE))
    return leaders.running_top_keys(keys, "record_key", "seq")


def leader_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``seq`` intervals during which each key had the highest running count."""
    keys = reports.record_keys(read_table(spark, data_dir, _LOG_TABLE))
    return leaders.top_key_intervals(keys, "record_key", "seq")


def transcode_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with typed columns and return them with their re-encoded bytes in hex."""
    records = read_table(spark, data_dir, _LOG_TABLE)
    return jobs.transcode_log(records, create_scratch_path(spark, "typed-log")).select(
        "log_partition",
        "log_offset",
        "record_key",
        "record_value",
        "is_broken",
        F.hex(encode_key(col("record_key"))).alias("key_hex"),
        F.hex(encode_value(col("record_value"))).alias("value_hex"),
    )


def log_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records to a new log with 16 partitions and read them back."""
    job = jobs.LogPublisher(spark, create_scratch_path(spark, "log"), partitions=16)
    records = read_table(spark, data_dir, _LOG_TABLE).drop(
        "log_partition", "log_offset"
    )
    replay_in_order(records, "seq", lambda stream: job.run(decode_records(stream)))
    return decode_records(job.log.read()).select(
        "seq",
        "record_key",
        "record_value",
        col("log_partition").alias("new_partition"),
        col("log_offset").alias("new_offset"),
    )


def threshold_printer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold printer from the earliest offsets and return the lines it emits."""
    job = jobs.ThresholdPrinter(spark, create_scratch_path(spark, "consumers"))
    job.run(read_table_stream(spark, data_dir, _LOG_TABLE))
    return job.lines.read()


def popular_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key counter on the full log and return the most frequent keys."""
    job = jobs.KeyCounter(spark, create_scratch_path(spark, "consumers"))
    job.run(read_table_stream(spark, data_dir, _LOG_TABLE))
    return job.leaders.read()


def upsert_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value per key from the full log and return the result table."""
    job = jobs.LatestValues(spark, create_scratch_path(spark, "consumers"))
    job.run(read_table_stream(spark, data_dir, _LOG_TABLE))
    return job.values.read()


def log_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers on the full log, restart the printer once, and return their progress."""
    folder = create_scratch_path(spark, "consumers")
    records = read_table_stream(spark, data_dir, _LOG_TABLE)
    printer = jobs.ThresholdPrinter(spark, folder)
    counter = jobs.KeyCounter(spark, folder)
    with side_by_side({counter: records, printer: records}):
        printer.wait_for_batch()
        printer.stop()
        printer.start(records)
    return jobs.consumer_progress(printer, counter)
