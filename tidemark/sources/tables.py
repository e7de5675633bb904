"""Schemas, batch and streaming readers, and writers for the jobs' Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sources.files import file_stream
from tidemark.storage import SharedPath

SCHEMAS: Mapping[str, str] = {
    "profs": "prof_name string, course_name string",
    "courses": "course_name string, course_hours int, course_students int",
    "videos": "video_id bigint, video_duration int, course_name string",
    "plays": "seq bigint, ts timestamp, video_id bigint",
    "log_records": (
        "seq bigint, log_partition int, log_offset bigint, ts timestamp, "
        "key_bytes binary, value_bytes binary"
    ),
    "dispatch_messages": (
        "seq bigint, kind string, sensor_id string, temperature int, policy_code int"
    ),
    "mote_readings": (
        "seq bigint, ts timestamp, collector_id bigint, sender_addr string, "
        "temperature float, reachable boolean"
    ),
    "chat_requests": "seq bigint, ts timestamp, chat_id bigint, content string",
    "chat_inbox": "delivery_no bigint, seq bigint, ts timestamp, chat_id bigint, content string",
    "chat_rules": "phrase string, route string, city string, horizon int, reply_template string",
    "forecasts": (
        "snapshot_id bigint, city string, issued_at timestamp, slots array<struct<"
        "weather: array<struct<description: string>>, wind: struct<speed: double>>>"
    ),
    "points": "point_id bigint, x float",
    "anchors": "anchor_id bigint, ax float",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<name>.parquet``.

    The path may be a file or a directory, optionally partitioned by declared or other columns.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream that ingests each file once."""
    schema = StructType.fromDDL(SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob; the braces turn the file path into a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream(spark, batch_bytes)
        .schema(schema)
        .parquet(path)
        .select(*schema.names)
    )


def write_table(df: DataFrame, path: str | SharedPath) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fails if ``path`` exists."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def write_partitioned_tables(
    df: DataFrame, path: str | SharedPath, table_name: Column
) -> DataFrame:
    """Write each row to the new table ``<path>/table=<table_name>`` in a single pass.

    Returns a DataFrame that reads all of the written tables.
    """
    df.withColumn("table", table_name).write.partitionBy("table").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)
