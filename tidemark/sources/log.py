"""A partitioned key-value log, backed by files or a Kafka topic.

In both backends a record has ``log_partition``, ``log_offset``, ``key_bytes`` and ``value_bytes``.
Only file-backed logs also have ``seq``, a global order across partitions. An offsets table has one
``log_offset`` per ``log_partition``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.codec import decode_key, decode_value
from tidemark.sources.files import file_stream

OFFSETS_SCHEMA = "log_partition int, log_offset bigint"

# A log directory is partitioned by the last two columns. A stream that starts on an empty directory
# needs them declared in the schema, in this position.
_FOLDER_SCHEMA = (
    "seq bigint, log_offset bigint, ts timestamp, key_bytes binary, value_bytes binary, "
    "log_partition int, batch bigint"
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the records currently in a log directory."""
    return spark.read.schema(_FOLDER_SCHEMA).parquet(path).drop("batch")


def read_log_stream(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a log directory from its earliest record."""
    return (
        file_stream(spark, batch_bytes)
        .schema(_FOLDER_SCHEMA)
        .parquet(path)
        .drop("batch")
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream a Kafka topic from ``earliest`` or ``latest``. Requires the Spark Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return from_kafka(spark.readStream.load(format="kafka", **options))


def write_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append records to a Kafka topic, preserving row order within each task.

    Requires the Spark Kafka connector.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    to_kafka(records).write.save(format="kafka", mode="append", **options)


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return messages.select(
        col("partition").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("ts"),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink, which partitions them by key."""
    return records.select(
        col("key_bytes").alias("key"), col("value_bytes").alias("value")
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add typed ``record_key`` and ``record_value`` columns; each is null if decoding fails."""
    return records.withColumns(
        {
            "record_key": decode_key(col("key_bytes")),
            "record_value": decode_value(col("value_bytes")),
        }
    )


def get_latest_offsets(records: DataFrame) -> DataFrame:
    """Return the highest offset of each partition."""
    return records.groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"))


def filter_after_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return records after their partition's offset, plus all records of partitions without one.

    The offsets, one per partition, are inlined as literals for predicate pushdown. Partitions
    without an offset are scanned separately, since a combined predicate would prevent skipping
    by offset in every partition.
    """
    start_offsets = sorted(map(tuple, get_latest_offsets(offsets).dropna().collect()))
    if not start_offsets:
        return records
    partition = col("log_partition")
    known_ids = [partition_id for partition_id, _ in start_offsets]
    gap_predicates = (
        partition.between(a + 1, b - 1) for a, b in pairwise(known_ids) if b - a > 1
    )
    is_unknown = reduce(
        operator.or_, gap_predicates, ~partition.between(known_ids[0], known_ids[-1])
    )
    return records.filter(_build_offset_predicate(start_offsets)).union(
        records.filter(is_unknown)
    )


def _build_offset_predicate(start_offsets: Sequence[tuple[int, int]]) -> Column:
    """Build a binary search over partitions, using comparisons that push down to Parquet."""
    partition = col("log_partition")
    mid = len(start_offsets) // 2
    mid_partition, offset = start_offsets[mid]
    if not mid:
        return (partition == mid_partition) & (col("log_offset") > offset)
    left = _build_offset_predicate(start_offsets[:mid])
    right = _build_offset_predicate(start_offsets[mid:])
    return (partition < mid_partition) & left | (partition >= mid_partition) & right
