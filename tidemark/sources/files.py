"""Shared configuration for streaming file sources."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 32 * 2**20

# Batch size for order-sensitive jobs. Files are unordered, so such a job must read all available
# files in one batch and split the data itself.
UNLIMITED_BATCH_BYTES = 2**60

# By default Spark skips files over a week older than the newest one, which could drop backfills.
_MAX_FILE_AGE = "36500d"


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the batch size in bytes that the cluster can process without memory pressure."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that ingests each file once.

    Each batch holds at most ``batch_bytes``, or a single file if that file is larger.
    """
    max_bytes = batch_bytes or default_batch_bytes(spark)
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=max_bytes
    )
