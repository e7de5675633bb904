"""An unbounded rate source for generating steady load on a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from tidemark.functions.numeric import floor_divide
from tidemark.functions.time import SECOND, to_micros


def read_rate_stream(
    spark: SparkSession, rows_per_second: int = 10, seconds_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of ``seq``, counting from 0, and ``ts``, the row's scheduled event time.

    By default the stream follows wall-clock time. With ``seconds_per_batch`` it starts at the
    epoch and each batch covers that much event time regardless of processing time, which makes
    runs reproducible.
    """
    if seconds_per_batch is None:
        source = spark.readStream.format("rate").option(
            "rowsPerSecond", rows_per_second
        )
        event_time = col("timestamp")
    else:
        rows_per_batch = rows_per_second * seconds_per_batch
        source = spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", rows_per_batch
        )
        event_time = timestamp_micros(
            floor_divide(col("value") * to_micros(SECOND), rows_per_second)
        )
    return source.load().select(col("value").alias("seq"), event_time.alias("ts"))
