"""Stream and parse JSON Lines files, with one message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from tidemark.sources.files import file_stream

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the text files that land in ``path`` as a single ``line`` column."""
    return file_stream(spark, batch_bytes).text(path).toDF("line")


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each line into a ``message`` column, which is null if it does not match ``schema``.

    Timestamps without an offset are interpreted as UTC.
    """
    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "timeZone": "UTC"}
    parsed = from_json("line", f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options)
    message = col("message")
    return lines.withColumn("message", parsed).withColumn(
        "message",
        when(
            message[_CORRUPT_RECORD_COLUMN].isNull(),
            message.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )
