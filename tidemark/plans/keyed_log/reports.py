"""Reports over the stored log. Keys are compared exactly, and all null keys form one group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    spark_partition_id,
)

from tidemark.functions.codec import decode_key, is_valid_value, is_value_above
from tidemark.operators.ordering import (
    RunningMax,
    WindowOrdering,
    add_running_aggregates,
)
from tidemark.operators.ranking import top_rows_with_ties
from tidemark.sources.log import decode_records

# Records with a value above this are reported.
THRESHOLD = 500

# A frequent-items sketch tracking m keys over n rows has a count error of at most factor * n / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 1024


def record_keys(records: DataFrame) -> DataFrame:
    """Return each record's ``seq`` and decoded key."""
    return decode_records(records).select("seq", "record_key")


def above_threshold(records: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return decoded records with a value strictly above the threshold. Supports streaming."""
    filtered = records.filter(is_value_above(col("value_bytes"), threshold))
    return decode_records(filtered).drop("ts", "key_bytes", "value_bytes")


def count_by_key(records: DataFrame) -> DataFrame:
    """Count the records per key, regardless of their values."""
    key = decode_key(col("key_bytes")).alias("record_key")
    return records.groupBy(key).agg(count("*").alias("record_count"))


def top_keys(records: DataFrame) -> DataFrame:
    """Return the keys with the highest record count, including ties."""
    return top_rows_with_ties(count_by_key(records), "record_count")


def approx_popular_keys(
    records: DataFrame, min_support: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find all keys with a relative frequency of at least ``min_support``, using sketches.

    Each count is accurate to within ``max_error`` times the number of records, so keys slightly
    below ``min_support`` may also be returned. Each task builds one fixed-size sketch instead of
    counting every key. Only the sketches are shuffled, and they are merged in two levels.
    """
    if not 0 < 2 * max_error < min_support:
        raise ValueError("the error must be positive and less than half the share")
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    max_keys = math.ceil(1 / (min_support - 2 * max_error))
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketches = (
        records.select(
            decode_key(col("key_bytes")).alias("key"), merge_group.alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(key, {sketch_size})").alias("sketch"),
            count("*").alias("records"),
        )
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("records").alias("records"),
    )
    return (
        merged.select(
            "records", inline(expr(f"approx_top_k_estimate(sketch, {max_keys})"))
        )
        .filter(col("count") >= col("records") * (min_support - max_error))
        .select(col("item").alias("record_key"), col("count").alias("estimated_count"))
    )


def log_partition_audit(records: DataFrame) -> DataFrame:
    """Report each log partition's size, offset gaps, invalid values and cross-partition keys."""
    offsets = records.select(
        "log_partition",
        "log_offset",
        is_valid_value(col("value_bytes")).alias("is_sound"),
    )
    ordering = WindowOrdering.of(offsets, ["log_offset"], ["log_partition"])
    offset = col("log_offset")
    partition_stats = (
        add_running_aggregates(
            offsets, ordering, previous=RunningMax(offset, before=True)
        )
        .groupBy("log_partition")
        .agg(
            count("*").alias("record_count"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count_if(offset > col("previous") + 1).alias("offset_gaps"),
            count_if(~col("is_sound")).alias("broken_values"),
        )
    )
    keys = (
        records.select("key_bytes", "log_partition")
        .filter(col("key_bytes").isNotNull())
        .distinct()
    )
    cross_partition_flags = keys.groupBy("key_bytes").agg(
        (count("*") > 1).alias("strays")
    )
    key_counts = (
        keys.join(cross_partition_flags.filter("strays"), "key_bytes", "left")
        .groupBy("log_partition")
        .agg(count("*").alias("distinct_keys"), count("strays").alias("stray_keys"))
    )
    audit = partition_stats.join(key_counts, "log_partition", "left").fillna(0)
    return audit.select(*audit.drop("broken_values").columns, "broken_values")
