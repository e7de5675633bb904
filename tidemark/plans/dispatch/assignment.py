"""Bucket assignment and validation for sensor readings.

Readings and control messages are ordered together by ``seq``. The sticky policy keeps each sensor
in the same bucket; round robin cycles readings through the buckets. Each policy resumes from its
previous state when reactivated. Assignment happens before validation, so an invalid reading still
advances the round-robin offset or registers its sensor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when
from pyspark.sql.types import BooleanType, LongType

from tidemark.operators.buckets import (
    NUM_BUCKETS,
    assign_round_robin,
    assign_new_keys,
    with_sticky_bucket,
)
from tidemark.operators.ordering import (
    RunningLast,
    WindowOrdering,
    RunningSum,
    add_running_aggregates,
)
from tidemark.operators.search import array_literal, collect_if_small, add_search_index
from tidemark.operators.skew import SkewProfile, profile_skew
from tidemark.storage import materialize

STICKY = "sticky"
ROUND_ROBIN = "round_robin"

# Control code that selects sticky assignment. Any other value, including null, selects round robin.
STICKY_CODE = 1

MAX_LISTED_CONTROLS = 50_000


def is_reading() -> Column:
    return col("kind") == "reading"


def is_control() -> Column:
    return col("kind") == "policy"


def is_valid(min_temperature: int = 0) -> Column:
    """Check that the temperature is at least ``min_temperature``. Never evaluates to null."""
    return col("temperature").isNotNull() & (col("temperature") >= min_temperature)


def validation_status() -> Column:
    """Return ``valid`` or the rejection reason: ``missing`` or ``negative``."""
    rejection_reason = when(col("temperature").isNull(), "missing").otherwise(
        "negative"
    )
    return when(is_valid(), "valid").otherwise(rejection_reason)


def filter_readings(messages: DataFrame) -> DataFrame:
    """Return only the messages that are sensor readings."""
    return messages.filter(is_reading()).select("seq", "sensor_id", "temperature")


def tag_policy(messages: DataFrame, initial_policy: str = STICKY) -> DataFrame:
    """Add the active ``policy`` and ``period_no``, the running count of control messages.

    Up to ``MAX_LISTED_CONTROLS`` control messages are collected and searched as a literal, which
    avoids a shuffle. Above that limit, the policy is forward-filled in ``seq`` order and the result
    is materialized. In both cases the result is cheap to reuse.
    """
    spark = messages.sparkSession
    is_sticky_code = col("policy_code").eqNullSafe(STICKY_CODE)
    controls = messages.filter(is_control()).select(
        "seq", is_sticky_code.alias("sticky")
    )
    collected_controls = collect_if_small(controls, MAX_LISTED_CONTROLS)
    if collected_controls is None:
        aggregates = {
            "sticky": RunningLast(when(is_control(), is_sticky_code)),
            "period_no": RunningSum(when(is_control(), 1)),
        }
        tagged_df = materialize(
            add_running_aggregates(
                messages, WindowOrdering.of(messages, ["seq"]), **aggregates
            )
        )
    else:
        period_starts, sticky_flags = (
            collected_controls.sort_by("seq").to_pydict().values()
        )
        latest_flag = get(
            array_literal(spark, sticky_flags, BooleanType()), col("period_no") - 1
        )
        tagged_df = add_search_index(
            messages, "period_no", col("seq"), period_starts, LongType()
        )
        tagged_df = tagged_df.withColumn("sticky", latest_flag)

    is_sticky = coalesce("sticky", lit(initial_policy == STICKY))
    columns = {
        "policy": when(is_sticky, STICKY).otherwise(ROUND_ROBIN),
        "period_no": coalesce("period_no", lit(0)).cast("bigint"),
    }
    return tagged_df.withColumns(columns).drop("policy_code", "sticky")


def filter_readings_by_policy(tagged_df: DataFrame, policy: str) -> DataFrame:
    """Filter the output of ``tag_policy`` to readings that arrived while ``policy`` was active."""
    return tagged_df.filter(is_reading() & (col("policy") == policy)).drop("kind")


def assign_buckets(
    tagged_df: DataFrame,
    skew_profile: SkewProfile,
    num_buckets: int = NUM_BUCKETS,
    sensor_buckets: DataFrame | None = None,
    round_robin_offset: int = 0,
) -> DataFrame:
    """Return the readings in the output of ``tag_policy``, each with its assigned ``bucket``.

    ``skew_profile`` describes the distribution of messages over ``seq`` and is used for both
    policies. To resume a stream, pass the sticky assignments as ``sensor_buckets`` and the number
    of earlier round-robin readings as ``round_robin_offset``.
    """
    sticky_df = filter_readings_by_policy(tagged_df, STICKY)
    round_robin_df = filter_readings_by_policy(tagged_df, ROUND_ROBIN)
    if sensor_buckets is None:
        sensor_buckets = assign_new_keys(
            sticky_df, "sensor_id", "seq", num_buckets, spread=skew_profile
        )
    round_robin_assigned_df = assign_round_robin(
        round_robin_df,
        WindowOrdering(("seq",), (), skew_profile),
        num_buckets,
        round_robin_offset,
    )
    return round_robin_assigned_df.unionByName(
        with_sticky_bucket(sticky_df, sensor_buckets, "sensor_id")
    )


def assign_by_policy(messages: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return every reading in a stored message history with its ``policy`` and ``bucket``."""
    return assign_buckets(
        tag_policy(messages), profile_skew(messages, order=["seq"]), num_buckets
    ).drop("period_no")
