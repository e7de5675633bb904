"""Reports over stored dispatch messages. Sensor IDs match exactly; nulls count as one sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from tidemark.operators import series
from tidemark.operators.buckets import NUM_BUCKETS, aggregate_by_bucket, assign_new_keys
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import WindowOrdering
from tidemark.operators.skew import profile_skew
from tidemark.plans.dispatch.assignment import (
    STICKY,
    assign_by_policy,
    assign_buckets,
    is_control,
    is_valid,
    filter_readings,
    tag_policy,
)
from tidemark.storage import materialize, tidies_up


def bucket_load(messages: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Count sensors and readings per bucket under sticky assignment, with their max-min spreads."""
    bucket_counts = aggregate_by_bucket(
        assign_new_keys(filter_readings(messages), "sensor_id", "seq", num_buckets),
        num_buckets,
        F.count("row_count").alias("sensors"),
        coalesce(F.sum("row_count"), lit(0)).alias("readings"),
    )
    global_window = Window.partitionBy()
    spreads = {
        name: F.max(count_col).over(global_window)
        - F.min(count_col).over(global_window)
        for name, count_col in (
            ("sensor_spread", "sensors"),
            ("reading_spread", "readings"),
        )
    }
    return bucket_counts.withColumns(spreads)


def mean_by_bucket(messages: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Count accepted and rejected readings per bucket and average the accepted temperatures."""
    validated_df = assign_by_policy(messages, num_buckets).withColumn(
        "is_valid", is_valid()
    )
    is_accepted = col("is_valid")
    return aggregate_by_bucket(
        validated_df,
        num_buckets,
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        avg(when(is_accepted, col("temperature"))).alias("bucket_mean"),
    )


@tidies_up
def running_mean(messages: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return each bucket's running count and mean after every valid reading."""
    skew_profile = profile_skew(messages, order=["seq"])
    assigned_df = assign_buckets(tag_policy(messages), skew_profile, num_buckets)
    valid_df = materialize(
        assigned_df.filter(is_valid()).select("seq", "bucket", "temperature")
    )
    bucket_ordering = WindowOrdering(
        ("seq",), ("bucket",), skew_profile, has_few_groups=True
    )
    return series.add_running_mean(valid_df, "temperature", bucket_ordering).select(
        "seq",
        "bucket",
        col("count").alias("bucket_count"),
        col("mean").alias("bucket_mean"),
    )


def policy_period_balance(
    messages: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Count readings per bucket in each period between control messages, with the max-min spread.

    Period 0 lasts until the first control message. Periods without readings are included.
    """
    tagged_df = tag_policy(messages.drop("temperature"))
    first_period = messages.sparkSession.range(1, numPartitions=1).select(
        "id", lit(STICKY)
    )
    periods = (
        tagged_df.filter(is_control()).select("period_no", "policy").union(first_period)
    )
    bucket_counts = {
        f"bucket_{n}": count_if(col("bucket") == n) for n in range(num_buckets)
    }
    return (
        assign_buckets(tagged_df, profile_skew(messages, order=["seq"]), num_buckets)
        .unionByName(periods, allowMissingColumns=True)
        .groupBy("period_no", "policy")
        .agg(*(count.alias(name) for name, count in bucket_counts.items()))
        .withColumn(
            "spread",
            array_max(array(*bucket_counts)) - array_min(array(*bucket_counts)),
        )
    )


def faulty_sensor_report(messages: DataFrame) -> DataFrame:
    """Summarize sensors with rejected readings. ``trailing_rejected`` is 0 after a recovery."""
    readings = filter_readings(messages)
    valid_stats = (
        readings.filter(is_valid())
        .groupBy("sensor_id")
        .agg(F.count("*").alias("accepted"), F.max("seq").alias("last_valid_seq"))
    )
    rejected_df = readings.filter(~is_valid())
    is_trailing = coalesce(col("seq") > col("last_valid_seq"), lit(True))
    return (
        lookup_join(rejected_df, valid_stats, ["sensor_id"], "left", match_nulls=True)
        .groupBy("sensor_id")
        .agg(
            (F.count("*") + coalesce(F.max("accepted"), lit(0))).alias("readings"),
            F.count("*").alias("rejected"),
            F.min("seq").alias("first_rejected_seq"),
            count_if(is_trailing).alias("trailing_rejected"),
        )
    )
