"""Batch telemetry reports. Each takes the raw rows and uses the deduplicated, finite readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tidemark.functions.numeric import nullify_sentinel
from tidemark.functions.time import HOUR, floor_time
from tidemark.operators import outages, series
from tidemark.operators.joins import split_by_key_match
from tidemark.operators.ordering import (
    WindowOrdering,
    add_lookback_columns,
    add_row_numbers,
    deduplicate_if_skewed,
)
from tidemark.operators.outages import BUFFER_ROWS
from tidemark.operators.ranking import first_n_per_group, last_n_per_group
from tidemark.plans.telemetry.readings import (
    ALERT_TEMPERATURE,
    COLLECTOR_KEY,
    MAX_SENDERS,
    MOVING_MEAN_ROWS,
    MESSAGE_ORDER,
    SENDER_KEY,
    reading_series,
    filter_valid_readings,
)
from tidemark.storage import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _build_messages(raw_df: DataFrame) -> DataFrame:
    readings, ordering = reading_series(raw_df, SENDER_KEY, "reachable")
    messages = outages.merge_backfill(readings, "temperature", "reachable", ordering)
    return materialize(messages.select(*MESSAGE_ORDER, *SENDER_KEY, "temperature"))


def summarize_outages(raw_df: DataFrame) -> DataFrame:
    """Return one row per completed outage, with the mean the sender reports on reconnecting."""
    readings, ordering = reading_series(raw_df, SENDER_KEY, "reachable")
    return outages.summarize_outages(
        readings, "temperature", "reachable", ordering
    ).select(
        "reconnect_seq",
        *SENDER_KEY,
        "first_seq",
        "outage_rows",
        "kept_rows",
        "outage_mean",
    )


def merge_backfill(raw_df: DataFrame) -> DataFrame:
    """Merge live readings and outage means, numbered in arrival order per collector."""
    messages = _build_messages(raw_df)
    return add_row_numbers(
        messages,
        WindowOrdering.of(messages, MESSAGE_ORDER, COLLECTOR_KEY),
        "message_no",
    )


def sender_availability(raw_df: DataFrame, buffer_rows: int = BUFFER_ROWS) -> DataFrame:
    """Count each sender's readings by outcome: sent live, summarized, pending or overwritten."""
    readings, ordering = reading_series(raw_df, SENDER_KEY, "reachable")
    # An outage is grouped with the row that ends it. All other live rows form one group.
    outage_key = when(~col("reachable") | col("ends_outage"), struct("last_online"))
    group_counts = (
        outages.tag_outages(readings, "reachable", ordering)
        .groupBy(*SENDER_KEY, outage_key)
        .agg(
            count_if("reachable").alias("live"),
            count_if(~col("reachable")).alias("held"),
        )
    )
    live_count = col("live")
    offline_count = col("held")
    buffered_count = least(offline_count, lit(buffer_rows))
    return group_counts.groupBy(*SENDER_KEY).agg(
        F.sum(live_count + offline_count).alias("readings"),
        F.sum(live_count).alias("live"),
        count_if(offline_count > 0).alias("outages"),
        F.sum(when(live_count > 0, buffered_count).otherwise(0)).alias("summarized"),
        F.sum(when(live_count == 0, buffered_count).otherwise(0)).alias("pending"),
        F.sum(offline_count - buffered_count).alias("overwritten"),
    )


def last_n_readings(raw_df: DataFrame, n: int = BUFFER_ROWS) -> DataFrame:
    """Return the latest ``n`` readings per sender, with ``recency`` 1 for the most recent."""
    readings, _ = deduplicate_if_skewed(*reading_series(raw_df, SENDER_KEY))
    return last_n_per_group(readings, ["seq"], SENDER_KEY, n).distinct()


def moving_mean(raw_df: DataFrame, n: int = MOVING_MEAN_ROWS) -> DataFrame:
    """Compute the mean of the non-zero values in the last ``n`` live readings across senders."""
    live_readings, ordering = reading_series(raw_df.filter("reachable"), by=())
    means = series.moving_mean(live_readings, "temperature", ordering, n)
    return means.select(
        "seq", col("moving_count").alias("nonzero_count"), "moving_mean"
    )


def temperature_alerts(
    raw_df: DataFrame, threshold: float = ALERT_TEMPERATURE, n: int = MOVING_MEAN_ROWS
) -> DataFrame:
    """Return the live readings after which a collector's moving mean exceeds ``threshold``.

    ``is_new`` flags the readings at which the mean crosses the threshold.
    """
    live_readings, ordering = reading_series(raw_df.filter("reachable"), COLLECTOR_KEY)
    mean = avg(nullify_sentinel(col("temperature")))

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "moving_mean": mean.over(window.rowsBetween(1 - n, 0)),
            "previous_mean": mean.over(window.rowsBetween(-n, -1)),
        }

    means = add_lookback_columns(live_readings, ordering, n, build_mean_columns)
    is_new = coalesce(col("previous_mean") <= threshold, lit(True))
    alerts = means.filter(col("moving_mean") > threshold)
    return alerts.select("seq", *COLLECTOR_KEY, "moving_mean", is_new.alias("is_new"))


def hourly_mean_without_zeros(raw_df: DataFrame) -> DataFrame:
    """Compute hourly means per collector, both including zeros and treating them as missing."""
    temperature = col("temperature")
    return (
        filter_valid_readings(raw_df, *COLLECTOR_KEY, "ts")
        .distinct()
        .groupBy(*COLLECTOR_KEY, floor_time(col("ts"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            count_if(temperature == 0).alias("zeros"),
            avg(temperature).alias("mean_all"),
            avg(nullify_sentinel(temperature)).alias("mean_nonzero"),
        )
    )


def approx_temperature_quantiles(raw_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the quantiles of non-zero temperatures per collector.

    The relative rank error is ``1 / accuracy``.
    """
    readings = filter_valid_readings(
        raw_df.filter(col("temperature") != 0), *COLLECTOR_KEY
    ).distinct()
    summaries = readings.groupBy(*COLLECTOR_KEY).agg(
        count("*").alias("readings"),
        percentile_approx("temperature", list(QUANTILES.values()), accuracy).alias(
            "values"
        ),
    )
    quantiles = (
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return summaries.select(*COLLECTOR_KEY, "readings", *quantiles)


def _first_senders(senders: DataFrame, max_senders: int) -> DataFrame:
    return first_n_per_group(
        senders, ["first_seq"], COLLECTOR_KEY, max_senders, "sender_no"
    )


def collection_history(
    raw_df: DataFrame, max_senders: int = MAX_SENDERS, n: int = MOVING_MEAN_ROWS
) -> DataFrame:
    """Return each accepted message with its collector's moving mean, as the streaming job does."""
    messages = _build_messages(raw_df)
    senders = series.first_arrival_per_key(messages, SENDER_KEY, "seq")
    accepted_messages, _ = split_by_key_match(
        messages, materialize(_first_senders(senders, max_senders)), SENDER_KEY
    )
    ordering = WindowOrdering.of(messages, MESSAGE_ORDER, COLLECTOR_KEY)
    return series.moving_mean(accepted_messages, "temperature", ordering, n).drop(
        "moving_count"
    )


def collector_state_rebuild(
    raw_df: DataFrame, max_senders: int = MAX_SENDERS, n: int = MOVING_MEAN_ROWS
) -> DataFrame:
    """Rebuild each collector's sender count, message counts and current mean from full history."""
    messages = _build_messages(raw_df)
    senders = materialize(series.first_arrival_per_key(messages, SENDER_KEY, "seq"))
    admitted_senders = _first_senders(senders, max_senders)
    accepted_messages, _ = split_by_key_match(messages, admitted_senders, SENDER_KEY)
    metric_inputs = (
        senders.select(*COLLECTOR_KEY, col("row_count").alias("heard"))
        .unionByName(admitted_senders, allowMissingColumns=True)
        .unionByName(
            last_n_per_group(accepted_messages, MESSAGE_ORDER, COLLECTOR_KEY, n),
            allowMissingColumns=True,
        )
    )
    return metric_inputs.groupBy(*COLLECTOR_KEY).agg(
        F.max("sender_no").alias("admitted_senders"),
        F.sum("row_count").alias("accepted"),
        (F.sum("heard") - F.sum("row_count")).alias("ignored"),
        avg(nullify_sentinel(col("temperature"))).alias("current_mean"),
    )
