"""Detect outages (consecutive rows where a sender was offline) and backfill them with means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tidemark.operators.joins import join_on
from tidemark.operators.ordering import (
    RunningMax,
    WindowOrdering,
    WindowColumnsBuilder,
    add_lookback_columns,
    add_running_aggregates,
)
from tidemark.operators.ranking import last_n_per_group
from tidemark.storage import materialize

# Number of readings a sender buffers while offline.
BUFFER_ROWS = 10


def tag_outages(df: DataFrame, online: str, ordering: WindowOrdering) -> DataFrame:
    """Add ``last_online``, the order value of the previous online row, and ``ends_outage``.

    All rows of an outage, and the row that ends it, have the same ``last_online``.
    """
    (order,) = ordering.order
    is_online = col(online)
    tagged_df = add_running_aggregates(
        df,
        ordering,
        last_online=RunningMax(when(is_online, col(order)), before=True),
        _last_row=RunningMax(col(order), before=True),
    )
    follows_offline = ~col("_last_row").eqNullSafe(col("last_online"))
    return tagged_df.withColumn("ends_outage", is_online & follows_offline).drop(
        "_last_row"
    )


def summarize_outages(
    df: DataFrame,
    value: str,
    online: str,
    ordering: WindowOrdering,
    n: int = BUFFER_ROWS,
) -> DataFrame:
    """Return one row per completed outage, with its range and the mean of its last ``n`` values."""
    (order,) = ordering.order
    outage_keys = [*ordering.by, "last_online"]
    is_offline = ~col(online)
    outage_rows_df = materialize(
        tag_outages(df, online, ordering).filter(is_offline | col("ends_outage"))
    )
    ranges_df = outage_rows_df.groupBy(*outage_keys).agg(
        F.max(when(~is_offline, col(order))).alias(f"reconnect_{order}"),
        F.min(order).alias(f"first_{order}"),
        count_if(is_offline).alias("outage_rows"),
    )
    means_df = (
        last_n_per_group(outage_rows_df.filter(is_offline), [order], outage_keys, n)
        .groupBy(*outage_keys)
        .agg(count("*").cast("int").alias("kept_rows"), avg(value).alias("outage_mean"))
    )
    completed_df = ranges_df.filter(col(f"reconnect_{order}").isNotNull())
    return join_on(completed_df, means_df, outage_keys, "inner").drop("last_online")


def merge_backfill(
    df: DataFrame,
    value: str,
    online: str,
    ordering: WindowOrdering,
    n: int = BUFFER_ROWS,
) -> DataFrame:
    """Return the messages delivered by senders that buffer ``n`` values. Values must be non-null.

    Each online row emits a message of ``kind`` live. If it ends an outage, it also emits a backfill
    message with the mean of the outage's last ``n`` values. ``source_rows`` is the number of values
    aggregated into a message. Ordering by ``kind`` puts a backfill before its live message.
    The query plan has one lag column per buffer slot, so keep ``n`` small.
    """
    return build_backfill_messages(
        add_lookback_columns(df, ordering, n, backfill_lag_columns(value, online, n)),
        value,
        online,
        n,
    )


def backfill_lag_columns(value: str, online: str, n: int) -> WindowColumnsBuilder:
    """Return the column builder for ``merge_backfill``: offline values lagged 1 to ``n`` rows."""
    offline_value = when(~col(online), col(value).cast("double"))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lag(offline_value, offset).over(window)
            for offset, name in _lag_column_names(n).items()
        }

    return build_lag_columns


def _lag_column_names(n: int) -> dict[int, str]:
    return {offset: f"_held_{offset}" for offset in range(1, n + 1)}


def build_backfill_messages(
    df: DataFrame, value: str, online: str, n: int
) -> DataFrame:
    """Build the ``merge_backfill`` messages from rows that have the ``backfill_lag_columns``."""
    lag_cols = _lag_column_names(n)

    def build_message(kind: str, payload: Column, source_rows: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            payload.alias(value),
            source_rows.alias("source_rows"),
        )

    # The buffer ends at the first null lag, which marks an online row or the start of the series.
    size_candidates = (
        when(col(name).isNull(), offset - 1) for offset, name in lag_cols.items()
    )
    buffer_size = col("_buffered")
    oldest_first = reversed(lag_cols.items())
    buffer_sum = sum(
        when(buffer_size >= offset, col(name)).otherwise(0.0)
        for offset, name in oldest_first
    )
    live_message = build_message("live", col(value).cast("double"), lit(1))
    backfill_and_live = array(
        build_message("backfill", buffer_sum / buffer_size, buffer_size), live_message
    )
    messages = when(buffer_size > 0, backfill_and_live).otherwise(array(live_message))
    return (
        df.filter(col(online))
        .withColumn("_buffered", coalesce(*size_candidates, lit(n)))
        .select(*df.drop(value, online, *lag_cols.values()).columns, inline(messages))
    )
