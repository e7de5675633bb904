"""Reading validation, plus the keys and limits for senders and collectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidemark.functions.numeric import is_finite
from tidemark.operators.ordering import WindowOrdering

# The same address seen by two collectors counts as two distinct senders.
SENDER_KEY = ("collector_id", "sender_addr")
COLLECTOR_KEY = ("collector_id",)

# An outage mean shares its seq with the reading that ends the outage, and sorts just before it.
MESSAGE_ORDER = ("seq", "kind")

# Per-collector sender limit, moving mean window size (in messages) and alert threshold.
MAX_SENDERS = 10
MOVING_MEAN_ROWS = 10
ALERT_TEMPERATURE = 19.0


def is_valid() -> Column:
    """Return whether the row has a finite temperature. Never null."""
    return is_finite(col("temperature"))


def is_live() -> Column:
    """Return whether the row is a valid reading that reached its collector immediately."""
    return is_valid() & col("reachable")


def filter_valid_readings(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the valid rows with ``seq``, the given columns and the temperature cast to double.

    Rows with the same ``seq`` are exact duplicates, regardless of which columns are selected.
    """
    return raw_df.filter(is_valid()).select(
        "seq", *columns, col("temperature").cast("double")
    )


def reading_series(
    raw_df: DataFrame, by: Sequence[str], *columns: str
) -> tuple[DataFrame, WindowOrdering]:
    """Return the valid rows and a deduplicating ordering by arrival, partitioned by ``by``."""
    readings = filter_valid_readings(raw_df, *by, *columns)
    return readings, WindowOrdering.of(readings, ["seq"], by, has_copies=True)
