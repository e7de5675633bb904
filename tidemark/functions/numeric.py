"""Numeric expressions that handle nulls and edge cases."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, isnan, lit, pmod, try_divide, when


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Never null; pushes down to Parquet."""
    # Cached table statistics exclude NaN, so a negated range check alone would skip NaN rows.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf) & ~isnan(value)


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def wrap_id(counter: Column, ids: int = 3000) -> Column:
    """Return ``counter`` modulo ``ids``. The result keeps the counter's sign."""
    return counter % ids


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero or null."""
    return try_divide(part, whole) * 100


def nullify_sentinel(value: Column, sentinel: float | None = 0) -> Column:
    """Replace the missing-value sentinel with null so that aggregations ignore it."""
    return value if sentinel is None else when(value != sentinel, value)


def step_toward(value: Column, target: Column | float, weight: float) -> Column:
    """Return the delta that moves ``value`` a fraction ``weight`` of the way to ``target``."""
    return (target - value) * weight
