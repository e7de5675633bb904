"""Extract fields from a weather forecast, stored as an array of three-hour slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, try_multiply

SLOTS_PER_DAY = 8


def _get_slot(slots: Column, days_ahead: Column | int) -> Column:
    return get(slots, try_multiply(lit(days_ahead), lit(SLOTS_PER_DAY)))


def get_weather_description(slots: Column, days_ahead: Column | int) -> Column:
    """Return the day's first weather description, or null if the slot or a field is missing."""
    return get(_get_slot(slots, days_ahead)["weather"], 0)["description"]


def wind_speed(slots: Column, days_ahead: Column | int) -> Column:
    """Return the day's wind speed, or null if the slot or a field is missing."""
    return _get_slot(slots, days_ahead)["wind"]["speed"]
