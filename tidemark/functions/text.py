"""Expressions for formatting numbers and report lines, and for matching request text."""

from __future__ import annotations

import string
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    lit,
    lpad,
    replace,
    struct,
    to_json,
    translate,
    when,
)

from tidemark.functions.numeric import floor_divide, is_finite

# Number format with enough optional decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def format_decimal(value: Column, digits: int = 3) -> Column:
    """Format a double with thousands separators (``1,250.000``), using exact half-even rounding."""
    # The JVM treats the double nearest half_unit as a tie, even when it is slightly greater.
    half_unit = Decimal(5).scaleb(-digits - 1)
    if Decimal(float(half_unit)) > half_unit:
        value = when(F.abs(value) == float(half_unit), value * 2).otherwise(value)
    return format_number(value, digits)


def format_quotient(total: Column, count: Column, digits: int = 2) -> Column:
    """Format ``total / count`` for non-negative integers, rounding half up with no float error."""
    scale = 10**digits
    scaled_fraction = floor_divide(total % count * (2 * scale) + count, count * 2)
    scaled_quotient = floor_divide(total, count) * scale + scaled_fraction
    decimals = lpad((scaled_quotient % scale).cast("string"), digits, "0")
    return concat(
        floor_divide(scaled_quotient, scale).cast("string"), lit("."), decimals
    )


def number_to_text(value: Column) -> Column:
    """Format a double as its shortest plain decimal string: ``3`` for 3.0, ``0.0001`` for 1e-4."""
    formatted = call_function("format_number", value, lit(_FULL_PRECISION_FORMAT))
    return when(is_finite(value), formatted).otherwise(value.cast("string"))


def format_key(prefix: str, number: Column) -> Column:
    """Build a string key from a prefix and a number, such as ``Key42``."""
    return concat(lit(prefix), number.cast("string"))


def to_tsv_line(*fields: str) -> Column:
    """Concatenate the named columns with tabs, writing missing values as ``null``."""
    string_cols = (coalesce(col(field).cast("string"), lit("null")) for field in fields)
    return concat_ws("\t", *string_cols)


def to_json_line(*fields: str) -> Column:
    """Serialize the named columns as a compact JSON object."""
    return to_json(struct(*fields))


def fill_template(template: Column, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the corresponding value."""
    for name, value in values.items():
        template = replace(template, lit(f"{{{name}}}"), value)
    return template


def match_prefix(text: Column, results_by_prefix: Mapping[str, Column]) -> Column:
    """Return the result for the first matching prefix, or null if none matches."""
    return coalesce(
        *(
            when(text.startswith(prefix), result)
            for prefix, result in results_by_prefix.items()
        )
    )


def loose_form(text: Column) -> Column:
    """Normalize text by lowercasing A-Z and removing ASCII whitespace and question marks."""
    return translate(text, string.ascii_uppercase + " \t\r\n?", string.ascii_lowercase)
