"""Codec for the keyed log wire format: UTF-8 keys and four-byte big-endian signed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    length,
    lit,
    lpad,
    shiftleft,
    shiftright,
    try_validate_utf8,
    unhex,
    when,
)

VALUE_BYTES = 4
_MIN_INT_BYTES = b"\x80\x00\x00\x00"


def decode_key(key_bytes: Column) -> Column:
    """Decode the key as a string, or return null if the bytes are null or invalid UTF-8."""
    return try_validate_utf8(key_bytes.cast("string"))


def encode_key(key: Column) -> Column:
    """Encode the key as UTF-8 bytes."""
    return key.cast("binary")


def is_valid_value(value_bytes: Column) -> Column:
    """Return true if the bytes can be decoded as an integer. Never returns null."""
    return value_bytes.isNotNull() & (length(value_bytes) == VALUE_BYTES)


def decode_value(value_bytes: Column) -> Column:
    """Decode the value as an integer, or return null if it is not exactly four bytes long."""
    unsigned = conv(F.hex(value_bytes), 16, 10).cast("bigint")
    signed = shiftright(shiftleft(unsigned, 32), 32)
    return when(is_valid_value(value_bytes), signed.cast("int"))


def encode_value(value: Column) -> Column:
    """Encode a 32-bit integer as four big-endian bytes."""
    unsigned = value.cast("bigint").bitwiseAND(0xFFFFFFFF)
    return unhex(lpad(F.hex(unsigned), 2 * VALUE_BYTES, "0"))


def is_value_above(value_bytes: Column, threshold: int) -> Column:
    """Return true if the encoded value is strictly greater than ``threshold``.

    Comparing raw bytes allows predicate pushdown to the Parquet scan, so only matching records
    need decoding. In unsigned byte order, negative values sort after all non-negative values.
    """
    sorts_after = value_bytes > lit(threshold.to_bytes(VALUE_BYTES, "big", signed=True))
    is_non_negative = value_bytes < lit(_MIN_INT_BYTES)
    is_above = (
        sorts_after & is_non_negative
        if threshold >= 0
        else sorts_after | is_non_negative
    )
    return is_valid_value(value_bytes) & is_above
