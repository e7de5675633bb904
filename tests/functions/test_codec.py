import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_rows
from tidemark.functions import codec

NUMBERS = [-(2**31), -65_536, -2, -1, 0, 1, 255, 256, 500, 501, 2**31 - 1]

# Synthetic malformed byte strings.
WRONG_LENGTH = [b"", b"\x7f", b"\x00\x01\xf5", b"\x00\x00\x01\xf5\x00"]
INVALID_UTF8 = [b"\xff", b"a\xc3", b"\xc0\xaf", b"\xed\xa0\x80"]


def encode_int32(number):
    return number.to_bytes(4, "big", signed=True)


def test_values_decode_and_encode_across_int32_range(spark):
    pairs = [(number, encode_int32(number)) for number in NUMBERS]
    converted_df = create_df(spark, pairs, "number int, raw binary").select(
        codec.decode_value(col("raw")).alias("number"),
        codec.encode_value(col("number")).alias("raw"),
    )
    assert collect_sorted_rows(converted_df) == pairs


def test_keys_round_trip(spark):
    keys = ["", " a\t", "\N{SNOWMAN}", "\U0001f642"]
    raw_df = create_df(spark, [(key.encode(),) for key in keys], "raw binary")
    decoded_key = codec.decode_key(col("raw"))
    round_trip_df = raw_df.select(
        decoded_key.alias("key"), codec.encode_key(decoded_key).alias("raw")
    )
    assert collect_sorted_rows(round_trip_df) == [(key, key.encode()) for key in keys]


@pytest.mark.parametrize(
    "decode, damaged",
    [(codec.decode_value, WRONG_LENGTH), (codec.decode_key, INVALID_UTF8)],
)
def test_malformed_bytes_decode_to_null(spark, decode, damaged):
    raw_df = create_df(
        spark, [(payload,) for payload in [None, *damaged]], "raw binary"
    )
    assert raw_df.filter(decode(col("raw")).isNotNull()).isEmpty()


@pytest.mark.parametrize("threshold", NUMBERS)
def test_binary_comparison_matches_numeric_comparison(spark, threshold):
    rows = [(n, encode_int32(n)) for n in NUMBERS] + [
        (None, raw) for raw in [None, *WRONG_LENGTH]
    ]
    records_df = create_df(spark, rows, "number int, raw binary")
    filtered_df = records_df.filter(codec.is_value_above(col("raw"), threshold))
    assert collect_sorted_rows(filtered_df, "number") == [
        (n,) for n in NUMBERS if n > threshold
    ]
