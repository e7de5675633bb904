import math
from datetime import date, datetime, timezone
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tests.support import timestamp_at, create_df, collect_sorted_rows
from tidemark.functions import forecast, numeric, text, time


def evaluate(spark, expression, schema, *inputs):
    """Evaluate ``expression`` for each input, given as a single value or a tuple of arguments."""
    rows = [
        (i, *item) if isinstance(item, tuple) else (i, item)
        for i, item in enumerate(inputs)
    ]
    df = create_df(spark, rows, f"n int, {schema}")
    result_col = expression(*map(col, df.columns[1:])).alias("result")
    return [value for _, value in collect_sorted_rows(df.select("n", result_col))]


def test_is_finite_is_never_null(spark):
    values = [0.0, -3e38, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, numeric.is_finite, "x float", *values)
        == [True] * 2 + [False] * 4
    )


def test_floor_divide_is_exact_and_rounds_down(spark):
    pairs = [(7, 2), (-7, 2), (-8, 2), (2**62 + 1, 3)]
    quotients = evaluate(spark, numeric.floor_divide, "a long, b long", *pairs)
    assert quotients == [a // b for a, b in pairs]


def test_wrap_id_preserves_sign(spark):
    assert evaluate(spark, numeric.wrap_id, "x long", 2999, 3000, -3001) == [
        2999,
        0,
        -1,
    ]


def test_percentage_is_null_for_zero_or_null_denominator(spark):
    percentages = evaluate(
        spark, numeric.percentage, "a long, b int", (3, 2), (3, 0), (3, None)
    )
    assert percentages == [150.0, None, None]


def test_format_decimal_rounds_exact_double_half_even(spark):
    values = [
        1.5625,
        4.6875,
        1250.0,
        -1234567.8915,
        0.0005,
        -0.0005,
        0.0004,
        0.0025,
        1.0005,
    ]
    values += [
        views / students * 100
        for views in range(1, 40)
        for students in (64, 8000, 200_000)
    ]
    formatted = evaluate(spark, text.format_decimal, "x double", *values)
    assert formatted == [f"{value:,.3f}" for value in values]


def test_format_quotient_rounds_exact_fraction_half_up(spark):
    pairs = [(167, 10), (201, 200), (0, 3), (1999, 2000), (1, 8), (2**62, 2**40 + 1)]
    hundredths = [math.floor(Fraction(a, b) * 100 + Fraction(1, 2)) for a, b in pairs]
    formatted = evaluate(spark, text.format_quotient, "a long, b long", *pairs)
    assert formatted == [f"{n // 100}.{n % 100:02}" for n in hundredths]
    assert formatted[:2] == ["16.70", "1.01"]


def test_number_to_text_uses_plain_notation_without_trailing_zeros(spark):
    cases = {3.0: "3", 3.5: "3.5", 10.0: "10", 0.0: "0", -0.07: "-0.07", 1e-4: "0.0001"}
    cases |= {
        1.2e7: "12000000",
        0.1 + 0.2: "0.30000000000000004",
        math.inf: "Infinity",
        None: None,
    }
    assert evaluate(spark, text.number_to_text, "x double", *cases) == list(
        cases.values()
    )


def test_match_prefix_returns_first_match(spark):
    def classify(value):
        return text.match_prefix(value, {"ab": lit(1), "a": lit(2), "abc": lit(3)})

    assert evaluate(spark, classify, "x string", "abc", "ax", "Ab", None) == [
        1,
        2,
        None,
        None,
    ]


def test_loose_form_normalizes_only_ascii(spark):
    unchanged = "\N{LATIN CAPITAL LETTER E WITH ACUTE}\N{NO-BREAK SPACE}!"
    assert evaluate(spark, text.loose_form, "x string", f" A\tb?\r\n{unchanged}") == [
        f"ab{unchanged}"
    ]


def test_fill_template_substitutes_values_literally(spark):
    def render(template, value):
        return text.fill_template(template, value=value)

    rendered = evaluate(
        spark, render, "a string, b string", ("{value}, {value} {other}", r"$1\d")
    )
    assert rendered == [r"$1\d, $1\d {other}"]


def test_time_buckets_align_to_utc_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    timestamps = [
        timestamp_at(3599.999999),
        timestamp_at(3600),
        timestamp_at(-1),
        pre_epoch,
    ]
    hours = evaluate(
        spark, lambda ts: time.floor_time(ts, time.HOUR), "ts timestamp", *timestamps
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    dates = evaluate(spark, time.utc_date, "ts timestamp", timestamp_at(-1), pre_epoch)
    assert dates == [date(2024, 3, 3), date(1969, 12, 31)]


def test_missing_forecast_slot_returns_null(spark):
    slots = [{"wind": {"speed": float(n)}} for n in range(16)]
    schema = "slots array<struct<wind: struct<speed: double>>>, days int"
    inputs = [(slots, days) for days in (0, 1, 2, -1, 2**30, None)] + [(None, 1)]
    assert (
        evaluate(spark, forecast.wind_speed, schema, *inputs) == [0.0, 8.0] + [None] * 5
    )
