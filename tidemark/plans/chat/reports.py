"""Reports over stored requests and forecasts. Redelivered requests are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.forecast import (
    SLOTS_PER_DAY,
    get_weather_description,
    wind_speed,
)
from tidemark.functions.numeric import floor_divide, is_finite
from tidemark.functions.text import loose_form, number_to_text
from tidemark.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
)
from tidemark.operators import series
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import WindowOrdering, add_running_aggregates
from tidemark.operators.time_windows import category_counts, fill_missing_periods
from tidemark.plans.chat.answers import (
    QUESTION_KEY,
    WEATHER_ROUTES,
    build_answer_versions,
    join_snapshot_asof,
    look_up_answers,
    render_replies,
    route_by_exact_match,
    weather_requests,
    join_answers_asof,
)
from tidemark.storage import materialize

HORIZONS = (1, 2)


def forecast_fields(forecasts: DataFrame) -> DataFrame:
    """Return the weather description and wind speed for each snapshot and forecast horizon."""
    slots, horizon = col("slots"), col("horizon")
    return forecasts.withColumn("horizon", explode(lit(list(HORIZONS)))).select(
        "snapshot_id",
        "horizon",
        "city",
        get_weather_description(slots, horizon).alias("description"),
        wind_speed(slots, horizon).alias("wind_speed"),
        number_to_text(wind_speed(slots, horizon)).alias("wind_text"),
    )


def lookup_asof(
    requests: DataFrame, rules: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """As-of join each weather request to its city's latest snapshot and add the snapshot's age."""
    weather_df = weather_requests(requests, rules).select("seq", "ts", "city")
    snapshots = forecasts.select("city", "snapshot_id", "issued_at")
    age_seconds = floor_divide(
        micros_between(col("issued_at"), col("ts")), to_micros(SECOND)
    )
    return join_snapshot_asof(weather_df, snapshots, ["city"]).select(
        "seq", "city", "snapshot_id", "issued_at", age_seconds.alias("age_seconds")
    )


def _answer_history(
    requests: DataFrame, rules: DataFrame, forecasts: DataFrame
) -> tuple[DataFrame, WindowOrdering]:
    weather_df = weather_requests(requests, rules)
    answers = materialize(
        join_answers_asof(weather_df, build_answer_versions(rules, forecasts)).drop(
            "ts"
        )
    )
    return answers, WindowOrdering.of(answers, ["seq"], QUESTION_KEY)


def detect_change(
    requests: DataFrame, rules: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return each answer with the previous answer to the same question."""
    answers, ordering = _answer_history(requests, rules, forecasts)
    return series.detect_change(answers, "answer", ordering)


def answer_change_rate(
    requests: DataFrame, rules: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute, per question, how often the answer was unavailable and how often it changed."""
    answers, ordering = _answer_history(requests, rules, forecasts)
    change_count = count_if(col("answer") != col("previous_answer"))
    answer_count = count("answer")
    return (
        add_running_aggregates(
            answers, ordering, **series.previous_value_aggregates("answer")
        )
        .groupBy(*QUESTION_KEY)
        .agg(
            count("*").alias("requests"),
            (count("*") - answer_count).alias("unavailable"),
            change_count.alias("changes"),
            when(answer_count > 1, change_count / (answer_count - 1)).alias(
                "change_rate"
            ),
        )
    )


def reply_history(
    requests: DataFrame, rules: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the reply the streaming job would have written for each stored request."""
    routed_df = route_by_exact_match(requests, rules)
    versions = build_answer_versions(rules, forecasts)
    answers = materialize(look_up_answers(routed_df, rules, versions))
    changes_df = series.detect_change(
        answers, "answer", WindowOrdering.of(answers, ["seq"], QUESTION_KEY)
    )
    return render_replies(answers, changes_df)


def requests_per_minute(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count requests per route and minute, filling gaps between the first and last request."""
    counts = (
        route_by_exact_match(requests, rules)
        .select("seq", "ts", "route", col("phrase").isNull().alias("is_unknown"))
        .distinct()
        .groupBy(floor_time(col("ts"), MINUTE).alias("minute_start"))
        .agg(
            *category_counts("route", [*WEATHER_ROUTES, "help"]),
            count_if("is_unknown").alias("fallback"),
        )
    )
    return fill_missing_periods(counts, "minute_start", MINUTE)


def fallback_near_misses(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per phrase, requests that differ from it only in case, spacing or a question mark."""
    phrases = rules.select(col("phrase").alias("content"))
    unmatched_df = lookup_join(
        requests.dropna(subset="content"), phrases, ["content"], "left_anti"
    )
    near_misses = lookup_join(
        unmatched_df.withColumn("loose", loose_form(col("content"))),
        rules.select("phrase", loose_form(col("phrase")).alias("loose")),
        ["loose"],
    )
    return near_misses.groupBy("phrase").agg(
        count_distinct("seq").alias("requests"),
        count_distinct("chat_id").alias("chats"),
        count_distinct("content").alias("spellings"),
    )


def wind_revision_model(
    forecasts: DataFrame, tolerance: timedelta = DAY / SLOTS_PER_DAY
) -> DataFrame:
    """Fit a per-city linear regression of the next day's revision on the two-day wind forecast.

    The revision is the latest snapshot as of 24 hours later, provided its age at that time is
    less than ``tolerance``.
    """
    slots = col("slots")
    next_day_ts = timestamp_micros(unix_micros("issued_at") + to_micros(DAY))
    initial_df = forecasts.select(
        "snapshot_id", next_day_ts, "city", wind_speed(slots, 2)
    )
    revised_df = forecasts.select(
        "city", "issued_at", "snapshot_id", wind_speed(slots, 1).alias("y")
    )
    is_fresh = micros_between(col("issued_at"), col("ts")) < to_micros(tolerance)
    has_x_variance = F.min("x") < F.max("x")
    return (
        join_snapshot_asof(
            initial_df.toDF("seq", "ts", "city", "x"), revised_df, ["city"]
        )
        .filter(is_fresh & is_finite(col("x")) & is_finite(col("y")))
        .groupBy("city")
        .agg(
            count("*").alias("pairs"),
            when(has_x_variance, regr_slope("y", "x")).alias("slope"),
            when(has_x_variance, regr_intercept("y", "x")).alias("intercept"),
        )
    )
