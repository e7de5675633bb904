"""Transformations that route chat requests, look up their answers, and render replies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tidemark.functions.forecast import get_weather_description, wind_speed
from tidemark.functions.text import fill_template, match_prefix, number_to_text
from tidemark.operators.asof import asof_join
from tidemark.operators.joins import lookup_join
from tidemark.operators.search import build_pushdown_filter

WEATHER_ROUTES = ("forecast", "wind")

# Columns that identify a question. The last answer is tracked per question, across all chats.
QUESTION_KEY = ("city", "route", "horizon")

# Maps a request prefix to its metric and forecast horizon in days.
PREFIXES = {
    "Sky tomorrow": ("forecast", 1),
    "Sky in two days": ("forecast", 2),
    "Wind tomorrow": ("wind", 1),
    "Wind in two days": ("wind", 2),
}

# Static reply text.
STATUS_SUFFIXES = {"first": "", "same": "As before.", "changed": "Revised."}
UNAVAILABLE_REPLY = "No data."
FALLBACK_REPLY = "Try /help."


def is_weather() -> Column:
    """Return a predicate that matches routes answered from a forecast."""
    return col("route").isin(*WEATHER_ROUTES)


def route_by_exact_match(
    requests: DataFrame, rules: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Join each request to the rule whose phrase equals ``content``, or route it to ``fallback``."""
    rules_by_content = rules.withColumn("content", col("phrase"))
    routed = lookup_join(requests, rules_by_content, ["content"], "left", like=like)
    return routed.withColumn("route", coalesce("route", lit("fallback")))


def weather_requests(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``seq``, ``ts`` and the question key of each weather request. Supports streaming."""
    phrases = rules.filter(is_weather()).select(
        col("phrase").alias("content"), *QUESTION_KEY
    )
    return lookup_join(requests, phrases, ["content"]).select(
        "seq", "ts", *QUESTION_KEY
    )


def classify_prefix(
    requests: DataFrame, prefixes: Mapping[str, tuple[str, int]] = PREFIXES
) -> DataFrame:
    """Add the ``metric`` and ``horizon`` of the first prefix that the content starts with."""
    labels_by_prefix = {
        prefix: struct(lit(metric).alias("metric"), lit(horizon).alias("horizon"))
        for prefix, (metric, horizon) in prefixes.items()
    }
    label = match_prefix(col("content"), labels_by_prefix)
    return requests.withColumns(
        {"metric": label["metric"], "horizon": label["horizon"]}
    )


def join_snapshot_asof(
    requests: DataFrame, snapshots: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each distinct request to the latest snapshot issued at or before its ``ts``.

    Ties are broken by the highest ``snapshot_id``.
    """
    return asof_join(
        requests,
        snapshots,
        join_keys,
        at="ts",
        valid_from="issued_at",
        version_id="snapshot_id",
        row_id="seq",
    )


def prune_snapshots(forecasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep snapshots in the requests' time range, plus the preceding one, for each requested city.

    Both predicates are on ``issued_at``, so a micro-batch skips reading ``slots`` from old files.
    """
    issued_at = col("issued_at")
    ts_micros = unix_micros("ts")
    *bounds, cities = requests.agg(
        F.min(ts_micros), F.max(ts_micros), collect_set("city")
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    city_forecasts = forecasts.filter(col("city").isin(cities))
    latest_prior = (
        city_forecasts.filter(issued_at <= min_ts)
        .groupBy("city")
        .agg(F.max(issued_at).alias("issued_at"))
    )
    return city_forecasts.filter(
        issued_at.between(min_ts, max_ts)
        | build_pushdown_filter(latest_prior, "issued_at")
    )


def build_answer_versions(rules: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute each snapshot's ``answer`` to every question the rules define for its city.

    Joining requests to these precomputed answers keeps the ``slots`` arrays out of the as-of join.
    """
    questions = rules.filter(is_weather()).select(*QUESTION_KEY).distinct()
    slots, horizon = col("slots"), col("horizon")
    answer = when(
        col("route") == "forecast", get_weather_description(slots, horizon)
    ).otherwise(number_to_text(wind_speed(slots, horizon)))
    return lookup_join(forecasts, questions, ["city"]).select(
        *QUESTION_KEY, "issued_at", "snapshot_id", answer.alias("answer")
    )


def join_answers_asof(requests: DataFrame, answer_versions: DataFrame) -> DataFrame:
    """Join each distinct request to the ``answer`` that was current as of its ``ts``, if any."""
    return join_snapshot_asof(requests, answer_versions, QUESTION_KEY).drop(
        "issued_at", "snapshot_id"
    )


def look_up_answers(
    routed: DataFrame, rules: DataFrame, answer_versions: DataFrame
) -> DataFrame:
    """Deduplicate the output of ``route_by_exact_match`` and add each request's ``answer``, if any.

    Only weather requests go through the as-of join. Their reply templates are replaced by a hash
    for the join and restored afterwards.
    """
    requests = routed.drop("content", "phrase")
    template_hash = xxhash64("reply_template").alias("template_no")
    weather_rows = (
        requests.filter(is_weather()).select("*", template_hash).drop("reply_template")
    )
    templates = rules.select(template_hash, "reply_template").distinct()
    answered = lookup_join(
        join_answers_asof(weather_rows, answer_versions),
        templates,
        ["template_no"],
        like=weather_rows,
    )
    non_weather_rows = requests.filter(~is_weather()).drop("ts").distinct()
    return answered.drop("ts", "template_no").unionByName(
        non_weather_rows, allowMissingColumns=True
    )


def render_replies(lookup_results: DataFrame, answer_changes: DataFrame) -> DataFrame:
    """Render one reply per request in ``lookup_results``.

    ``answer_changes`` holds the requests that have an answer, along with their change ``status``.
    """
    suffixes = create_map(
        *(lit(text) for pair in STATUS_SUFFIXES.items() for text in pair)
    )
    reply_body = fill_template(
        col("reply_template"), city=col("city"), value=col("answer")
    )
    answered = answer_changes.withColumn(
        "reply", concat_ws(" ", reply_body, suffixes[col("status")])
    )
    static_reply = coalesce("reply_template", lit(FALLBACK_REPLY))
    unanswered = lookup_results.filter(col("answer").isNull()).withColumns(
        {
            "status": when(is_weather(), "unavailable").otherwise(col("route")),
            "reply": when(is_weather(), UNAVAILABLE_REPLY).otherwise(static_reply),
        }
    )
    replies = answered.unionByName(unanswered, allowMissingColumns=True)
    return replies.select("seq", "chat_id", "route", "answer", "status", "reply")
