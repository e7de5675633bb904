"""Entry points that run the weather bot's reports and jobs over a directory of Parquet tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.chat import answers, counters, jobs, reports, suggestions
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table, read_tables, read_table_stream
from tidemark.storage import create_scratch_path

_REQUESTS = "chat_requests"
_RULES = "chat_rules"
_FORECASTS = "forecasts"
_INBOX_TABLE = "chat_inbox"


def route_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request by exact phrase match, using the fallback route if none matches."""
    requests, rules = read_tables(spark, data_dir, _REQUESTS, _RULES)
    routed = answers.route_by_exact_match(
        requests.select("seq", "content").distinct(), rules, like=requests
    )
    return routed.select("seq", "content", "route", "city", "horizon")


def classify_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's metric and horizon from its content prefix."""
    classified = answers.classify_prefix(read_table(spark, data_dir, _REQUESTS))
    return classified.select("seq", "metric", "horizon").distinct()


def forecast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot's weather description and wind speed for one and two days ahead."""
    return reports.forecast_fields(read_table(spark, data_dir, _FORECASTS))


def lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that was current at the time of each weather request."""
    return reports.lookup_asof(
        *read_tables(spark, data_dir, _REQUESTS, _RULES, _FORECASTS)
    )


def detect_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each historical answer as ``first``, ``same`` or ``changed``."""
    return reports.detect_change(
        *read_tables(spark, data_dir, _REQUESTS, _RULES, _FORECASTS)
    )


def answer_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer availability and change rate for each question."""
    return reports.answer_change_rate(
        *read_tables(spark, data_dir, _REQUESTS, _RULES, _FORECASTS)
    )


def reply_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full outbox in one batch, to validate the live outbox or test new rules."""
    return reports.reply_history(
        *read_tables(spark, data_dir, _REQUESTS, _RULES, _FORECASTS)
    )


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by minute and route."""
    return reports.requests_per_minute(*read_tables(spark, data_dir, _REQUESTS, _RULES))


def fallback_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases that fallback requests would have matched after text normalization."""
    return reports.fallback_near_misses(
        *read_tables(spark, data_dir, _REQUESTS, _RULES)
    )


def suggest_phrase_for_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely intended phrase for each unmatched request text."""
    return suggestions.suggest_phrases(*read_tables(spark, data_dir, _REQUESTS, _RULES))


def suggest_phrase_for_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest phrases for unmatched texts in the gateway inbox, which includes free-form text."""
    return suggestions.suggest_phrases(
        *read_tables(spark, data_dir, _INBOX_TABLE, _RULES)
    )


def suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure next-request accuracy on held-out chats against a spelling-only baseline."""
    return suggestions.held_out_accuracy(
        *read_tables(spark, data_dir, _INBOX_TABLE, _RULES)
    )


def wind_revision_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-city linear regression of the revised wind forecast on the two-day forecast."""
    return reports.wind_revision_model(read_table(spark, data_dir, _FORECASTS))


def tap_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the requests to a table and return the metrics observed during the write."""
    requests = read_table(spark, data_dir, _REQUESTS)
    return jobs.write_requests_with_metrics(
        requests, create_scratch_path(spark, "tapped-requests")
    )


def weather_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests and return the resulting outbox."""
    requests, rules, forecasts = read_tables(
        spark, data_dir, _REQUESTS, _RULES, _FORECASTS
    )
    job = jobs.WeatherReplies(
        spark, create_scratch_path(spark, "replies"), rules, forecasts
    )
    replay_in_order(requests, "seq", job.run)
    return job.outbox.read()


def request_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request counter over all available requests and return the per-minute counts."""
    rules, forecasts = read_tables(spark, data_dir, _RULES, _FORECASTS)
    job = counters.RequestCounter(
        spark, create_scratch_path(spark, "request-counter"), rules, forecasts
    )
    job.run(read_table_stream(spark, data_dir, _REQUESTS))
    return job.minutes()


def counter_heartbeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests followed by five idle minutes, and return the counts at each tick."""
    requests, *lookup_tables = read_tables(
        spark, data_dir, _REQUESTS, _RULES, _FORECASTS
    )
    job = counters.CounterHeartbeat(
        spark, create_scratch_path(spark, "heartbeat"), *lookup_tables, clock=None
    )
    replay_in_order(requests, "seq", job.run)
    job.let_pass(timedelta(minutes=5))
    return job.ticks.read()


def screen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inbox and classify each delivery as ``new``, ``copy`` or ``straggler``."""
    job = jobs.DeliveryScreen(spark, create_scratch_path(spark, "delivery-screen"))
    replay_in_order(read_table(spark, data_dir, _INBOX_TABLE), job.order, job.run)
    return job.verdicts.read()


def stream_closed_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests and return the counts for minutes finalized by the watermark."""
    requests, rules = read_tables(spark, data_dir, _REQUESTS, _RULES)
    job = counters.FinalizedMinuteCounts(
        spark, create_scratch_path(spark, "closed-minutes"), rules
    )
    replay_in_order(requests.drop("chat_id"), "seq", job.run)
    return job.minutes.read()


def stream_detect_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshots and detect changes in each city's next-day weather description."""
    job = jobs.SkyWatch(spark, create_scratch_path(spark, "sky-watch"))
    replay_in_order(read_table(spark, data_dir, _FORECASTS), job.order, job.run)
    return job.changes.read()
