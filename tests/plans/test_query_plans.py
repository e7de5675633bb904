"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from tests.support import get_executed_plan
from tidemark.plans.chat import queries as chat
from tidemark.plans.engagement import queries as engagement
from tidemark.plans.keyed_log import queries as keyed_log
from tidemark.plans.refinement import queries as refinement
from tidemark.plans.telemetry import queries as telemetry
from tidemark.session import session_settings


@pytest.fixture
def plan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda query: get_executed_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        keyed_log.above_threshold,
        engagement.wrap_and_label_ids,
        chat.forecast_fields,
        refinement.nearest_anchor,
        refinement.shrink_step,
    ],
)
def test_narrow_transformations_do_not_shuffle(plan, query):
    assert "Exchange" not in plan(query)


def test_threshold_filter_is_pushed_down_to_scan(plan):
    assert "GreaterThan(value_bytes" in plan(keyed_log.above_threshold)


@pytest.mark.parametrize(
    "query, unused",
    [
        (engagement.hours_per_prof, "course_students"),
        (engagement.view_percentage, "ts"),
        (keyed_log.running_count, "value_bytes"),
        (telemetry.moving_mean, "sender_addr"),
        (chat.lookup_asof, "slots"),
        (chat.wind_revision_model, "weather"),
    ],
)
def test_unused_columns_are_pruned(plan, query, unused):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan(query))
    assert read_schemas
    assert not [schema for schema in read_schemas if re.search(rf"\b{unused}:", schema)]


@pytest.mark.parametrize(
    "query", [telemetry.last_n_readings, engagement.top_videos_per_course]
)
def test_window_group_limit_is_applied_before_shuffle(plan, query, monkeypatch):
    monkeypatch.setattr("tidemark.operators.ranking.materialize", lambda df: df)
    assert re.search(r"WindowGroupLimit .* Partial", plan(query))


def test_sliding_windows_do_not_expand_rows(plan):
    assert "Expand" not in plan(engagement.sliding_watch_time)
