"""Test that the main ordered jobs stay within their Spark job and scan budgets, including replay."""

import pytest

from tests.support import measured
from tidemark.plans.chat.queries import weather_reply_job
from tidemark.plans.dispatch.queries import sensor_dispatch_job
from tidemark.plans.telemetry.queries import telemetry_collection_job
from tidemark.sources.tables import read_tables


@pytest.mark.parametrize(
    "query, tables, jobs, passes",
    [
        (sensor_dispatch_job, ["dispatch_messages"], 40, 5),
        (telemetry_collection_job, ["mote_readings"], 40, 6),
        (weather_reply_job, ["chat_requests", "forecasts"], 40, 6),
    ],
    ids=["dispatch", "telemetry", "replies"],
)
def test_two_batches_stay_within_budget(
    spark, medium_dir, tmp_path, query, tables, jobs, passes
):
    row_count = sum(df.count() for df in read_tables(spark, medium_dir, *tables))
    with measured(spark, tmp_path) as metrics:
        query(spark, medium_dir)
    assert (
        metrics["jobs"] <= jobs
        and row_count <= metrics["rows_read"] <= passes * row_count
    ), metrics
