"""Test helpers for comparing results and writing stream input."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.tables import SCHEMAS

BASE_TIME = datetime(2024, 3, 4, tzinfo=timezone.utc)


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a known table name."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by each column from left to right. Timestamps are in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sorted_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sorted_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            mismatches = [
                pair for pair in zip(actual_col, expected_col) if pair[0] != pair[1]
            ]
            assert not mismatches, f"{field.name} differs: {mismatches[:3]}"


def assert_matches_sql(actual, data_dir, sql):
    assert_same_rows(actual, run_sql(data_dir, sql))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark, log_dir):
    """Yield a counter that is filled on exit with job and row counts from Spark's event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        if "Task Metrics" in event:
            metrics["rows_read"] += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]
            shuffle_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["rows_fetched"] += shuffle_rows
            metrics["most_rows_fetched"] = max(
                metrics["most_rows_fetched"], shuffle_rows
            )


class StreamInputDir:
    """A directory where tests write input files for a streaming file source."""

    def __init__(self, spark, path, schema):
        self.spark = spark
        self.folder = str(path)
        self.schema = SCHEMAS.get(schema, schema)

    def land(self, rows):
        """Write the rows to a new Parquet file and return a stream over the whole directory."""
        create_df(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def crash_after_processing(job):
    """Patch the job to fail after processing a batch but before committing it."""
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("crash made up for the test")

    job.process = process_and_crash
    return job
