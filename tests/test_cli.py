"""End-to-end tests for the CLI commands."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tidemark.cli import QUERIES, main
from tidemark.plans.chat.expected_sql import DELIVERY_STATUSES, REPLIES
from tidemark.plans.dispatch.expected_sql import DISPATCHED_MEANS
from tidemark.plans.engagement.expected_sql import HOURS_PER_PROF
from tidemark.plans.keyed_log.expected_sql import ABOVE_THRESHOLD, PUBLISHED_RECORDS
from tidemark.plans.refinement.expected_sql import REFINED_POINTS
from tidemark.plans.telemetry.expected_sql import COLLECTED_MESSAGES, READING_CHANNELS
from tidemark.sources.log import decode_records


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command and returns a reader for its output tables."""

    def run_command(command, *args):
        main([command, *map(str, args), "--out", str(tmp_path / command)])
        return lambda table="": spark.read.parquet(
            f"{tmp_path}/{command}/{table}"
        ).drop("batch")

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("hours_per_prof ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    docs = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


def test_report_writes_and_prints_result(run, small_dir, capsys):
    read_output = run("report", "hours_per_prof", "--data", small_dir)
    assert_matches_sql(read_output(), small_dir, HOURS_PER_PROF)
    assert "total_hours" in capsys.readouterr().out


def get_table_size_bytes(data_dir, table):
    return sum(
        file.stat().st_size for file in Path(data_dir, f"{table}.parquet").iterdir()
    )


@pytest.mark.parametrize("batches", [1, 3])
@pytest.mark.parametrize(
    "command, source, table, sql",
    [
        ("dispatch-sensors", "dispatch_messages", "means", DISPATCHED_MEANS),
        ("collect-telemetry", "mote_readings", "means", COLLECTED_MESSAGES),
        ("answer-requests", "chat_requests", "outbox", REPLIES),
        ("screen-deliveries", "chat_inbox", "verdicts", DELIVERY_STATUSES),
    ],
    ids=["dispatch", "telemetry", "replies", "deliveries"],
)
def test_batch_limit_does_not_change_results_for_unordered_files(
    run, awkward_dir, tmp_path, command, source, table, sql, batches
):
    limit_args = (
        ["--batch-bytes", get_table_size_bytes(awkward_dir, source) // batches + 1]
        if batches > 1
        else []
    )
    assert_matches_sql(
        run(command, "--data", awkward_dir, *limit_args)(table), awkward_dir, sql
    )
    assert len(list(tmp_path.glob(f"{command}/{table}/batch=*"))) == batches


def test_batch_limit_does_not_change_published_log(spark, awkward_dir, tmp_path):
    def publish_and_read(name, *limit_args):
        main(
            [
                "publish-log",
                "--data",
                awkward_dir,
                "--out",
                f"{tmp_path}/{name}",
                *limit_args,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    limited_df = publish_and_read(
        "limited",
        "--batch-bytes",
        str(get_table_size_bytes(awkward_dir, "log_records") // 2),
    )
    assert collect_sorted_rows(limited_df.drop("batch")) == collect_sorted_rows(
        publish_and_read("whole").drop("batch")
    )
    assert limited_df.select("batch").distinct().count() > 1


def test_rerun_does_not_resend_records_to_kafka(run, awkward_dir, monkeypatch):
    # The broker address is a placeholder; the writer is mocked, so nothing is sent to it.
    sent_records, save_calls = [], []

    def mock_save(writer, **options):
        sent_records.extend(
            decode_records(writer._df.toDF("key_bytes", "value_bytes")).collect()
        )
        save_calls.append(options)

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    for _ in range(2):
        run(
            "publish-log",
            "--data",
            awkward_dir,
            "--servers",
            "a.example:9092",
            "--topic",
            "t",
        )
    kafka_options = {"kafka.bootstrap.servers": "a.example:9092"}
    assert save_calls == [
        {"format": "kafka", "mode": "append", "topic": "t", **kafka_options}
    ]
    expected = fetch_sql_rows(awkward_dir, PUBLISHED_RECORDS)
    assert len(sent_records) == len(expected)
    sent_values = [row.record_value for row in sent_records if row.record_key == "a"]
    assert sent_values == [value for _, key, value in expected if key == "a"]


def test_live_log_runs_both_consumers(run, small_dir, tmp_path, capsys):
    read_output = run(
        "live-log", "--data", small_dir, "--log", tmp_path / "log", "--partitions", 2
    )
    counts = Counter(key for _, key, _ in fetch_sql_rows(small_dir, PUBLISHED_RECORDS))
    top_keys = {
        key: count for key, count in counts.items() if count == max(counts.values())
    }
    assert (
        dict(collect_sorted_rows(read_output("counter/leaders").drop("line")))
        == top_keys
    )
    assert read_output("printer/lines").count() == len(
        fetch_sql_rows(small_dir, ABOVE_THRESHOLD)
    )
    stdout = capsys.readouterr().out
    assert "record_value" in stdout and "record_count" in stdout


def test_ingest_readings_respects_batch_limit(run, awkward_dir, tmp_path):
    readings_df = run("ingest-readings", "--data", awkward_dir, "--batch-bytes", 1)(
        "readings"
    )
    assert_matches_sql(
        readings_df.select("seq"), awkward_dir, f"SELECT seq FROM ({READING_CHANNELS})"
    )
    assert len(list(tmp_path.glob("ingest-readings/landed/batch=*"))) == 2


def test_ingests_and_counts_requests(run, small_dir, tmp_path):
    # Synthetic chat message.
    message = {
        "seq": 1,
        "ts": "2024-03-04T00:00:00",
        "payload": {"chat_id": 2, "content": "hi"},
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "0.json").write_text(json.dumps(message))
    assert (
        run("ingest-requests", "--data", tmp_path / "inbox")("requests").first().content
        == "hi"
    )
    run("count-requests", "--data", small_dir)
    counters = json.loads((tmp_path / "count-requests" / "counters.json").read_text())
    assert list(counters) == ["forecast", "wind"]


def test_consumers_read_published_log(run, small_dir, tmp_path):
    run("publish-log", "--data", small_dir, "--partitions", 3)
    log_args = ["--log", tmp_path / "publish-log"]
    values_df = run("print-above", *log_args, "--group", "a")("a/lines").select(
        "record_value"
    )
    assert_matches_sql(
        values_df, small_dir, f"SELECT record_value FROM ({ABOVE_THRESHOLD})"
    )
    assert run("popular-keys", *log_args, "--group", "b", "--start", "earliest")(
        "b/leaders"
    ).count()
    assert run("popular-keys", *log_args, "--group", "c")("c/leaders").isEmpty()


def test_loads_catalog_and_reports_engagement(run, small_dir, tmp_path, capsys):
    for name, line in {
        "profs": "ada,db",
        "courses": "db,40,64",
        "videos": "1,100,db",
    }.items():
        (tmp_path / f"{name}.csv").write_text(line)
    (tmp_path / "plays.parquet").symlink_to(f"{small_dir}/plays.parquet")
    assert run("load-catalog", "--data", tmp_path)("profs/table=valid").count() == 1
    run("course-engagement", "--data", tmp_path, "--master", "local[*]")
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("total_hours", "total_duration", "view_pct")
    )


def test_refine_points_writes_final_positions_and_trace(run, small_dir, tmp_path):
    points_path = f"{small_dir}/points.parquet"
    anchors_path = f"{small_dir}/anchors.parquet"
    read_output = run(
        "refine-points",
        "--points",
        points_path,
        "--anchors",
        anchors_path,
        "--rounds",
        500,
    )
    assert_matches_sql(read_output("final"), small_dir, REFINED_POINTS)
    assert (
        len((tmp_path / "refine-points" / "trace.txt").read_text().splitlines()) == 500
    )
