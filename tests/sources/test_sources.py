import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    create_arrow_table,
    timestamp_at,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)
from tidemark.session import session_settings
from tidemark.sources import log
from tidemark.sources.csv_files import read_csv, write_csv
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.rate import read_rate_stream
from tidemark.sources.replay import replay_in_order
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.streaming.job import StreamJob


class BatchRecorder(StreamJob):
    """Streaming job that records the rows of each micro-batch."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.batches = []

    def process(self, batch_df, batch_id):
        self.batches.append(collect_sorted_rows(batch_df))


def test_csv_round_trips_edge_case_strings_including_at_file_start(spark, tmp_path):
    schema = "name string, number int, last string"
    expected = []
    for index, text in enumerate(EDGE_CASE_STRINGS):
        rows = [(text, index, text), (None, None, None), (text, None, text)]
        write_csv(create_df(spark, rows, schema).coalesce(1), f"{tmp_path}/{index}")
        expected += [(name or None, value, name or None) for name, value, _ in rows]
    actual_df = read_csv(spark, f"{tmp_path}/*", schema, multiline=True)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        create_df(spark, expected, schema)
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_handles_crlf_and_missing_fields(spark, tmp_path, multiline):
    (tmp_path / "rows.csv").write_bytes(b'1,a\r\n2,"b,c"\r\nx,d\r\n4\r\n')
    df = read_csv(spark, str(tmp_path), "number int, name string", multiline)
    assert collect_sorted_rows(df) == [(1, "a"), (2, "b,c"), (4, None), (None, "d")]


def test_csv_detects_line_endings_per_file_when_split_across_tasks(spark, tmp_path):
    name = "line\r\n" * 400
    (tmp_path / "crlf.csv").write_bytes(
        f'"{name}",A\r\nbo,B \r\n\r\ncy,"C\r"\r\n'.encode()
    )
    (tmp_path / "lf.csv").write_bytes(b'eve,C\nzed,"D\nE"')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        df = read_csv(
            spark, str(tmp_path), "name string, course string", multiline=True
        )
    assert dict(collect_sorted_rows(df)) == {
        name: "A",
        "bo": "B ",
        "cy": "C\r",
        "eve": "C",
        "zed": "D\nE",
    }


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_unclosed_quote_corrupts_only_one_row(spark, tmp_path, multiline):
    # The malformed line is synthetic test data.
    (tmp_path / "rows.csv").write_text('ada,A\n"broken,B\n' + "bo,C\n" * 1000)
    df = read_csv(spark, str(tmp_path), "name string, course string", multiline)
    assert collect_sorted_rows(df.groupBy("course").count()) == [
        ("A", 1),
        ("C", 1000),
        (None, 1),
    ]


def test_csv_without_quoted_newlines_is_split_across_tasks(spark, tmp_path):
    schema = "name string, number int"
    rows = [
        (text, n)
        for text in EDGE_CASE_STRINGS[2:]
        if text.splitlines() == [text]
        for n in range(20)
    ]
    write_csv(create_df(spark, rows, schema).coalesce(1), f"{tmp_path}/one")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual_df = read_csv(spark, f"{tmp_path}/one", schema)
        assert actual_df.select(spark_partition_id()).distinct().count() > 1
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            create_df(spark, rows, schema)
        )


def test_replay_is_ordered_and_keeps_duplicates_in_same_batch(spark, tmp_path):
    seqs = [n**3 for n in range(-20, 80)] * 2
    recorder = BatchRecorder(spark, tmp_path)
    replay_in_order(
        create_df(spark, zip(seqs), "seq long"), "seq", recorder.run, waves=4
    )
    assert [len(batch) for batch in recorder.batches] == [50] * 4
    assert [seq for batch in recorder.batches for (seq,) in batch] == sorted(seqs)


def test_table_stream_reads_one_file_per_batch(spark, awkward_dir, tmp_path):
    recorder = BatchRecorder(spark, tmp_path)
    recorder.run(read_table_stream(spark, awkward_dir, "plays", batch_bytes=1))
    first_batch, second_batch = recorder.batches
    assert sorted(first_batch + second_batch) == collect_sorted_rows(
        read_table(spark, awkward_dir, "plays")
    )


@pytest.mark.parametrize("source", ["table", "lines", "log"])
def test_stream_ingests_file_with_month_old_mtime(spark, tmp_path, source):
    root = tmp_path / "log_records.parquet"
    folder = root / "log_partition=0" / "batch=0" if source == "log" else root
    folder.mkdir(parents=True)
    create_stream = {
        "table": lambda: read_table_stream(spark, str(tmp_path), "log_records"),
        "lines": lambda: stream_lines(spark, str(root)),
        "log": lambda: log.read_log_stream(spark, str(root)),
    }[source]
    recorder = BatchRecorder(spark, tmp_path / "job")
    for age_days in (0, 30):
        if source == "lines":
            (folder / str(age_days)).write_text("{}")
        else:
            pq.write_table(
                create_arrow_table([(age_days,)], "seq long"), folder / str(age_days)
            )
        os.utime(folder / str(age_days), (time.time() - age_days * 86_400,) * 2)
        recorder.run(create_stream())
    assert [len(batch) for batch in recorder.batches] == [1, 1]


@pytest.mark.parametrize("folders", [[], ["log_partition"]])
def test_offset_filter_is_pushed_down_to_scan(spark, tmp_path, folders):
    records = [(partition, offset) for partition in range(6) for offset in range(10)]
    create_df(spark, records, log.OFFSETS_SCHEMA).write.parquet(
        f"{tmp_path}/log", partitionBy=folders
    )
    last_offsets = {1: 7, 2: 9, 4: 8, 9: 7}
    offsets_df = create_df(spark, last_offsets.items(), log.OFFSETS_SCHEMA)
    unread_df = log.filter_after_offsets(
        spark.read.parquet(f"{tmp_path}/log"), offsets_df
    )
    expected = [
        record for record in records if record[1] > last_offsets.get(record[0], -1)
    ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            r"PushedFilters: .*GreaterThan\(log_offset,7\)",
            get_executed_plan(unread_df),
        )
    assert collect_sorted_rows(unread_df, "log_partition", "log_offset") == expected


def test_rate_stream_timestamps_match_configured_rate(spark, tmp_path):
    recorder = BatchRecorder(spark, tmp_path)
    recorder.run(read_rate_stream(spark, rows_per_second=4, seconds_per_batch=2))
    (batch,) = recorder.batches
    assert [(seq, ts.timestamp()) for seq, ts in batch] == [
        (n, n / 4) for n in range(8)
    ]
    assert read_rate_stream(spark).dtypes == [("seq", "bigint"), ("ts", "timestamp")]


def test_kafka_rows_round_trip_through_log_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = log.from_kafka(
        create_df(spark, [(b"k", b"\0\0\1\0", 2, 7, timestamp_at(0))], schema)
    )
    decoded_df = log.decode_records(records_df).drop("key_bytes", "value_bytes")
    assert collect_sorted_rows(decoded_df) == [(2, 7, timestamp_at(0), "k", 256)]
    assert collect_sorted_rows(log.to_kafka(records_df), "key", "value") == [
        (b"k", b"\0\0\1\0")
    ]
