"""Tests for the log publisher and consumers: offsets, side outputs and delivery guarantees.

The malformed values in these tests are synthetic.
"""

import threading
import time
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    StreamInputDir,
    timestamp_at,
    crash_after_processing,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tidemark.plans.keyed_log import jobs, queries
from tidemark.plans.keyed_log.expected_sql import PUBLISHED_RECORDS
from tidemark.sources import log
from tidemark.storage import SharedPath
from tidemark.streaming.job import run_jobs_concurrently, side_by_side
from tidemark.streaming.tables import SnapshotTable

DECODED_SCHEMA = "seq long, ts timestamp, record_key string, record_value int"


def record(offset, key="k", value=501, partition=0):
    value_bytes = (
        value.to_bytes(4, "big", signed=True) if isinstance(value, int) else value
    )
    return (
        offset,
        partition,
        offset,
        timestamp_at(offset),
        key and key.encode(),
        value_bytes,
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "log_records")


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_published_log_round_trips_all_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published = collect_sorted_rows(queries.log_publish_job(spark, data_dir))
    assert [row[:3] for row in published] == fetch_sql_rows(data_dir, PUBLISHED_RECORDS)

    offsets_by_partition = defaultdict(list)
    partition_by_key = {}
    for _, key, _, partition, offset in published:
        offsets_by_partition[partition].append(offset)
        assert key is None or partition_by_key.setdefault(key, partition) == partition
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert (
        set(offsets_by_partition) == set(range(16))
        if len(partition_by_key) >= 500
        else set(offsets_by_partition) <= set(range(16))
    )


def test_retried_batch_publishes_no_duplicates(spark, tmp_path):
    source = StreamInputDir(spark, tmp_path / "source", DECODED_SCHEMA)
    log_path = f"{tmp_path}/log"
    stream = source.land(
        [
            (1, timestamp_at(0), "a", 600),
            (2, timestamp_at(0), "a", None),
            (3, timestamp_at(0), "a", -7),
        ]
    )
    with pytest.raises(StreamingQueryException):
        crash_after_processing(jobs.LogPublisher(spark, log_path, 4)).run(stream)
    stream = source.land(
        [(3, timestamp_at(0), "a", -7), (4, timestamp_at(0), "a", 700)]
    )
    jobs.LogPublisher(spark, log_path, 4).run(stream)

    published_df = log.decode_records(log.read_log(spark, log_path))
    assert collect_sorted_rows(published_df, "log_offset", "record_value") == [
        (0, 600),
        (1, -7),
        (2, 700),
    ]
    printer = jobs.ThresholdPrinter(spark, tmp_path)
    printer.run(log.read_log_stream(spark, log_path))
    (partition,) = published_df.select("log_partition").first()
    lines = collect_sorted_rows(printer.lines.read(), "line")
    assert lines == [(f"{partition}\t0\ta\t600",), (f"{partition}\t2\ta\t700",)]


def test_consumer_can_subscribe_to_empty_log(spark, tmp_path):
    publisher = jobs.LogPublisher(spark, tmp_path / "log", partitions=2)
    counter = jobs.KeyCounter(spark, tmp_path)
    query = counter.start(
        log.read_log_stream(spark, f"{tmp_path}/log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        publisher.run(
            StreamInputDir(spark, tmp_path / "source", DECODED_SCHEMA).land(
                [(1, timestamp_at(0), "a", 5)]
            )
        )
        query.processAllAvailable()
    finally:
        counter.stop()
    assert collect_sorted_rows(counter.counts.read()) == [("a", 1)]


def test_publisher_rejects_partition_count_change(spark, tmp_path):
    jobs.LogPublisher(spark, tmp_path, partitions=4)
    with pytest.raises(ValueError, match="partitions"):
        jobs.LogPublisher(spark, tmp_path, partitions=5)


def test_printer_delivers_at_most_once_after_mid_batch_crash(spark, tmp_path, inbox):
    printed_offsets = []

    class CrashingPrinter(jobs.ThresholdPrinter):
        def emit(self, lines, batch_id):
            for (offset,) in collect_sorted_rows(lines, "log_offset"):
                printed_offsets.append(offset)
                if offset == 1:
                    raise RuntimeError("crash made up for the test")

    with pytest.raises(StreamingQueryException):
        CrashingPrinter(spark, tmp_path).run(
            inbox.land([record(0), record(1), record(2)])
        )
    restarted_printer = CrashingPrinter(spark, tmp_path)
    restarted_printer.run(inbox.land([record(3)]))
    assert printed_offsets == [0, 1, 3]
    assert restarted_printer.ledger.interrupted() == [0]


@pytest.mark.parametrize("from_outside", [True, False])
def test_stopping_printer_mid_batch_loses_no_records_and_keeps_counter_running(
    spark, tmp_path, inbox, from_outside
):
    printed_offsets = []

    class StoppingPrinter(jobs.ThresholdPrinter):
        def emit(self, lines, batch_id):
            if batch_id == 0:
                (
                    threading.Thread(target=self.stop).start()
                    if from_outside
                    else self.stop()
                )
                time.sleep(0.3)
            printed_offsets.extend(
                offset for (offset,) in collect_sorted_rows(lines, "log_offset")
            )

    printer = StoppingPrinter(spark, tmp_path)
    counter = jobs.KeyCounter(spark, tmp_path)
    stream = inbox.land([record(0), record(1)])
    with side_by_side({printer: stream, counter: stream}, every="50 milliseconds"):
        printer.wait_for_batch()
        inbox.land([record(2)])
        while printer.is_running():
            time.sleep(0.05)
        counter.catch_up()
        assert printed_offsets == [0, 1] and collect_sorted_rows(
            counter.counts.read()
        ) == [("k", 3)]
        printer.start(stream)
        assert counter.is_running()
        counter.stop()
    assert printed_offsets == [0, 1, 2] and printer.ledger.interrupted() == []


def test_printer_quarantines_undecodable_values(spark, tmp_path, inbox):
    printer = jobs.ThresholdPrinter(spark, tmp_path)
    printer.run(
        inbox.land(
            [record(0, value=500), record(1, None), record(2, value=b"\x02\x00")]
        )
    )
    assert collect_sorted_rows(printer.lines.read(), "line") == [("0\t1\tnull\t501",)]
    assert collect_sorted_rows(printer.undecodable.read()) == [
        (0, 2, b"k", b"\x02\x00")
    ]


def test_top_keys_are_stored_and_printed_after_each_batch(
    spark, tmp_path, inbox, capsys
):
    top_keys_per_batch = []
    for offset, key in enumerate(["a", None, None, "c"]):
        counter = jobs.KeyCounter(spark, tmp_path)
        counter.run(inbox.land([record(offset, key)]))
        assert "record_count" in capsys.readouterr().out
        top_keys_per_batch.append(
            [line for (line,) in collect_sorted_rows(counter.leaders.read(), "line")]
        )
    assert top_keys_per_batch == [
        ["a\t1"],
        ["a\t1", "null\t1"],
        ["null\t2"],
        ["null\t2"],
    ]


def test_starting_offsets_apply_only_on_first_start(spark, tmp_path, inbox):
    def count_from_latest_offsets(stream):
        counter = jobs.KeyCounter(spark, tmp_path)
        counter.start_after(log.get_latest_offsets(log.read_log(spark, inbox.folder)))
        counter.run(stream)
        return collect_sorted_rows(counter.counts.read())

    assert count_from_latest_offsets(inbox.land([record(4, "old")])) == []
    new_records = [record(5, "new"), record(0, "new", partition=1)]
    assert count_from_latest_offsets(inbox.land(new_records)) == [("new", 2)]


def test_reader_resumes_from_and_advances_committed_offsets(spark, tmp_path, inbox):
    commits = SnapshotTable(SharedPath(spark, tmp_path / "commits"), log.OFFSETS_SCHEMA)
    commits.replace(create_df(spark, [(0, 3), (9, 1)], log.OFFSETS_SCHEMA))
    stream = inbox.land([record(2), record(5), record(1, partition=1)])

    def consume_offsets(group):
        reader = jobs.CommittedOffsetReader(spark, tmp_path, commits, group)
        reader.run(stream)
        return collect_sorted_rows(
            reader.delivered.read(), "log_partition", "log_offset"
        )

    assert consume_offsets("first") == consume_offsets("first") == [(0, 5), (1, 1)]
    assert collect_sorted_rows(commits.read()) == [(0, 5), (1, 1), (9, 1)]
    assert consume_offsets("successor") == []


def test_consumers_progress_independently(spark, tmp_path, inbox):
    printer = jobs.ThresholdPrinter(spark, tmp_path)
    counter = jobs.KeyCounter(spark, tmp_path)
    run_jobs_concurrently(inbox.land([record(0), record(1, value=3)]), printer, counter)
    stream = inbox.land([record(7)])
    counter.run(stream)
    progress = collect_sorted_rows(jobs.consumer_progress(printer, counter))
    assert progress == [("counter", 0, 3, 7, 3), ("printer", 0, 2, 1, 1)]
    printer.run(stream)
    assert collect_sorted_rows(printer.progress.read()) == [(0, 3, 7, 2)]


def test_transcode_keeps_raw_bytes_only_for_malformed_records(spark, tmp_path):
    records = [record(0), record(1, value=b"\x01"), record(2, None, None)]
    jobs.transcode_log(create_df(spark, records, "log_records"), tmp_path / "log")
    typed_df = spark.read.parquet(f"{tmp_path}/log/table=typed")
    quarantine_df = spark.read.parquet(f"{tmp_path}/log/table=quarantine")
    assert collect_sorted_rows(typed_df, "record_value", "value_bytes") == [
        (501, None),
        (None, None),
    ]
    assert collect_sorted_rows(quarantine_df, "key_bytes", "value_bytes") == [
        (b"k", b"\x01")
    ]
