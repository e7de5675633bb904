"""Tests for the chat bot's reply, counter and ingestion jobs. All chat messages are synthetic."""

import json
import time
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import StreamInputDir, timestamp_at, create_df, collect_sorted_rows
from tidemark.plans.chat import counters, jobs
from tidemark.plans.chat.answers import prune_snapshots
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.tables import read_table

RULES = [
    ("sky?", "forecast", "Brack", 1, "{city} gets {value}."),
    ("wind?", "wind", "Brack", 2, "{value} m/s at {city}."),
    ("elsewhere?", "wind", "Fen", 1, "{value}"),
    ("/help", "help", None, None, "Ask me."),
]


def make_forecast_snapshot(snapshot_id, second, sky):
    slot = {"weather": [{"description": sky}], "wind": {"speed": 3.0}}
    return snapshot_id, "Brack", timestamp_at(second), [slot] * 17


def make_chat_requests(*messages):
    """Build request rows from ``(second, text)`` pairs, using the second as seq and chat ID."""
    return [(second, timestamp_at(second), second, text) for second, text in messages]


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "chat_requests")


@pytest.fixture
def knowledge(spark):
    snapshots = [
        make_forecast_snapshot(1, 0, "rain"),
        make_forecast_snapshot(3, 30, "sun"),
        make_forecast_snapshot(2, 30, "hail"),
    ]
    return create_df(spark, RULES, "chat_rules"), create_df(
        spark, snapshots, "forecasts"
    )


def test_each_request_gets_exactly_one_reply(spark, tmp_path, inbox, knowledge):
    job = jobs.WeatherReplies(spark, tmp_path / "job", *knowledge)
    weather_requests = make_chat_requests(
        (5, "sky?"), (10, "sky?"), (30, "sky?"), (35, "wind?"), (40, "elsewhere?")
    )
    job.run(
        inbox.land(
            weather_requests * 2 + make_chat_requests((45, "/help"), (50, "Sky?"))
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(job.outbox.read(), "seq", "status", "reply")
    ] == [
        ("first", "Brack gets rain. "),
        ("same", "Brack gets rain. As before."),
        ("changed", "Brack gets sun. Revised."),
        ("first", "3 m/s at Brack. "),
        ("unavailable", "No data."),
        ("help", "Ask me."),
        ("fallback", "Try /help."),
    ]


def test_replies_use_newly_arrived_snapshots(spark, tmp_path, inbox, knowledge):
    snapshot_dir = StreamInputDir(spark, tmp_path / "forecasts.parquet", "forecasts")
    read_forecasts = partial(read_table, spark, str(tmp_path), "forecasts")
    job = jobs.WeatherReplies(spark, tmp_path / "job", knowledge[0], read_forecasts)
    for second, sky in [(10, "rain"), (20, "sun")]:
        snapshot_dir.land([make_forecast_snapshot(second, second, sky)])
        job.run(inbox.land(make_chat_requests((second, "sky?"))))
    assert collect_sorted_rows(job.outbox.read(), "answer", "status") == [
        ("rain", "first"),
        ("sun", "changed"),
    ]


def test_replayed_batch_keeps_original_answers(
    spark, tmp_path, inbox, knowledge, monkeypatch
):
    snapshot_dir = StreamInputDir(spark, tmp_path / "forecasts.parquet", "forecasts")
    read_forecasts = partial(read_table, spark, str(tmp_path), "forecasts")
    job = jobs.WeatherReplies(spark, tmp_path / "job", knowledge[0], read_forecasts)
    snapshot_dir.land([make_forecast_snapshot(1, 0, "rain")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.outbox, "append", Mock(side_effect=OSError))
        job.run(inbox.land(make_chat_requests((10, "sky?"))))
    snapshot_dir.land([make_forecast_snapshot(2, 5, "sun")])
    job.run(inbox.land(make_chat_requests((20, "sky?"))))
    assert collect_sorted_rows(job.outbox.read(), "answer", "status") == [
        ("rain", "first"),
        ("sun", "changed"),
    ]


def test_prune_snapshots_keeps_only_those_needed_by_batch_even_if_stale(spark):
    stale_snapshots = [
        (-1, "Fen", timestamp_at(-5), None),
        (-2, "Moor", timestamp_at(-9), None),
    ]
    history_df = create_df(
        spark,
        stale_snapshots
        + [make_forecast_snapshot(n, n * 10, "rain") for n in range(10)],
        "forecasts",
    )
    batch_df = create_df(
        spark,
        [(timestamp_at(35), "Brack"), (timestamp_at(60), "Fen")],
        "ts timestamp, city string",
    )
    assert collect_sorted_rows(
        prune_snapshots(history_df, batch_df), "snapshot_id"
    ) == [*zip([-1, 3, 4, 5, 6])]


def test_counter_file_resets_to_zero_after_idle_minute(
    spark, tmp_path, inbox, knowledge
):
    clock_times = [timestamp_at(30)]
    zero_counts = '{"forecast":0,"wind":0}'
    busy_counts = '{"forecast":2,"wind":1}'

    def start_job(stream):
        job = counters.CounterHeartbeat(
            spark, tmp_path, *knowledge, lambda: clock_times[-1].timestamp()
        )
        job.start(stream, every="100 milliseconds")
        return job

    def read_counter_file_at(second, minute):
        clock_times.append(timestamp_at(second))
        while job.is_running() and job.ticks.read().count() <= minute:
            time.sleep(0.1)
        job.stop()
        return job.counter_file.read_text().strip()

    stream = inbox.land(
        make_chat_requests(
            (5, "sky?"), (5, "sky?"), (10, "sky?"), (20, "wind?"), (25, "/help")
        )
    )
    for second, expected in [
        (30, zero_counts),
        (60, busy_counts),
        (125, zero_counts),
        (250, zero_counts),
    ]:
        job = start_job(stream)
        assert read_counter_file_at(second, second // 60) == expected
    ticks = collect_sorted_rows(job.ticks.read(), "tick_at", "counters_json")
    assert ticks == [
        (timestamp_at(60 * n), busy_counts if n == 1 else zero_counts) for n in range(5)
    ]


def test_splits_full_delivery_rows_into_in_order_and_late_messages(
    spark, tmp_path, caplog
):
    inbox = StreamInputDir(spark, tmp_path / "inbox", "chat_inbox")
    deliveries = [
        (n, seq, timestamp_at(seq), 1, f"no {seq}")
        for n, seq in enumerate([5, 9, 9, 7, 5, 7, 12])
    ]
    with caplog.at_level("INFO", "tidemark"):
        for batch in (deliveries[:4], deliveries[4:]):
            job = jobs.DeliveryScreen(spark, tmp_path / "job")
            job.run(inbox.land(batch))
    assert collect_sorted_rows(job.messages.read()) == [
        deliveries[n] for n in (0, 1, 6)
    ]
    assert collect_sorted_rows(job.stragglers.read()) == [deliveries[3]]
    assert caplog.messages == ["batch 0 has 1 stragglers", "batch 1 has 0 stragglers"]


def test_counter_file_contains_last_completed_minute(spark, tmp_path, inbox, knowledge):
    def run_and_read_counters(*messages):
        job = counters.RequestCounter(spark, tmp_path / "job", *knowledge)
        if messages:
            job.run(inbox.land(make_chat_requests(*messages)))
        return job.counter_file.read_text()

    zero_counts = '{"forecast":0,"wind":0}\n'
    busy_counts = '{"forecast":2,"wind":1}\n'
    first_minute = [(5, "sky?"), (10, "sky?"), (20, "wind?"), (40, "elsewhere?")]
    assert run_and_read_counters() == zero_counts
    assert run_and_read_counters(*first_minute, (61, "sky?")) == busy_counts
    assert run_and_read_counters() == busy_counts
    assert run_and_read_counters((190, "wind?")) == zero_counts


def test_late_requests_do_not_update_finalized_minute(
    spark, tmp_path, inbox, knowledge
):
    job = counters.FinalizedMinuteCounts(spark, tmp_path / "job", knowledge[0])
    job.run(inbox.land(make_chat_requests((5, "sky?"), (5, "sky?"), (400, "wind?"))))
    job.run(
        inbox.land(
            [
                (500, timestamp_at(6), 1, "sky?"),
                *make_chat_requests((400, "wind?"), (900, "sky?")),
            ]
        )
    )
    assert collect_sorted_rows(job.minutes.read()) == [
        (timestamp_at(0), 1, 0),
        (timestamp_at(360), 0, 1),
    ]


def test_ingest_deduplicates_messages_and_quarantines_malformed_lines(spark, tmp_path):
    def make_json_line(seq, content):
        payload = {"chat_id": -4, "content": content}
        return json.dumps(
            {"seq": seq, "ts": timestamp_at(0.000001).isoformat(), "payload": payload}
        )

    text = ' two\r\nlines "quoted" \U0001f642'
    malformed_lines = [
        make_json_line(8, "cut")[:-9],
        '{"seq": 9}',
        make_json_line("nine", "wrong type"),
        "[]",
        "",
    ]
    files = [
        [make_json_line(2, text), make_json_line(2, text), *malformed_lines],
        [make_json_line(2, text), make_json_line(1, ""), make_json_line(3, None)],
    ]
    (tmp_path / "inbox").mkdir()
    for file_index, lines in enumerate(files):
        (tmp_path / "inbox" / f"{file_index}.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
        job = jobs.RequestIngest(spark, tmp_path / "job")
        job.run(stream_lines(spark, f"{tmp_path}/inbox"))

    expected = [
        (seq, timestamp_at(0.000001), -4, content)
        for seq, content in enumerate(["", text, None], 1)
    ]
    assert collect_sorted_rows(job.requests.read()) == expected
    assert collect_sorted_rows(job.quarantine.read()) == sorted(zip(malformed_lines))


def test_write_requests_with_metrics_leaves_rows_unchanged(
    spark, awkward_dir, tmp_path
):
    requests_df = read_table(spark, awkward_dir, "chat_requests")
    jobs.write_requests_with_metrics(requests_df, tmp_path / "passed")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/passed")
    ) == collect_sorted_rows(requests_df)
