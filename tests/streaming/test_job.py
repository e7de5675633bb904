import os
import signal
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import StreamInputDir, create_df, measured, collect_sorted_rows
from tidemark.operators.ordering import RunningSum
from tidemark.operators.series import moving_mean_columns
from tidemark.storage import SharedPath, materialize
from tidemark.streaming.delivery import AtMostOnceLedger
from tidemark.streaming.ordered import OrderedJob
from tidemark.streaming.state import RecentRows, RunningTotals, IdDeduplicator
from tidemark.streaming.tables import AppendTable


class RunningTotalsJob(OrderedJob):
    def __init__(self, spark, folder, by=("key",)):
        super().__init__(spark, folder)
        self.output = AppendTable(self.folder / "output", "seq long, number long")
        self.totals = RunningTotals(
            self.folder / "totals", ["seq"], by, has_copies=True
        )
        self.scratch_files = []

    def process(self, batch_df, batch_id):
        materialized_df = materialize(batch_df)
        self.scratch_files += materialized_df.inputFiles()
        self.output.append(
            self.totals.advance(materialized_df, batch_id, number=RunningSum(lit(1))),
            batch_id,
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "seq long, key string")


def test_drops_duplicates_and_fails_on_out_of_order_rows(spark, tmp_path, inbox):
    job = RunningTotalsJob(spark, tmp_path / "job")
    for seqs in ([0, -5, -5], [], [0, 7]):
        job.run(inbox.land([(seq, None) for seq in seqs]))
    stream = inbox.land([(-5, None), (-3, None), (8, None)])
    with pytest.raises(StreamingQueryException, match="1 rows reached .* higher seq"):
        job.run(stream)
    assert collect_sorted_rows(job.output.read()) == [(-5, 1), (0, 2), (7, 3)]

    job.sets_stragglers_aside = True
    job.run(stream)
    assert collect_sorted_rows(job.output.read()) == [(-5, 1), (0, 2), (7, 3), (8, 4)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/out_of_order"), "seq"
    ) == [(-3,)]


def test_backlog_batch_boundaries_persist_across_stop_and_crash(spark, tmp_path, inbox):
    stream = inbox.land([(seq * 7 % 100, "a") for seq in range(100)])
    processed_batch_ids = []

    class StopThenCrashJob(RunningTotalsJob):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0]:
                self.stop()
            elif processed_batch_ids == [0, 1]:
                raise RuntimeError("crash made up for the test")

    def run_job(batch_bytes):
        job = StopThenCrashJob(spark, tmp_path / "job")
        job.batch_bytes = batch_bytes
        job.run(stream)
        return job

    input_bytes = sum(file.stat().st_size for file in tmp_path.glob("inbox/*.parquet"))
    run_job(input_bytes // 3 + 1)
    with pytest.raises(StreamingQueryException, match="crash"):
        run_job(input_bytes // 5)
    inbox.land([(100, "a")])
    assert collect_sorted_rows(run_job(None).output.read()) == [
        (seq, seq + 1) for seq in range(101)
    ]
    assert processed_batch_ids == [0, 1, 1, 2, 3]


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_job_gracefully_after_current_batch(
    spark, tmp_path, inbox, number
):
    class InterruptedJob(RunningTotalsJob):
        def process(self, batch_df, batch_id):
            os.kill(os.getpid(), number)
            time.sleep(0.2)
            super().process(batch_df, batch_id)

    job = InterruptedJob(spark, tmp_path / "job")
    original_handler = signal.getsignal(number)
    with pytest.raises(KeyboardInterrupt):
        job.run(inbox.land([(1, "a")]), every="1 second")
    assert collect_sorted_rows(job.output.read()) == [(1, 1)]
    assert not job.is_running() and signal.getsignal(number) == original_handler


@pytest.mark.usefixtures("no_broadcast")
def test_deduplicating_old_redelivery_avoids_full_state_scan(spark, tmp_path):
    deduplicator = IdDeduplicator(SharedPath(spark, tmp_path), "id")
    deduplicator.record(spark.range(0, 2_000_000, 2, numPartitions=2), 0)
    batch_df = create_df(spark, zip([4, 5, 1_999_998, 2_000_000, 2_000_000]), "id long")
    with measured(spark, tmp_path) as metrics:
        assert collect_sorted_rows(deduplicator.first_deliveries(batch_df, 1)) == [
            (5,),
            (2_000_000,),
        ]
    assert metrics["rows_read"] < 50_000


def test_batch_cleans_up_intermediate_tables(spark, tmp_path):
    job = RunningTotalsJob(spark, tmp_path / "job")
    job.run(
        StreamInputDir(spark, tmp_path / "inbox", "seq long, key string").land(
            [(1, "a")]
        )
    )
    assert job.scratch_files
    assert not any(SharedPath(spark, file).exists() for file in job.scratch_files)


def test_running_totals_without_grouping_keys(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "seq long, key string")
    job = RunningTotalsJob(spark, tmp_path / "job", by=())
    for seqs in ([], range(20), [], range(20, 40)):
        job.run(input_dir.land([(seq, str(seq)) for seq in seqs]))
    assert collect_sorted_rows(job.output.read()) == [
        (seq, seq + 1) for seq in range(40)
    ]


def test_recent_rows_without_grouping_keys_span_small_batches(spark, tmp_path):
    recent_rows = RecentRows(SharedPath(spark, tmp_path), ["seq"], [], reach=2)
    means = []
    for batch_id, seqs in enumerate([[3], [], [6], [9, 30]]):
        batch_df = create_df(spark, zip(seqs), "seq long")
        output_df = recent_rows.advance(
            batch_df, batch_id, moving_mean_columns("seq", 3)
        )
        means += collect_sorted_rows(output_df, "seq", "moving_mean")
    assert means == [(3, 3), (6, 4.5), (9, 6), (30, 15)]


def test_rejects_job_folder_with_missing_checkpoint(spark, tmp_path):
    stream = StreamInputDir(spark, tmp_path / "inbox", "seq long, key string").land(
        [(1, "a")]
    )
    job = RunningTotalsJob(spark, tmp_path / "job")
    job.run(stream)
    job.checkpoint = job.folder / "elsewhere"
    with pytest.raises(ValueError, match="lost its checkpoint"):
        job.run(stream)


def test_ledger_delivers_at_most_once_and_prunes_old_markers(spark, tmp_path):
    ledger = AtMostOnceLedger(SharedPath(spark, tmp_path))
    emitted = []
    for batch_id in [0, 1, 1, 2, 3, 3]:
        ledger.deliver(batch_id, partial(emitted.append, batch_id))
    assert emitted == [0, 1, 2, 3]
    assert ledger.folder.names("") == ["claimed-3", "finished-3"]
