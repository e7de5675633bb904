"""Base class and runners for restartable streaming jobs."""

from __future__ import annotations

import signal
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.storage import SharedPath, pin_or_validate_settings, temporary_tables

_POLL_SECONDS = 0.05

# A lookup table joined to each micro-batch. A DataFrame is fixed to the files listed when it was
# read; a callable is invoked for every batch, so it picks up new files.
Lookup = DataFrame | Callable[[], DataFrame]


def resolve_lookup(table: Lookup) -> DataFrame:
    """Return the lookup DataFrame for the current batch."""
    return table if isinstance(table, DataFrame) else table()


class _QueryRunner:
    """Manages one run of a job's streaming query, stopping it only between batches."""

    def __init__(self):
        self.query: StreamingQuery | None = None
        self.has_begun = threading.Event()
        self._is_stopping = self._has_failed = False
        self._busy = threading.Lock()
        self._batch_thread: int | None = None

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Defer stopping the query until the block exits."""
        with self._busy:
            self.end_if_stopping()
            self._batch_thread = threading.get_ident()
            self.has_begun.set()
            try:
                yield
            except Exception as error:
                self._has_failed = not isinstance(error, InterruptedError)
                raise
            finally:
                self._batch_thread = None

    def end_if_stopping(self) -> None:
        """Raise if a stop was requested; only an error keeps Spark from committing the batch."""
        if self._is_stopping:
            raise InterruptedError("the job was asked to stop")

    def stop(self) -> None:
        self._is_stopping = True
        if self._batch_thread == threading.get_ident():
            # Stop from another thread, since a batch waiting for itself would deadlock.
            threading.Thread(target=self.stop).start()
        elif self.query:
            with self._busy:
                pass
            self.query.stop()

    def is_active(self) -> bool:
        if self.query is None or self.query.isActive:
            return self.query is not None
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if self._has_failed or not self._is_stopping:
                raise
        return False


class StreamJob(ABC):
    """Base class for a streaming job with its checkpoint, state and output in one directory.

    A new instance on the same directory resumes where the previous one stopped. ``settings`` are
    the parameters that the stored state depends on; restarting with different values raises.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, **settings: object
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.checkpoint = self.folder / "checkpoint"
        self._run = _QueryRunner()
        if settings:
            pin_or_validate_settings(self.folder, settings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be retried after a failure."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"10 seconds"``.

        Without an interval, the query processes all available data and then stops.
        """
        started_marker = self.folder / "started"
        if started_marker.exists() and not self.checkpoint.exists():
            # Batch IDs would restart at 0 and be mistaken for batches that were already written.
            raise ValueError(
                f"{self.folder} has lost its checkpoint; start in a new folder"
            )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.checkpoint))
            .foreachBatch(self._run_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        self.checkpoint.make_folder()
        started_marker.create_marker()
        self._run = runner = _QueryRunner()
        runner.query = writer.start()
        return runner.query

    def stop(self) -> None:
        """Stop the query gracefully, letting the current batch finish and starting no new one."""
        self._run.stop()

    def is_running(self) -> bool:
        """Return whether the query is active, or raise its error if it has failed."""
        return self._run.is_active()

    def wait_for_batch(self) -> None:
        """Block until the current run begins its first batch or terminates without one."""
        while not self._run.has_begun.wait(_POLL_SECONDS) and self.is_running():
            pass

    def catch_up(self) -> None:
        """Block until the running job has processed all available data."""
        self._run.query.processAllAvailable()

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Start the job and await termination, raising any query failure."""
        run_jobs_concurrently(stream, self, every=every)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._run.batch(), temporary_tables():
            self._handle(batch, batch_id)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


@contextmanager
def side_by_side(
    streams: Mapping[StreamJob, DataFrame], every: str | None = None
) -> Iterator[None]:
    """Run each job concurrently on its stream, and await all of them when the block exits.

    A job can be stopped and restarted inside the block without affecting the others. If one fails,
    the others are stopped and its error is raised. Ctrl-C and SIGTERM stop all jobs gracefully and
    then raise ``KeyboardInterrupt``.
    """
    with _defer_shutdown_signals() as received_signals, ExitStack() as stack:
        for job, stream in streams.items():
            job.start(stream, every)
            stack.callback(job.stop)
        yield
        while not received_signals and [job for job in streams if job.is_running()]:
            time.sleep(_POLL_SECONDS)
    if received_signals:
        raise KeyboardInterrupt


def run_jobs_concurrently(
    stream: DataFrame, *jobs: StreamJob, every: str | None = None
) -> None:
    """Run each job independently on the full stream, and await them as ``side_by_side`` does."""
    with side_by_side(dict.fromkeys(jobs, stream), every):
        pass


@contextmanager
def _defer_shutdown_signals() -> Iterator[list[int]]:
    """Record and defer the first SIGINT or SIGTERM, so that the running batch is not cancelled."""
    received_signals, previous_handlers = [], {}

    def restore_handlers() -> None:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)

    def record_signal(signum: int, _frame) -> None:
        received_signals.append(signum)
        restore_handlers()

    if threading.current_thread() is threading.main_thread():
        previous_handlers.update(
            {
                sig: signal.signal(sig, record_signal)
                for sig in (signal.SIGINT, signal.SIGTERM)
            }
        )
    try:
        yield received_signals
    finally:
        restore_handlers()
