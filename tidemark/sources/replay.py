"""Replay historical data through a streaming job in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.operators.joins import estimate_size_bytes
from tidemark.operators.ordering import WindowOrdering
from tidemark.sources.files import (
    UNLIMITED_BATCH_BYTES,
    default_batch_bytes,
    file_stream,
)
from tidemark.storage import SharedPath, create_scratch_path

MIN_WAVES, MAX_WAVES = 2, 1000
MAX_FILES_PER_TASK = 8


class WavePartitioner:
    """Stages rows in directories partitioned by ``wave``, which has about ``count`` values.

    The write is a single pass, and shuffles only if the number of waves would cause small files.
    """

    def __init__(self, df: DataFrame, count: int, base_dir: SharedPath):
        self._waiting = base_dir / "waiting"
        self._landed = base_dir / "landed"
        self._spark = df.sparkSession
        self._schema = df.drop("wave").schema
        if count > MAX_FILES_PER_TASK:
            df = df.hint("rebalance", "wave")
        df.write.partitionBy("wave").parquet(str(self._waiting))
        self.numbers = self._waiting.numbers("wave=")

    def read(self, wave: int) -> DataFrame:
        """Read a staged wave that has not landed yet."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._waiting}/wave={wave}"
        )

    def land(self, wave: int) -> DataFrame:
        """Atomically move a wave to the landing directory; return a stream of all landed waves."""
        (self._waiting / f"wave={wave}").move_to(self._landed / str(wave))
        reader = file_stream(self._spark, UNLIMITED_BATCH_BYTES).schema(self._schema)
        return reader.parquet(f"{self._landed}/*")


def estimate_wave_count(history: DataFrame) -> int:
    """Estimate how many waves keep the state built by each one proportional to cluster size."""
    required_waves = math.ceil(
        estimate_size_bytes(history) / default_batch_bytes(history.sparkSession)
    )
    return min(max(required_waves, MIN_WAVES), MAX_WAVES)


def replay_in_order(
    history: DataFrame,
    order_col: str,
    consume: Callable[[DataFrame], None],
    waves: int | None = None,
) -> None:
    """Replay ``history`` in waves of ascending ``order_col``, calling ``consume`` after each.

    ``consume`` receives the same file stream on every call and resumes from its own checkpoint.
    """
    wave_count = waves or estimate_wave_count(history)
    waves_df = WindowOrdering.of(history, [order_col], blocks=wave_count).with_block(
        history, "wave"
    )
    with create_scratch_path(history.sparkSession, "replay") as scratch_dir:
        partitioner = WavePartitioner(waves_df, wave_count, scratch_dir)
        for wave in partitioner.numbers:
            consume(partitioner.land(wave))
