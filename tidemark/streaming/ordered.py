"""Base class for streaming jobs whose results depend on row order."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from tidemark.operators.joins import fits_broadcast, estimate_size_bytes
from tidemark.operators.search import add_search_index
from tidemark.operators.skew import profile_skew, get_shuffle_partitions
from tidemark.session import session_settings
from tidemark.sources.files import default_batch_bytes
from tidemark.sources.replay import MAX_WAVES, WavePartitioner
from tidemark.storage import (
    SharedPath,
    cache_in_scope,
    create_scratch_path,
    temporary_tables,
)
from tidemark.streaming.job import StreamJob
from tidemark.streaming.state import IdDeduplicator
from tidemark.streaming.tables import AppendTable, BatchMetadataStore

logger = logging.getLogger(__name__)

_SMALL_BATCH_TASKS = 4

# Sources without size statistics report a huge size, so cap the estimate using the row count.
_MAX_ROW_BYTES = 1024


class OrderedJob(StreamJob):
    """A streaming job that processes rows in the order of the integer column named by ``order``.

    Rows may be unordered within a micro-batch, so read files with ``UNLIMITED_BATCH_BYTES``. This
    class range-partitions any micro-batch larger than ``batch_bytes`` on the order column. Each
    range is passed to ``process`` with its own batch ID, so a stop or crash loses at most one
    range's work.

    Rows already seen in an earlier micro-batch are dropped as duplicates. Any other row at or below
    the high-water mark of earlier micro-batches is late and fails the job. If
    ``sets_stragglers_aside`` is enabled, late rows are quarantined in the ``out_of_order`` table
    instead and do not affect the results.
    """

    order = "seq"
    batch_bytes: int | None = None
    sets_stragglers_aside = False

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, **settings: object
    ):
        super().__init__(spark, folder, **settings)
        self._seen = IdDeduplicator(self.folder / "seen", self.order)
        self._ranges = BatchMetadataStore(
            self.folder / "ranges", {"first": -1, "cuts": []}
        )
        self._last_range = self.folder / "last_range"

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        size_bytes = estimate_size_bytes(batch_df)
        max_bytes = self.batch_bytes or default_batch_bytes(self.spark)
        with session_settings(batch_df.sparkSession, _get_batch_spark_conf(batch_df)):
            on_time_df = self._in_turn(
                cache_in_scope(batch_df) if size_bytes <= max_bytes else batch_df,
                batch_id,
            )
            previous_ranges = self._ranges.before(batch_id)
            first_range_id = max(
                previous_ranges["first"] + len(previous_ranges["cuts"]) + 1, batch_id
            )
            cuts = (
                self._even_cuts(batch_id, size_bytes, max_bytes)
                if size_bytes > max_bytes
                else []
            )
            if cuts := self._ranges.save(
                {"first": first_range_id, "cuts": cuts}, batch_id
            )["cuts"]:
                self._process_ranges(on_time_df, first_range_id, cuts)
            else:
                self.process(on_time_df, first_range_id)

    def _in_turn(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_late_or_duplicate = self._seen.record(batch_df, batch_id)
        if is_late_or_duplicate is None:
            return batch_df
        late_df = self._seen.unseen(batch_df.filter(is_late_or_duplicate), batch_id)
        if late_count := late_df.count():
            message = f"{late_count} rows reached {self.folder} after rows with a higher {self.order}"
            if not self.sets_stragglers_aside:
                raise ValueError(
                    f"{message}; start in a new folder, or set stragglers aside"
                )
            logger.warning("%s, and are set aside", message)
            AppendTable(self.folder / "out_of_order", batch_df.schema).append(
                late_df, batch_id
            )
        return batch_df.filter(~is_late_or_duplicate)

    def _even_cuts(self, batch_id: int, size_bytes: int, max_bytes: int) -> list[int]:
        ids_df = self._seen.ids.changed(batch_id)
        num_ranges = min(
            math.ceil(min(size_bytes, ids_df.count() * _MAX_ROW_BYTES) / max_bytes),
            MAX_WAVES,
        )
        return sorted(
            {
                cut[self.order]
                for cut in profile_skew(ids_df, (), [self.order], num_ranges).cuts
            }
        )

    def _process_ranges(
        self, df: DataFrame, first_range_id: int, cuts: list[int]
    ) -> None:
        last_completed_id = (
            int(self._last_range.read_text()) if self._last_range.exists() else -1
        )
        bucketed_df = add_search_index(df, "wave", col(self.order), cuts, LongType())
        scratch_path = create_scratch_path(self.spark, "backlog")
        partitioner = WavePartitioner(
            bucketed_df.filter(col("wave") + first_range_id > last_completed_id),
            len(cuts) + 1,
            scratch_path,
        )
        for wave in partitioner.numbers:
            self._run.end_if_stopping()
            with temporary_tables():
                self.process(
                    cache_in_scope(partitioner.read(wave)), first_range_id + wave
                )
            self._last_range.write_text(str(first_range_id + wave))


def _get_batch_spark_conf(batch_df: DataFrame) -> dict[str, str]:
    """Return Spark config overrides suited to the batch size.

    Small batches use few tasks and skip optimizations that would cost more time than they save.
    """
    if not fits_broadcast(batch_df):
        return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partitions(batch_df), _SMALL_BATCH_TASKS)
        ),
    }
