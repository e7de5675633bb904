"""Parquet tables with exactly-once updates per streaming batch.

Spark replays a batch if the job stopped before committing it. To keep writes idempotent, output is
stored under its batch ID and published by a rename, existing output is never overwritten, and a
batch reads only what earlier batches wrote. Like Spark's checkpoints, this requires atomic renames.
"""

from __future__ import annotations

import json
import math
from collections.abc import Container, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by
from pyspark.sql.types import StructType

from tidemark.operators.joins import fits_broadcast, join_on
from tidemark.operators.search import build_pushdown_filter
from tidemark.operators.skew import (
    exceeds_task_capacity,
    get_shuffle_partitions,
    choose_task_count,
)
from tidemark.session import session_settings
from tidemark.storage import OwnedPath, SharedPath, cache_in_scope


class _BatchDirectory:
    """Manages the ``batch=<n>`` entries in a directory."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._written: dict[int, OwnedPath] = {}

    def path(self, batch_id: int) -> SharedPath:
        return self.folder / f"batch={batch_id}"

    def ids(self, before: int | None = None) -> list[int]:
        return [
            n for n in self.folder.numbers("batch=") if before is None or n < before
        ]

    def stage(self) -> OwnedPath:
        """Return a staging path that is hidden from readers of the directory."""
        return OwnedPath.inside(self.folder, "_staged")

    def publish(self, staging_path: OwnedPath, batch_id: int) -> None:
        if not self.path(batch_id).exists():
            self._written[batch_id] = staging_path.publish_as(self.path(batch_id))

    def expire(self, keep: Container[int]) -> None:
        """Delete this run's entries that are not in ``keep``. Earlier runs' entries are retained."""
        for batch_id in [n for n in self._written if n not in keep]:
            self._written.pop(batch_id).remove()


class _ParquetTable:
    """A directory of Parquet files with an explicit schema."""

    def __init__(self, folder: SharedPath, schema: str | StructType):
        self.folder = folder.make_folder()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = self.schema.toNullable()
        self.columns = self.schema.fieldNames()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader for the table schema plus the ``batch`` partition column."""
        return spark.read.schema(StructType(list(self.schema)).add("batch", "long"))

    def _read_batches(
        self,
        batch_dir: _BatchDirectory,
        batch_ids: Sequence[int],
        spark: SparkSession | None = None,
    ) -> DataFrame:
        """Read the given batches. Pass ``spark`` to stay within a micro-batch's own session."""
        spark = spark or self.folder.spark
        if not batch_ids:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return (
                spark.range(0).select(*null_columns, col("id").alias("batch")).limit(0)
            )
        paths = (str(batch_dir.path(n)) for n in batch_ids)
        return (
            self._reader(spark)
            .option("basePath", str(batch_dir.folder))
            .parquet(*paths)
        )

    def _write_batch(
        self, batch_dir: _BatchDirectory, df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write a batch and return the stored rows. On replay, the original rows are retained."""
        with batch_dir.stage() as staging_path:
            df.to(self.schema).write.parquet(str(staging_path))
            batch_dir.publish(staging_path, batch_id)
        return df.sparkSession.read.schema(self.schema).parquet(
            str(batch_dir.path(batch_id))
        )


class AppendTable(_ParquetTable):
    """An append-only table, optionally partitioned by the ``split_by`` column.

    External tools can read it as a standard partitioned Parquet dataset.
    """

    def __init__(
        self, folder: SharedPath, schema: str | StructType, split_by: str | None = None
    ):
        super().__init__(folder, schema)
        self.split_by = split_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.to(self.schema).write
        with OwnedPath.inside(self.folder, "_staged") as staging_path:
            if self.split_by is None:
                writer.parquet(str(staging_path))
                moves = [(staging_path, self.folder)]
            else:
                writer.partitionBy(self.split_by).parquet(str(staging_path))
                partition_names = staging_path.names(f"{self.split_by}=")
                moves = [
                    (staging_path / name, self.folder / name)
                    for name in partition_names
                ]
            for source_path, target_dir in moves:
                target_path = target_dir / f"batch={batch_id}"
                if not target_path.exists():
                    source_path.move_to(target_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those appended by batches earlier than ``before``."""
        df = self._reader(self.folder.spark).parquet(str(self.folder))
        if before is not None:
            df = df.filter(col("batch") < before)
        return df.select(*self.columns)

    def appended(self, batch_id: int) -> DataFrame:
        """Return the rows appended by a batch. Only valid for tables without ``split_by``."""
        return self._read_batches(_BatchDirectory(self.folder), [batch_id]).drop(
            "batch"
        )


class SnapshotTable(_ParquetTable):
    """A table that is fully replaced on each write. Readers see the latest complete version."""

    def __init__(self, folder: SharedPath, schema: str | StructType):
        super().__init__(folder, schema)
        self._versions = _BatchDirectory(folder)

    def exists(self, batch_id: int | None = None) -> bool:
        """Return whether a version exists for ``batch_id``, or any version if it is omitted."""
        return any(batch_id in (None, version) for version in self._versions.ids())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Publish and return a snapshot as version ``batch_id`` (by default, the next version)."""
        previous_version = max(self._versions.ids(batch_id), default=-1)
        version = previous_version + 1 if batch_id is None else batch_id
        snapshot_df = self._write_batch(self._versions, df, version)
        self._versions.expire(keep=(previous_version, version))
        return snapshot_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest version (earlier than ``before``, if given), or an empty DataFrame."""
        return self._read_batches(self._versions, self._versions.ids(before)[-1:]).drop(
            "batch"
        )


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    ``changes/batch=<n>`` is the change feed for consumers. It is retained in full, or for at least
    ``feed_batches`` batches if that is set. Reads take each key from the latest layer containing it.
    Every ``fan_in`` layers are compacted into one, stored alongside the feed, and compacted layers
    are compacted again in the same way. Read and write amplification therefore grow only
    logarithmically.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str | StructType,
        keys: Sequence[str],
        fan_in: int = 10,
        feed_batches: int | None = None,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.values = [column for column in self.columns if column not in keys]
        self._fan_in = fan_in
        self._feed_batches = feed_batches
        self._changes = _BatchDirectory(folder / "changes")
        self._merged = _BatchDirectory(folder / f"merged_by_{fan_in}")

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` and return the stored rows. Keys must be unique within ``df``."""
        changes_df = self._write_layer(self._changes, df, batch_id)
        if (span := self._span(batch_id)) > 1:
            compacted_df = self._current(
                *self._history(batch_id + 1, after=batch_id - span)
            )
            self._write_layer(self._merged, compacted_df, batch_id)
            # Retain the input layers until the next compaction, as readers may still be using them.
            compacted_ids, change_ids = self._layers(before=batch_id)
            self._merged.expire(keep=[*compacted_ids, batch_id])
            if self._feed_batches is not None:
                retained_ids = range(batch_id - self._feed_batches, batch_id + 1)
                self._changes.expire(keep={*change_ids, *retained_ids})
        return changes_df

    def add(self, increments_df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``increments_df`` to the stored values by key. Nulls are ignored, as in SQL ``SUM``."""
        history_df, num_layers = self._history(
            batch_id, spark=increments_df.sparkSession
        )
        if not num_layers:
            return self.upsert(increments_df, batch_id)
        increments_df = cache_in_scope(increments_df.select(*self.columns))
        spark_conf = {}
        if not fits_broadcast(history_df) and exceeds_task_capacity(increments_df):
            # Size the shuffle for the table, which keeps growing while batch size is bounded.
            num_partitions = max(
                _estimate_task_count(history_df), get_shuffle_partitions(history_df)
            )
            spark_conf["spark.sql.shuffle.partitions"] = str(num_partitions)
        with session_settings(increments_df.sparkSession, spark_conf):
            combined_df = increments_df.unionByName(
                self.lookup(increments_df.select(*self.keys), batch_id)
            )
            totals_df = combined_df.groupBy(*self.keys).agg(
                *(F.sum(c).alias(c) for c in self.values)
            )
            return self.upsert(totals_df, batch_id)

    def changed(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a batch."""
        return self._read_batches(self._changes, [batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table as it was just before batch ``before``."""
        return self._current(*self._history(before))

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Return the latest rows matching ``keys_df``, or None if no earlier batch was written.

        ``keys_df`` may contain all key columns or a prefix of them. If it has no columns, all rows
        match. Files are sorted by the first key, so for large tables predicate pushdown reads only
        the Parquet pages containing the requested values.
        """
        history_df, num_layers = self._history(before, spark=keys_df.sparkSession)
        if not num_layers:
            return None
        if keys_df.columns:
            if not fits_broadcast(history_df):
                keys_df = cache_in_scope(keys_df)
                history_df = history_df.filter(
                    build_pushdown_filter(keys_df, self.keys[0])
                )
            history_df = join_on(history_df, keys_df, keys_df.columns, "left_semi")
        return self._newest(history_df, num_layers)

    def _write_layer(
        self, batch_dir: _BatchDirectory, df: DataFrame, batch_id: int
    ) -> DataFrame:
        sorted_df = df.sortWithinPartitions(self.keys[0]) if self.keys else df
        return self._write_batch(batch_dir, sorted_df, batch_id)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by a compacted layer ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _layers(
        self, before: int | None, after: int = -1
    ) -> tuple[list[int], list[int]]:
        """Return the compacted and change layer IDs covering each batch in range exactly once.

        Both ``after`` and ``before`` are exclusive.
        """
        all_compacted_ids = set(self._merged.ids(before))
        compacted_ids = []
        change_ids = []
        max_uncovered_id = math.inf
        for layer_id in sorted(
            {*all_compacted_ids, *self._changes.ids(before)}, reverse=True
        ):
            if after < layer_id <= max_uncovered_id and layer_id in all_compacted_ids:
                compacted_ids.append(layer_id)
                max_uncovered_id = layer_id - self._span(layer_id)
            elif after < layer_id <= max_uncovered_id:
                change_ids.append(layer_id)
        return compacted_ids, change_ids

    def _history(
        self, before: int | None, after: int = -1, spark: SparkSession | None = None
    ) -> tuple[DataFrame, int]:
        """Return the union of the layers selected by ``_layers``, and the number of layers."""
        compacted_ids, change_ids = self._layers(before, after)
        history_df = self._read_batches(self._changes, change_ids, spark)
        if compacted_ids:
            history_df = history_df.unionByName(
                self._read_batches(self._merged, compacted_ids, spark)
            )
        return history_df, len(compacted_ids) + len(change_ids)

    def _current(self, df: DataFrame, num_layers: int) -> DataFrame:
        """Return the latest row for each key across complete layers of any size.

        For large layers, only rows whose first key falls within another layer's min/max range are
        shuffled. Few rows overlap when that key is time-based.
        """
        if num_layers < 2 or not self.keys or fits_broadcast(df):
            return self._newest(df, num_layers)
        first_key = col(self.keys[0])
        key_ranges_df = broadcast(
            df.groupBy("batch")
            .agg(F.min(first_key), F.max(first_key))
            .toDF("_layer", "_low", "_high")
        )
        is_in_range = first_key.isNull() | first_key.between(col("_low"), col("_high"))
        overlaps_other_layer = is_in_range & (col("batch") != col("_layer"))
        overlapping_df, disjoint_df = (
            df.join(key_ranges_df, overlaps_other_layer, how)
            for how in ("left_semi", "left_anti")
        )
        latest_df = self._newest(
            overlapping_df, num_layers, _estimate_task_count(overlapping_df)
        )
        return disjoint_df.select(*self.columns).unionByName(latest_df)

    def _newest(
        self, df: DataFrame, num_layers: int, num_partitions: int | None = None
    ) -> DataFrame:
        if num_layers > 1:
            # Each key appears in few layers, so map-side aggregation would not shrink the shuffle.
            if num_partitions:
                df = df.repartition(num_partitions, *self.keys)
            elif self.keys:
                df = df.repartition(*self.keys)
            latest_values = (
                max_by(column, "batch").alias(column) for column in self.values
            )
            df = df.groupBy(*self.keys).agg(F.max("batch"), *latest_values)
        return df.select(*self.columns)


def _estimate_task_count(df: DataFrame) -> int:
    return choose_task_count(df.count(), get_shuffle_partitions(df))


class BatchMetadataStore:
    """Persists small JSON values, such as counters, for later batches to read."""

    def __init__(self, folder: SharedPath, initial: Any = None):
        self._saved = _BatchDirectory(folder)
        self._initial = initial

    def before(self, batch_id: int) -> Any:
        previous_ids = self._saved.ids(batch_id)
        return self._read(previous_ids[-1]) if previous_ids else self._initial

    def save(self, value: Any, batch_id: int) -> Any:
        """Save ``value`` and return the stored value. On replay, the original value is retained."""
        with self._saved.stage() as staging_path:
            staging_path.write_text(json.dumps(value))
            self._saved.publish(staging_path, batch_id)
        self._saved.expire(keep=self._saved.ids()[-2:])
        return self._read(batch_id)

    def _read(self, batch_id: int) -> Any:
        return json.loads(self._saved.path(batch_id).read_text())
