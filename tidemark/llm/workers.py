"""Helpers for running NumPy kernels on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tidemark
from tidemark.llm.arrays import run_starts
from tidemark.storage import OwnedPath, get_scratch_root

# Kernels allocate several 8-byte values per byte of text; at this size they fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

# Spark sends batches of up to 64 MB, and both the JVM and the Python worker retain that memory.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

Kernel = Callable[[pa.RecordBatch], Sequence]

_sessions_with_package: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, kernel: Kernel, schema: str, batch_size: int = 4096
) -> DataFrame:
    """Apply ``kernel``, which returns the columns of ``schema``, to row-limited batches."""

    def rebatch(batches):
        for batch in batches:
            yield from (
                batch.slice(start, batch_size)
                for start in range(0, len(batch), batch_size)
            )

    return _apply_kernel(df, rebatch, kernel, schema)


def map_texts(
    df: DataFrame,
    kernel: Kernel,
    schema: str | StructType,
    column: str = "text",
    size: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches of whole rows totaling about ``size`` bytes of ``column``."""

    def rebatch(batches):
        for batch in batches:
            lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
            starts = run_starts(np.cumsum(lengths + 1) // size)
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return _apply_kernel(df, rebatch, kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, batch_size: int = 4096
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by their integer ``key``.

    Each batch has about ``batch_size`` rows, so unlike ``applyInArrow``, one call processes many
    small groups. The caller is responsible for bounding the group size.
    """

    def rebatch(batches):
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
                last_group_start = run_starts(combined[key].to_numpy())[-1]
                pending = [combined[last_group_start:]]
                if last_group_start:
                    yield combined[:last_group_start]
        yield from pending

    return _apply_kernel(
        df.repartition(key).sortWithinPartitions(key), rebatch, kernel, schema
    )


def _apply_kernel(
    df: DataFrame, rebatch: Callable, kernel: Kernel, schema: str | StructType
) -> DataFrame:
    spark = df.sparkSession
    _ship_package(spark)
    # The result is evaluated lazily, so the limit must remain set on the session.
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, None) or _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = df.columns
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batch.rename_columns(column_names) for batch in batches):
            yield pa.record_batch(list(kernel(batch)), schema=arrow_schema)
        # Workers are reused and would otherwise retain the peak memory of every kernel they run.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Use positional names, since Spark would parse a dot in a column name as struct field access.
    return df.toDF(*(f"c{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, spark_schema
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(tidemark.__file__).parent
    if spark.sparkContext in _sessions_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = OwnedPath(
        spark, get_scratch_root(spark) / f"library-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    zip_path.remove_at_exit()
    spark.sparkContext.addPyFile(str(zip_path))
    _sessions_with_package.add(spark.sparkContext)


def numbers(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert the given columns, which must not contain nulls, to NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls as empty byte strings."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def to_strings(column: pa.Array, errors: str = "surrogateescape") -> list[str]:
    """Decode each text, with nulls as empty strings. Spark does not guarantee valid UTF-8."""
    return [text.decode(errors=errors) for text in to_byte_strings(column)]
