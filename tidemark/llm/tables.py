"""Corpus table schemas and shared helpers to read, deduplicate, sample and materialize them."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json, xxhash64

from tidemark.session import session_settings
from tidemark.sources.tables import write_table
from tidemark.storage import SharedPath, materialize

SCHEMAS: Mapping[str, str] = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Shuffle files are as large as the corpus and are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.select(*(field.split()[0] for field in SCHEMAS[name].split(", ")))


def materialize_table(df: DataFrame, path: SharedPath | None = None) -> DataFrame:
    """Write ``df`` to ``path``, or a scratch table by default, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, path) if path else materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``content_col`` for each key.

    The duplicate check shuffles only the keys, since a well-formed table has no duplicates.
    The remaining columns break ties, so the result is deterministic across passes.
    """
    df = df.withColumn(key, col(key).cast("long")).filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    max_row = max_by(struct("*"), struct(content_col, to_json(struct("*")))).alias(
        "row"
    )
    return df.groupBy(key).agg(max_row).select("row.*")


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` deduplicated by id, with null texts as empty strings."""
    return deduplicate_by_key(
        docs.select("doc_id", "text").fillna({"text": ""}), "doc_id", "text"
    )


def sample_by_id(df: DataFrame, key: str, size: int) -> pa.Table:
    """Return up to ``size`` rows with the smallest hashes of the unique ``key``.

    Rows are prefiltered by a hash threshold; otherwise every task would send ``size`` rows.
    """
    key_hash = xxhash64(key)
    expected_rows = 2 * size + 100
    max_hash = min((expected_rows << 64) // max(df.count(), 1), (1 << 64) - 1) - (
        1 << 63
    )
    return df.filter(key_hash <= max_hash).orderBy(key_hash, key).limit(size).toArrow()
