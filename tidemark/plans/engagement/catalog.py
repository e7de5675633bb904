"""Ingest the course catalog from three headerless CSV files."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidemark.sources.csv_files import read_csv
from tidemark.sources.tables import SCHEMAS, write_partitioned_tables
from tidemark.storage import SharedPath


class Catalog(NamedTuple):
    """The catalog tables: professor-to-course assignments, courses and videos."""

    profs: DataFrame
    courses: DataFrame
    videos: DataFrame


def read_catalog(spark: SparkSession, folder: str, multiline: bool = False) -> Catalog:
    """Read ``profs.csv``, ``courses.csv`` and ``videos.csv``, each a file or a directory of files.

    Set ``multiline`` if quoted names may contain line breaks.
    """
    paths = {name: f"{folder}/{name}.csv" for name in Catalog._fields}
    return Catalog(
        *(read_csv(spark, paths[name], SCHEMAS[name], multiline) for name in paths)
    )


def store_catalog(catalog: Catalog, folder: str | SharedPath) -> DataFrame:
    """Write each file's complete rows to a valid table and quarantine rows with any null field.

    Returns all rows read back from storage, with ``file_name`` and ``is_valid`` columns.
    """
    written_dfs = []
    for name, df in catalog._asdict().items():
        is_complete = reduce(
            operator.and_, (col(field).isNotNull() for field in df.columns)
        )
        target_table = when(col("is_valid"), "valid").otherwise("quarantine")
        written_df = write_partitioned_tables(
            df.withColumn("is_valid", is_complete), f"{folder}/{name}", target_table
        )
        written_dfs.append(written_df.select(lit(name).alias("file_name"), "*"))
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), written_dfs
    )
    return combined_df.select(*combined_df.drop("is_valid").columns, "is_valid")
