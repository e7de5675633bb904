"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``. Null text is treated
as empty, long text is never truncated, and among identical texts the smallest id is treated as the
original. Extra columns do not affect the result, regardless of their names or null values, and
empty input produces empty output.

    spark-submit corpus_pipeline.py --data /data/corpus --out /data/packed
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct, zeroifnull

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.packing import tokenize_and_chunk, place_pieces
from tidemark.llm.queries import grade_by_labels
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.tables import deduplicate_by_key, read_corpus_table, materialize_table
from tidemark.session import build_session
from tidemark.storage import create_scratch_path, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely to be junk or toxic than clean."""
    graded_df = grade_by_labels(
        _pack_extra_columns(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return _unpack_extra_columns(graded_df.filter("kept"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences, keeping the first occurrence, and update ``n_chars``.

    A document with all its lines removed is kept with empty text; the next stage groups the empty
    documents as duplicates.
    """
    deduped_df = _unpack_extra_columns(
        remove_repeated_lines(_pack_extra_columns(docs)), docs
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", zeroifnull(length("text")).cast("long"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates."""
    return _exclude_rejected(
        docs, simhash_groups(docs, shingle=4, radius=4).filter("doc_id != component_id")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_rejected(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, their checksum and its sequence position."""
    return place_pieces(tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    A stage's temporary tables and intermediate input are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        output_path = create_scratch_path(spark, name)
        with temporary_tables():
            docs = materialize_table(stage(spark, docs, sf_dir), output_path)
        if previous_path:
            previous_path.remove()
        previous_path = output_path
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack non-text columns into a struct to avoid name collisions with columns operators add."""
    aliases = {name: f"c{i}" for i, name in enumerate(docs.columns) if name != "text"}
    renamed_df = docs.toDF(*(aliases.get(name, name) for name in docs.columns))
    packed_df = renamed_df.select(aliases["doc_id"], "text", struct(*aliases.values()))
    return packed_df.toDF("doc_id", "text", "others")


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = [
        "text" if name == "text" else f"others.c{i}"
        for i, name in enumerate(docs.columns)
    ]
    return packed_df.select(*columns).toDF(*docs.columns)


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs, "doc_id", "text")
    rejected_ids_df = materialize_table(rejected_df.select("doc_id"))
    return docs.join(
        rejected_ids_df, docs["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    args = parser.parse_args()
    with temporary_tables():
        run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
