"""Queries that run each operator on its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size, when

from tidemark.llm.byte_dedup import remove_repeated_bytes
from tidemark.llm.decontamination import flag_contaminated
from tidemark.llm.embedding_dedup import embedding_groups
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.packing import tokenize_and_chunk, place_pieces
from tidemark.llm.quality import fit_quality_model, grade_documents
from tidemark.llm.sentence_dedup import remove_repeated_sentences
from tidemark.llm.simhash import simhash_groups
from tidemark.llm.style_tree import extract_main_text
from tidemark.llm.tables import read_corpus_table

TOXIC, JUNK, CLEAN = range(3)


def grade_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents on the scale toxic < junk < clean, and flag likely clean ones as ``kept``.

    Training grades are derived from the ``quality`` and ``toxic`` flags. Labels whose grade cannot
    be determined because of nulls are ignored.
    """
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when((col("quality") == 0) & (col("toxic") == 0), JUNK)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    model = fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_documents(docs, model, min_grade=CLEAN)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the most restrictive one."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return grade_by_labels(docs.select("doc_id", "text"), labels).drop("text")


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence spans removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_sentences(docs.select("doc_id", "text"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen lines and runs of lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text")).drop("removed_runs")


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = tokenize_and_chunk(read_corpus_table(spark, data_dir, "documents"))
    return place_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and identify the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the one to keep."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
