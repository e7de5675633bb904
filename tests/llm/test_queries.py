"""Tests that run each operator with its production settings on a full sample table."""

from hashlib import sha256

import duckdb
import pytest

from tests.llm.test_byte_dedup import brute_force_dedup
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows, collect_sorted_rows
from tidemark.llm import queries
from tidemark.llm.expected_sql import LINE_DEDUP
from tidemark.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        collect_sorted_rows(
            read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.license_scan,
            "documents",
            "doc_id:bigint,license:string,terms:string",
        ),
        (
            queries.quality_grades,
            "documents",
            "doc_id:bigint,score:double,expected_grade:double",
        ),
        (
            queries.sentence_dedup,
            "documents",
            "doc_id:bigint,text:string,n_sentences:bigint",
        ),
        (
            queries.main_text,
            "pages",
            "page_id:bigint,url:string,text:string,n_chars:bigint",
        ),
        (
            queries.embedding_dedup,
            "embeddings",
            "vec_id:bigint,n_links:bigint,component_id:bigint",
        ),
    ],
)
def test_returns_one_row_per_input_row(spark, small_dir, query, table, columns):
    result = query(spark, small_dir)
    key = result.columns[0]
    assert result.schema.simpleString().startswith(f"struct<{columns}")
    assert collect_sorted_rows(result, key) == collect_sorted_rows(
        read_corpus_table(spark, small_dir, table), key
    )


def test_byte_dedup_digests_match_brute_force(spark, small_dir, texts):
    assert collect_sorted_rows(queries.byte_dedup(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (_, size, spans, kept_bytes) in zip(
            texts, brute_force_dedup(texts.values(), 400)
        )
    ]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir, texts):
    actual = dict(
        collect_sorted_rows(
            queries.simhash_dedup(spark, small_dir), "doc_id", "fingerprint"
        )
    )
    assert actual == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_line_dedup_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.register(
            "documents", read_corpus_table(spark, small_dir, "documents").toArrow()
        )
        expected = conn.sql(LINE_DEDUP).to_arrow_table()
    assert_same_rows(queries.line_dedup(spark, small_dir), expected)
