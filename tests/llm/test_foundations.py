"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import DOCS_SCHEMA
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.arrays import RollingHash, merge_spans
from tidemark.llm.components import connected_components
from tidemark.llm.tables import deduplicate_by_key, sample_by_id
from tidemark.llm.words import Tokens
from tidemark.llm.workers import map_groups


def test_deduplicate_by_key_drops_duplicate_and_null_keys(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    deduped_df = deduplicate_by_key(
        create_df(spark, rows, DOCS_SCHEMA), "doc_id", "text"
    )
    assert collect_sorted_rows(deduped_df) == [(1, "b"), (2, None), (3, "d")]


@pytest.mark.parametrize("rows", [0, 5, 100_000])
def test_sample_by_id_selects_rows_with_smallest_hashes(spark, rows):
    df = spark.range(rows).selectExpr("id", "xxhash64(id) as luck")
    assert sample_by_id(df, "id", 10).equals(df.orderBy("luck").limit(10).toArrow())


def test_map_groups_does_not_split_groups_larger_than_batch_size(spark):
    df = spark.range(1000).selectExpr("if(id < 600, 0, id % 40 + 1) as key")
    group_sizes_df = map_groups(
        df,
        "key",
        lambda batch: np.unique(batch["key"], return_counts=True),
        "k long, n long",
        7,
    )
    assert collect_sorted_rows(group_sizes_df) == [
        (0, 600),
        *((key, 10) for key in range(1, 41)),
    ]


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merged_spans_preserve_coverage_and_do_not_overlap_or_touch(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = [
        pos
        for start, end in zip(merged_starts, merged_ends)
        for pos in range(start, end)
    ]
    assert covered == sorted(
        {pos for start, length in spans for pos in range(start, start + length)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_rolling_hash_is_position_independent():
    hashes = RollingHash(np.frombuffer(b"abcabdabc", np.uint8)).windows(3)
    assert hashes[0] == hashes[6] and len(set(hashes)) == 6


def test_tokens_are_case_insensitive_and_do_not_cross_documents():
    tokens = Tokens.of(["Été, été!!", "", "漢字 x1"])
    assert tokens.rows.tolist() == [0, 0, 0, 0, 2, 2, 2]
    assert tokens.is_word.tolist() == [True, False, True, False, True, True, True]
    assert tokens.hashes[0] == tokens.hashes[2]


def test_connected_components_handles_long_chain_and_hub_across_tasks(spark):
    edges = [(n, n + 1) for n in range(-50, 150)] + [
        (1200, n) for n in range(1000, 1100)
    ]
    edges += [(7000, 7000), (7002, 7001), (7002, 7001)]
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        create_df(spark, edges, "a long, b long"), links_per_task=60
    )
    expected = [(n, -50) for n in range(-50, 151)] + [
        (n, 1000) for n in [*range(1000, 1100), 1200]
    ]
    assert collect_sorted_rows(components_df) == [
        *expected,
        (7000, 7000),
        (7001, 7001),
        (7002, 7001),
    ]
