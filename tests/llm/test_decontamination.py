"""Tests for benchmark contamination detection, using synthetic benchmark items."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    make_dirty_df,
    generate_words,
)
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.decontamination import find_best_match, find_leaks, flag_contaminated

ITEMS_SCHEMA = "item_id long, text string"


def reference_best_match(pattern, text):
    """Return the minimum edit distance to any substring and the earliest end offset achieving it.

    Computes the full dynamic programming table.
    """
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


def test_finds_exactly_the_matches_within_max_edit_distance_across_shards(spark):
    rng = random.Random(0)
    vocabulary = "a b c d".split()
    items = [rng.choices(vocabulary, k=rng.randint(8, 22)) for _ in range(14)]
    texts = []
    for _ in range(60):
        mutated_item = list(rng.choice(items))
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(mutated_item))
            inserted = rng.choices("ax", k=rng.randint(0, 1))
            mutated_item[position : position + rng.randint(0, 1)] = inserted
        prefix = rng.choices(vocabulary, k=rng.randint(0, 30))
        texts.append(prefix + mutated_item + ["a"] * len(texts))
    items_df = create_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    leaks_df = find_leaks(
        create_documents_df(spark, map(" ".join, texts)), items_df, shard_bytes=200
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "distance") == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_best_match(item, text)[0]) <= len(item) // 5
    ]


def test_locates_match_ignoring_case_and_punctuation(spark):
    item = generate_words("item", 12)
    uppercase_item = ", ".join(item).upper()
    docs = create_documents_df(
        spark, [f"Héllo: {uppercase_item}! And again {uppercase_item}"]
    )
    leaks_df = find_leaks(docs, create_df(spark, [(7, " ".join(item))], ITEMS_SCHEMA))
    assert collect_sorted_rows(leaks_df) == [(0, 7, 0, 7, 7 + len(uppercase_item))]


def test_short_items_require_exact_match_and_items_without_words_are_logged(
    spark, caplog
):
    items_df = create_df(
        spark, [(1, "a b c d e f g"), (2, "z"), (3, "?!"), (4, None)], ITEMS_SCHEMA
    )
    docs = create_documents_df(
        spark, ["x A b, c d e f g? y", "a b c x e f g", "a b c", "d e f g", "zz z"]
    )
    assert collect_sorted_rows(find_leaks(docs, items_df)) == [
        (0, 1, 0, 2, 16),
        (4, 2, 0, 3, 4),
    ]
    assert "skipped 2 benchmark items" in caplog.text


def test_handles_edge_case_documents_and_items(spark):
    item = generate_prose("item", 3)
    items = [
        (1, item),
        (2, item),
        (2, generate_prose("second", 3)),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    texts = [
        None,
        "",
        "too short",
        item[:100],
        item[100:],
        f"{generate_prose(0, 20_000)} {item}",
    ]
    docs = make_dirty_df(
        create_documents_df(spark, texts), "doc_id", "item_id", "contaminated"
    )
    flagged_df = flag_contaminated(
        docs, make_dirty_df(create_df(spark, items, ITEMS_SCHEMA), "item_id", "doc_id")
    )
    clean_rows = [(doc_id, False, [], None) for doc_id in (0, 1, 3, 4)]
    assert sorted(flagged_df.collect()) == sorted(
        [*clean_rows, (2, True, [5], 0), (5, True, [1, 2], 0)]
    )


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_df(spark, [(1, generate_prose(0, 2))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_documents_df(spark, [generate_prose(0, 2)]),
            create_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 0
    )
