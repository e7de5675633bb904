"""Tests for the line-level suffix array and the removal of repeated line runs."""

import random
from os.path import commonprefix

import duckdb

from tests.llm.support import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_prose,
    make_dirty_df,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
)
from tidemark.llm.expected_sql import LINE_DEDUP
from tidemark.llm.line_dedup import remove_repeated_lines, shared_segments
from tidemark.llm.line_suffixes import suffix_array
from tidemark.session import session_settings


def random_texts(seed, lines, count, max_lines):
    rng = random.Random(seed)
    return [
        "\n".join(rng.choices(lines, k=rng.randint(1, max_lines))) for _ in range(count)
    ]


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    texts = [
        *random_texts(0, "aab", 30, 15),
        "\n".join("a" * 15),
        "a\nb\nonly once\na\nb",
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        suffixes = suffix_array(
            shared_segments(create_documents_df(spark, texts), 2, 1)
        )
    rows = suffixes.orderBy("index").collect()
    line_ids = {(row.doc_id, row.pos): row.line_id for row in rows}
    suffixes = [
        [line_ids[row.doc_id, row.pos + n] for n in range(row.remaining)]
        for row in rows
    ]
    assert [row["index"] for row in rows] == list(range(1, len(rows) + 1))
    assert suffixes == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert [row.lcp for row in rows] == expected_lcp


def test_edge_case_and_long_texts_match_reference_sql(spark):
    a = "a" * 30
    b = "b" * 12
    c = "c" * 50
    p = "p" * 20
    q = "é" * 20
    long_text = "\n".join(
        f"line {n}" if n % 5 == 0 else (a, b)[n % 2] for n in range(30_000)
    )
    texts = [
        *random_texts(1, [a, f"{b} ", f"\t{b}\r", c, "d", "e", "", "  "], 150, 10),
        long_text,
    ]
    texts += [
        None,
        "",
        "\n\n",
        "x" * 200_000,
        *[f"{p}\n{q}\nr"] * 2,
        f"{p}\n\n{q}\n\nz\n{p}",
    ]
    docs = make_dirty_df(
        create_documents_df(spark, texts), "doc_id", "runs", "pos", "n_lines"
    )
    result = remove_repeated_lines(docs)
    with duckdb.connect() as conn:
        conn.register(
            "documents", create_arrow_table(list(enumerate(texts)), DOCS_SCHEMA)
        )
        expected = conn.sql(f"SELECT *, 'mine' AS runs FROM ({LINE_DEDUP})")
        assert_same_rows(result.select(*expected.columns), expected.to_arrow_table())


def test_removes_entire_runs_only_when_they_reach_min_lines(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "a\nb\nx\nc\nd",
        "y\nb\nc\nd\ne\nz\na\nb\nc",
        "k\nk\nk\nk\nk",
    ]
    result = remove_repeated_lines(
        create_documents_df(spark, texts), min_lines=3, min_chars=1
    )
    assert [
        (row.text, row.removed_runs) for row in result.orderBy("doc_id").collect()
    ] == [
        (texts[0], []),
        (texts[1], []),
        ("y\nz", [(1, 5), (6, 9)]),
        ("k", [(1, 5)]),
    ]


def test_removes_short_lines_only_within_a_longer_duplicate(spark):
    passage = "\n".join(
        ["A line that is long enough to count.", "And a second one.", "Yes.", "No."]
    )
    texts = [passage, f"New.\n{passage}", "Well?\nYes.\nNo."]
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == [(0, passage), (1, "New."), (2, texts[2])]


def test_removes_duplicate_single_line_passage_regardless_of_context(spark):
    passage = generate_prose("passage", 7, length=8)
    texts = [f"One.\n{passage}\nTwo.\nYes.", f"Three.\n{passage}\nFour.\nYes.", passage]
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == [(0, texts[0]), (1, "Three.\nFour.\nYes."), (2, "")]


def test_removes_entire_duplicate_when_its_first_line_also_occurs_alone(spark):
    first = generate_prose("first", 2)
    second = generate_prose("second", 2)
    texts = [
        *[f"{first}\nYes."] * 2,
        *[f"{first}\n\n{second}\nNo."] * 2,
        f"{second}\nEnd.",
    ]
    actual = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == [
        (0, texts[0]),
        (1, ""),
        (2, f"\n{second}\nNo."),
        (3, ""),
        (4, "End."),
    ]


def test_large_edit_set_uses_shuffled_hash_join_without_sort(spark):
    footer = generate_prose("footer", 2)
    texts = [f"Page {n}.\n{footer}" for n in range(2000)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        result = remove_repeated_lines(create_documents_df(spark, texts))
        assert "ShuffledHashJoin" in get_executed_plan(
            result
        ) and "Sort" not in get_executed_plan(result)
        actual = collect_sorted_rows(result, "doc_id", "text")
    assert actual == [(0, texts[0]), *((n, f"Page {n}.") for n in range(1, 2000))]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0
