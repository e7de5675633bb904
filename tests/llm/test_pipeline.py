"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_prose, make_dirty_df
from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tidemark.llm.__main__ import main
from tidemark.llm.tables import SCHEMAS, read_corpus_table, materialize_table
from tidemark.session import session_settings
from tidemark.storage import get_scratch_root


def write_tables(spark, data_dir, texts=(), labels=(), benchmark=()):
    docs = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    benchmark_item = generate_prose("item", 3)
    footer = f"\n{generate_prose('first', 1)}\n{generate_prose('second', 1)}"
    clean_texts = [generate_prose(n, 5 + 6 * n) for n in range(40)]
    low_quality_texts = [
        generate_prose(-n, 5 + 6 * n).upper().replace(" ", "!! ") for n in range(40)
    ]
    injected_texts = [
        generate_prose("a", 20) + footer,
        generate_prose("b", 20) + footer,
        clean_texts[39] + " Tiny addition.",
        f"{generate_prose('c', 20)} {benchmark_item}",
    ]
    labels = [(n, int(n < 40), 0) for n in range(80) if n % 4] + [
        (84, 1, 0),
        (85, 1, 0),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_texts, *low_quality_texts, *injected_texts, None, ""],
        labels,
        [(1, benchmark_item)],
    )
    docs = make_dirty_df(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "kept", "n_lines"
    )

    columns, remaining_ids, dropped_by_stage = docs.columns, set(range(86)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, data_dir))
        assert docs.columns == columns
        dropped_by_stage.append(
            remaining_ids
            - {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(40, 80)), set(), {82, 85}, {83}]
    assert collect_sorted_rows(
        docs.filter("doc_id in (80, 81)"), "doc_id", "text", "n_chars", "kept"
    ) == [
        (80, injected_texts[0], len(injected_texts[0]), "mine"),
        (81, generate_prose("b", 20), len(generate_prose("b", 20)), "mine"),
    ]
    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in sorted(remaining_ids)
    ]


def test_deduplicates_long_line_shared_across_documents(spark, tmp_path):
    passage = generate_prose("passage", 7, length=8)
    texts = [
        f"{generate_prose(f'above {n}', 5)}\n{passage}\n{generate_prose(f'below {n}', 5)}"
        for n in range(3)
    ]
    result = corpus_pipeline.dedup_lines(
        spark, create_documents_df(spark, texts), str(tmp_path)
    )
    expected_texts = [
        texts[0],
        *(text.replace(f"{passage}\n", "") for text in texts[1:]),
    ]
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate(expected_texts)
    )


def test_line_dedup_stage_joins_large_edit_set_without_broadcast_or_sort(
    spark, tmp_path
):
    footer = generate_prose("footer", 2)
    docs = create_documents_df(spark, [f"Page {n:04}.\n{footer}" for n in range(2000)])
    docs = docs.selectExpr("*", "length(text) as n_chars")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        result = corpus_pipeline.dedup_lines(spark, docs, str(tmp_path))
        assert "ShuffledHashJoin" in get_executed_plan(
            result
        ) and "Sort" not in get_executed_plan(result)
        assert collect_sorted_rows(result, "n_chars") == [
            *[(10,)] * 1999,
            (11 + len(footer),),
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    texts = [None, "", generate_prose("long", 20_000), "A tie.", "A tie."]
    labels = [(2, 1, 0), (3, None, None), (None, 0, 1)]
    data_dir = write_tables(
        spark, tmp_path, texts, labels, [(None, "no id"), (1, None)]
    )
    conflicting_columns = [
        "others",
        "c0",
        "a.b",
        "score",
        "runs",
        "fingerprint",
        "item_id",
        "length",
    ]
    docs = make_dirty_df(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", *conflicting_columns
    )
    result = materialize_table(stage(spark, docs, data_dir))
    if name == "best_fit_packing":
        assert collect_sorted_rows(result.filter("piece = 0"), "doc_id") == [
            *zip(range(5))
        ]
    else:
        expected_ids = [0, 2, 3] if name == "simhash_near_dedup" else range(5)
        expected = docs.filter(docs["doc_id"].isin(*expected_ids)).distinct()
        assert result.columns == docs.columns
        assert sorted(result.collect()) == sorted(expected.collect())


def test_cli_writes_output_and_cleans_up_scratch_tables(spark, small_dir, tmp_path):
    main(["benchmark-leaks", "--data", small_dir, "--out", f"{tmp_path}/leaks"])
    documents = read_corpus_table(spark, small_dir, "documents")
    assert spark.read.parquet(f"{tmp_path}/leaks").count() == documents.count()
    assert get_scratch_root(spark).names("table-") == []


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert packed_df.count() == 0 and {"sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
