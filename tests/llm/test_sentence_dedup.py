"""Tests for the removal of repeated sentence spans."""

import random

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    make_dirty_df,
    generate_words,
)
from tests.support import collect_sorted_rows
from tidemark.llm.sentence_dedup import SpanThresholds, remove_repeated_sentences


def sequential_dedup(texts, rule):
    """Yield the sentences retained from each text. Texts are given as lists of sentences."""

    def meets_thresholds(span):
        word_count = len(" ".join(span).split())
        return (
            word_count >= rule.enough_words
            or len(span) >= rule.sentences
            and word_count >= rule.min_words
        )

    seen = set()
    for text in texts:
        removed_indices = set()
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                span = tuple(text[start:end])
                if meets_thresholds(span) and not (
                    meets_thresholds(span[1:]) and meets_thresholds(span[:-1])
                ):
                    removed_indices |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
        yield [sentence for n, sentence in enumerate(text) if n not in removed_indices]


def test_random_texts_match_sequential_reference(spark):
    rng = random.Random(1)
    rule = SpanThresholds(sentences=3, min_words=8, enough_words=14)
    sentence_pool = [
        " ".join(generate_words(n, length)) + "."
        for n, length in enumerate([1, 1, 2, 3, 5, 6, 9, 15])
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(120)]
    result = remove_repeated_sentences(
        create_documents_df(spark, map(" ".join, texts)), rule
    )
    assert collect_sorted_rows(result) == [
        (
            n,
            " ".join(kept_sentences),
            len(texts[n]),
            len(texts[n]) - len(kept_sentences),
        )
        for n, kept_sentences in enumerate(sequential_dedup(texts, rule))
    ]


def test_removes_later_duplicates_and_preserves_other_text(spark):
    passage = generate_prose("passage", 7)
    long_text = generate_prose("long", 20_000)
    chinese = "春眠不觉晓处处闻啼鸟。夜来风雨声。花落知多少。"
    cases = [
        (f"Opening words. {passage}", f"Opening words. {passage}"),
        (f"Before it. {passage.upper()}\n\nAfter it.", "Before it.\n\nAfter it."),
        (passage.replace(" ", "  "), ""),
        (None, None),
        ("", ""),
        (" Yes. No. Maybe. ", " Yes. No. Maybe. "),
        (" Yes. No. Maybe. ", " Yes. No. Maybe. "),
        (f"{long_text}\n{long_text} {passage}", long_text),
        (chinese, chinese),
        (f"你好。{chinese}再见。", "你好。再见。"),
    ]
    docs = create_documents_df(spark, [text for text, _ in cases])
    result = remove_repeated_sentences(
        make_dirty_df(docs, "doc_id", "cuts", "hash", "n_removed", "a.b")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "cuts",
        "hash",
        "a.b",
        "n_sentences",
        "n_removed",
    ]
    expected = [
        (n, expected_text, "mine") for n, (_, expected_text) in enumerate(cases)
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "cuts") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(create_documents_df(spark, [])).count() == 0
