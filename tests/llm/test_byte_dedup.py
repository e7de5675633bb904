"""Tests for hash-based suffix sorting and byte-level substring deduplication."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, generate_prose, make_dirty_df
from tidemark.llm.byte_dedup import remove_repeated_bytes
from tidemark.llm.suffix_sort import MODULUS, sort_suffixes


def brute_force_dedup(texts, length):
    texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for doc_id, text in enumerate(texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduped_bytes


@settings(deadline=None, max_examples=60)
@given(st.text("ab\0", min_size=1, max_size=30), st.sampled_from([MODULUS, 251]))
def test_suffix_sort_is_correct_despite_hash_collisions(text, modulus):
    data, starts = text.encode(), np.arange(len(text))
    result = sort_suffixes(data, starts, len(data) - starts, starts // 19, modulus)
    assert result.order.tolist() == sorted(starts, key=lambda i: (i // 19, data[i:]))
    suffixes = [data[i:] for i in result.order]
    expected_lcp = [
        len(commonprefix(suffixes[i - 1 : i + 1])) if i % 19 else -1 for i in starts
    ]
    assert result.lcp.tolist() == expected_lcp


def test_suffix_sort_raises_on_persistent_hash_collisions():
    starts = np.arange(200)
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            random.Random(0).randbytes(200), starts, 200 - starts, 0 * starts, modulus=3
        )


@pytest.mark.parametrize(("length", "max_group"), [(13, 2048), (24, 3), (1, 2048)])
def test_dense_repeats_match_brute_force(spark, length, max_group):
    rng = random.Random(length)
    fragments = ["a", "b", "ab" * 4, "baabbbab", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(80)]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, texts), length, max_group
    )
    assert sorted(result_df.collect()) == list(brute_force_dedup(texts, length))


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    shared_passage = generate_prose("shared", 12)
    ascii_passage = generate_prose("other", 12).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_prose(i, i % 5)}{shared_passage[i:]}{generate_prose(-i, i % 3)}"
        for i in range(1, 30)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "z" * 400,
        "y" * 401,
        "ha " * 60_000,
        generate_prose(99, 3000),
    ]
    texts += [
        f"<{ascii_passage[:399]}>",
        f"[{ascii_passage[:399]}]",
        f"<{ascii_passage[300:700]}>",
        f"[{ascii_passage[300:700]}]",
    ]
    texts += [generate_prose("copy", 20)] * 3 + [
        full_text := generate_prose("cut", 9),
        full_text[:300],
        full_text[300:],
    ]
    docs = make_dirty_df(
        create_documents_df(spark, texts), "doc_id", "key", "cuts", "kept"
    )
    result_df = remove_repeated_bytes(docs, max_group=16)
    assert sorted(result_df.collect()) == list(brute_force_dedup(texts, 400))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
