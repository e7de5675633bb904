"""Tests for tokenization, histogram-based bin packing and chunk placement."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_prose, make_dirty_df
from tidemark.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_chunk,
    place_pieces,
    plan_best_fit,
)
from tidemark.llm.token_ids import ByteLevelEncoder, encoder_for

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x85",
    "\0",
    "<|endoftext|>",
    "<",
    "'s",
    " the",
    "7",
]


@cache
def encoders(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(texts, name=DEFAULT_TOKENIZER):
    encoder, tokenizer = encoders(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def best_fit_decreasing(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_reference_tokenizer(texts):
    assert_same_ids(texts)


def test_low_code_points_and_full_vocabulary_match_reference_tokenizer():
    encoder, tokenizer = encoders()
    assert isinstance(encoder, ByteLevelEncoder)
    assert_same_ids([f"x a{c}b 1{c}2 !{c}? {c}{c} {c}" for c in map(chr, range(0x900))])
    assert_same_ids(
        [" ".join(tokenizer.decode([n]) for n in range(tokenizer.get_vocab_size()))]
    )
    assert_same_ids(["a" + " " * 50_000 + "b " + "c" * 50_000])


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(["Two  Words", "", generate_prose(0, 3)], "word_bpe_49k.json")


@given(st.lists(st.integers(1, 12), max_size=60))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    loads, ranks = Counter(), Counter()
    for slots in plan_best_fit(Counter(lengths), 12):
        assert slots.rank == ranks[slots.length]
        ranks[slots.length] += slots.count
        for slot_index in range(slots.count):
            sequence_id = slots.sequence_id + slot_index // slots.per_sequence
            assert (
                loads[sequence_id]
                == slots.offset + slot_index % slots.per_sequence * slots.length
            )
            loads[sequence_id] += slots.length
    assert sorted(loads.values()) == best_fit_decreasing(lengths, 12)


def test_packing_plan_size_does_not_grow_with_corpus_size():
    assert len(plan_best_fit({n: 10**12 // n for n in range(1, 2049)}, 2048)) < 10_000
    with pytest.raises(ValueError):
        plan_best_fit({2049: 1}, 2048)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [generate_prose(n, n % 7, length=n % 5) for n in range(90)] + [
        "same text"
    ] * 60
    texts += [None, "", " the" * 63, " the" * 64, " the" * 127, generate_prose(0, 500)]
    chunks_df = tokenize_and_chunk(
        make_dirty_df(create_documents_df(spark, texts), "doc_id", "length", "ids"),
        capacity=64,
    )
    conflicting_columns = {
        name: lit("mine") for name in ("rank", "salt", "slots", "count", "offset")
    }
    placed_df = place_pieces(chunks_df.withColumns(conflicting_columns), capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(placed_df).collect()
    }
    rows = placed_df.orderBy("doc_id", "piece").collect()
    reconstructed = [[] for _ in texts]
    for row in rows:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        assert row.rank == row.salt == row.slots == "mine"
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == [
        [*encoders()[1].encode(text or "").ids, 0] for text in texts
    ]
    loads = sorted(map(len, sequences.values()))
    assert loads == best_fit_decreasing([row.length for row in rows], 64)


def test_empty_input_returns_no_rows(spark):
    assert place_pieces(tokenize_and_chunk(create_documents_df(spark, []))).count() == 0
