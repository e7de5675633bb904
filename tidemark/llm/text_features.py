"""Document-level feature hashing for linear models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tidemark.llm.arrays import RollingHash, mix64, run_starts
from tidemark.llm.words import Tokens

# Scale up the few rate features, all below one, to balance the hundreds of word features per text.
_RATE_SCALE = 4.0
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_SYMBOL, _SHAPE, _REPEATS, _LENGTH = range(1, 5)

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def extract_hashed_features(texts: Sequence[str], bits: int) -> SparseEntries:
    """Return a sparse feature matrix with ``2 ** bits`` columns as COO (rows, columns, values).

    The features are word presence, the rate of each punctuation mark and token shape bigram,
    the fraction of repeated word n-grams, and the bucketed text length.
    """
    tokens = Tokens.of(texts)
    word_hashes = tokens.hashes[tokens.is_word]
    word_rows = tokens.rows[tokens.is_word]
    n_tokens = np.bincount(tokens.rows, minlength=len(texts))
    n_words = np.bincount(word_rows, minlength=len(texts))
    all_rows = np.arange(len(texts))

    def hash_feature(namespace: int, values: np.ndarray) -> np.ndarray:
        return _top_bits(
            mix64(values.astype(np.uint64) + np.uint64(namespace << 56)), bits
        )

    def compute_rates(rows: np.ndarray, columns: np.ndarray) -> SparseEntries:
        rows, columns, counts = _count(rows, columns)
        return rows, columns, _RATE_SCALE * np.sqrt(counts / n_tokens[rows])

    def compute_repetition(ngram_size: int) -> SparseEntries:
        hashes = mix64(RollingHash(word_hashes).windows(ngram_size))
        within_text = word_rows[: len(hashes)] == word_rows[ngram_size - 1 :]
        rows, _, counts = _count(
            word_rows[: len(hashes)][within_text], _top_bits(hashes[within_text], 32)
        )
        fraction = np.bincount(rows, counts - 1, len(texts)) / np.maximum(n_words, 1)
        return (
            all_rows,
            hash_feature(_REPEATS, np.full(len(texts), ngram_size)),
            _RATE_SCALE * fraction,
        )

    rows, word_columns, _ = _count(word_rows, _top_bits(word_hashes, bits))
    is_symbol = ~tokens.is_word
    shapes = _encode_token_shapes(tokens)
    same_text = tokens.rows[1:] == tokens.rows[:-1]
    feature_groups = [
        (rows, word_columns, np.ones(len(rows))),
        compute_rates(
            tokens.rows[is_symbol], hash_feature(_SYMBOL, tokens.hashes[is_symbol])
        ),
        compute_rates(
            tokens.rows[1:][same_text],
            hash_feature(_SHAPE, (shapes[:-1] * 16 + shapes[1:])[same_text]),
        ),
        *(compute_repetition(ngram_size) for ngram_size in _REPEAT_NGRAM_SIZES),
        (all_rows, hash_feature(_LENGTH, np.log2(n_words + 1)), np.ones(len(texts))),
    ]
    return tuple(np.concatenate(arrays) for arrays in zip(*feature_groups))


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _count(rows: np.ndarray, columns: np.ndarray) -> SparseEntries:
    packed = np.sort(rows << 32 | columns)
    starts = run_starts(packed)
    return (
        packed[starts] >> 32,
        packed[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(packed)),
    )


def _encode_token_shapes(tokens: Tokens) -> np.ndarray:
    """Encode each token's shape in four bits.

    The bits hold the token type, its capitalization (words) or length (symbols), and whether it
    repeats the previous token.
    """
    casing = tokens.is_capital(tokens.starts) + 2 * tokens.is_capital(tokens.ends - 1)
    shapes = np.where(
        tokens.is_word, casing, 4 + np.minimum(tokens.ends - tokens.starts, 3)
    )
    shapes[1:] += 8 * ((np.diff(tokens.hashes) == 0) & (np.diff(tokens.rows) == 0))
    return shapes
