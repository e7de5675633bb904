"""Vectorized tokenization of a batch of texts into hashed words and punctuation."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tidemark.llm.arrays import RollingHash, mix64, offsets

_SPACE, _SYMBOL, _LETTER, _SYLLABLE = range(4)

# Kana and Han are written without spaces, so each character counts as a word.
_CJK_RANGES = ((0x3041, 0x30FA), (0x3400, 0x9FFF), (0x20000, 0x323AF))


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lowercase_table.view("U1")
    class_table = np.where(np.char.isalnum(characters), _LETTER, _SYMBOL).astype(
        np.uint8
    )
    class_table[np.char.isspace(characters)] = _SPACE
    for first, last in _CJK_RANGES:
        class_table[first : last + 1] = _SYLLABLE
    uppercase = np.flatnonzero(np.char.isupper(characters))
    lowercase_table[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return class_table, lowercase_table


@dataclass(frozen=True)
class Tokens:
    """Tokens in a batch of texts: runs of alphanumeric (word) or other non-whitespace characters.

    ``points`` holds the code points of all texts, each text followed by a newline, and
    ``text_starts`` holds the offset of each text. The other arrays have one entry per token, with
    ``rows`` giving the index of its source text. Hashes are case-insensitive.
    """

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    is_word: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Tokens:
        class_table, lowercase_table = _build_character_tables()
        encoded = "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
        code_points = np.frombuffer(encoded, np.uint32)
        char_classes = class_table.take(code_points)
        is_run_start = char_classes == _SYLLABLE
        is_run_start[:1] = True
        is_run_start[1:] |= char_classes[1:] != char_classes[:-1]
        run_offsets = np.flatnonzero(is_run_start)
        token_runs = np.flatnonzero(char_classes[run_offsets] != _SPACE)
        starts = run_offsets[token_runs]
        ends = run_offsets[token_runs + 1]
        text_starts = offsets([len(text) + 1 for text in texts])
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        hashes = mix64(RollingHash(lowercase_table.take(code_points)).of(starts, ends))
        return cls(
            code_points,
            text_starts,
            starts,
            ends,
            rows,
            hashes,
            char_classes[starts] >= _LETTER,
        )

    def is_capital(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the character at each position is an uppercase letter."""
        return (
            _build_character_tables()[1][self.points[positions]]
            != self.points[positions]
        )
