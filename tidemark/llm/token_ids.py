"""Batch encoding of texts to token ids using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tidemark.llm.arrays import offsets
from tidemark.llm.workers import to_byte_strings, to_strings

# The regex that the byte-level pre-tokenizer uses to split text before merges are applied.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

# UTF-8 lead bytes of whitespace characters, plus the ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]

_FIRST_THREE_BYTE_LEAD = 0xE0
_MAX_PLAIN_WORD_LENGTH = 128


class Encoder:
    """Encodes full texts with any tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [self._ids(text) for text in to_strings(texts, errors="replace")]
        flat_ids = np.concatenate([np.empty(0, np.uint32), *ids])
        return pa.ListArray.from_arrays(
            offsets([len(text_ids) for text_ids in ids]), flat_ids
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


class ByteLevelEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster for a plain byte-level BPE.

    No token crosses the boundary before a word's leading space, so texts are split there and each
    distinct word in a batch is encoded once. Short words in alphabetic scripts are encoded in a
    single ``tiktoken`` call with the same vocabulary. The rest fall back to ``tokenizers``, because
    the two libraries differ in Unicode version and special token handling.
    """

    def __init__(
        self,
        tokenizer_json: str,
        vocabulary: dict[str, int],
        special_tokens: Sequence[str],
    ):
        super().__init__(tokenizer_json)
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        code_point_to_byte = dict(enumerate(unprintable_bytes, start=256))
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
            if token not in special_tokens
        }
        self._merger = tiktoken.Encoding(
            "corpus",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._special = special_tokens
        self._leads_word = np.ones(256, bool)
        self._leads_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        utf8_texts = [
            text.decode(errors="replace").encode() for text in to_byte_strings(texts)
        ]
        data = b"".join([*utf8_texts, b"\0\0"])
        text_offsets = offsets([len(text) for text in utf8_texts])
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = byte_values == ord(" ")
        is_boundary[:-1] &= self._leads_word[byte_values[1:]]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        starts = offsets(lengths)[:-1]
        byte_values = np.frombuffer(_concat_words(words) + b"\0", np.uint8)
        is_plain = (byte_values[starts] == ord(" ")) & self._leads_word[
            byte_values[starts + 1]
        ]
        is_plain &= (lengths > 1) & (lengths <= _MAX_PLAIN_WORD_LENGTH)
        wide_char_starts = np.flatnonzero(byte_values >= _FIRST_THREE_BYTE_LEAD)
        is_plain[starts.searchsorted(wide_char_starts, side="right") - 1] = False
        for token in self._special:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)

        text = _concat_words(words.filter(is_plain)).decode()
        ids = self._merger.encode_to_numpy(text, disallowed_special=())
        bounds = offsets(self._token_bytes[ids]).searchsorted(
            offsets(lengths[is_plain])
        )
        parts = [
            pa.ListArray.from_arrays(bounds, ids),
            super().encode(words.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)


def _concat_words(words: pa.Array) -> bytes:
    word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    return pc.binary_join(word_list, b"")[0].as_py()


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the fastest encoder that exactly matches this tokenizer, cached per process."""
    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        return Encoder(tokenizer_json)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return ByteLevelEncoder(tokenizer_json, config["model"]["vocab"], special_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with only standard pre-tokenization and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = chain(
        [
            config["normalizer"],
            pre_tokenizer["add_prefix_space"],
            not pre_tokenizer.get("use_regex", True),
        ],
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            (
                token["lstrip"],
                token["rstrip"],
                token["single_word"],
                " " in token["content"],
            )
            for token in config["added_tokens"]
        ),
    )
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == sorted(set(merge_ids))
