"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one
piece unchanged. Documents are scanned for exact pieces, and the region around each hit is verified
with Myers' bit-parallel edit distance (1999). Documents are scanned in place and never shuffled.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.llm.arrays import (
    RollingHash,
    merge_spans,
    offsets,
    concat_ranges,
    run_starts,
)
from tidemark.llm.tables import materialize_table, get_texts_by_id
from tidemark.llm.words import Tokens
from tidemark.llm.workers import map_texts, to_strings
from tidemark.storage import tidies_up

_log = logging.getLogger(__name__)

SHARD_BYTES = 32 << 20

_FILTER_BITS = 22
_ITEMS_PER_BATCH = 128
_LEAK_SCHEMA = "doc_id long, item_id long, distance int, start long, end long"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Texts are compared as word sequences, ignoring case and punctuation. A match allows word
    insertions, deletions and substitutions up to ``error_rate`` times the item's word count,
    rounded down. ``distance`` is the minimum edit distance, and ``start`` and ``end`` are the
    character offsets of the match. Ties go to the earliest end, then the shortest match.

    Items with fewer than ``min_words`` words must match exactly, since allowing edits would cause
    false positives. Only items with no words, including null text, are skipped; their count is
    logged.

    Items are broadcast in shards of about ``shard_bytes``, with one document scan per shard. Null
    or empty documents match nothing. Rows with a null id are dropped, documents are deduplicated by
    id, and items that share an id report their best match. Other columns are ignored, and empty
    input on either side returns no rows.
    """
    return _compute_leaks(
        get_texts_by_id(docs), items, error_rate, min_words, shard_bytes
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2, min_words: int = 8
) -> DataFrame:
    """Aggregate ``find_leaks`` per document: ``contaminated``, ``item_ids``, ``min_distance``."""
    texts = get_texts_by_id(docs)
    leaks_by_doc = (
        _compute_leaks(texts, items, error_rate, min_words, SHARD_BYTES)
        .groupBy("doc_id")
        .agg(
            collect_list("item_id").alias("ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    return texts.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        col("ids").isNotNull().alias("contaminated"),
        coalesce(sort_array("ids"), array()).alias("item_ids"),
        "min_distance",
    )


@tidies_up
def _compute_leaks(
    texts: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_words: int,
    shard_bytes: int,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate lies in [0, 1), and min_words is positive")
    items = items.select(col("item_id").cast("long"), "text").fillna({"text": ""})
    items, skipped_counts = materialize_table(items.dropna().distinct()), []
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        piece_index = _PieceIndex(shard_items.toArrow(), error_rate, min_words)
        skipped_counts.append(piece_index.skipped)
        broadcast_index = texts.sparkSession.sparkContext.broadcast(piece_index)
        shard_matches = materialize_table(
            map_texts(
                texts, lambda batch: broadcast_index.value.search(batch), _LEAK_SCHEMA
            )
        )
        broadcast_index.unpersist()
        return shard_matches

    matches = reduce(DataFrame.unionByName, map(search_shard, range(num_shards)))
    if any(skipped_counts):
        _log.warning("skipped %d benchmark items without any word", sum(skipped_counts))
    best_match = F.min(struct("distance", "end", -col("start"), "start")).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.distance", "best.start", "best.end")
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end of the best match of ``pattern`` within ``text``.

    Each column of the dynamic programming table is stored as two bit vectors that mark its positive
    and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        eq_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((eq_mask & vert_pos) + vert_pos) ^ vert_pos | eq_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        if distance < best_match[0]:
            best_match = (distance, end)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return best_match


class _TokenizedTexts:
    """Word tokens for a batch of texts; text ``i`` has the words ``bounds[i] : bounds[i + 1]``."""

    def __init__(self, column: pa.Array):
        self.tokens = Tokens.of(to_strings(column))
        self._places = np.flatnonzero(self.tokens.is_word)
        self.hashes, self.rows = (
            self.tokens.hashes[self._places],
            self.tokens.rows[self._places],
        )
        self.bounds = offsets(np.bincount(self.rows, minlength=len(column)))

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Return the character offsets of the words ``start : end`` within their text."""
        text_offset = self.tokens.text_starts[self.rows[start]]
        first_token = self._places[start]
        last_token = self._places[end - 1]
        return (
            self.tokens.starts[first_token] - text_offset,
            self.tokens.ends[last_token] - text_offset,
        )


class _PieceIndex:
    """Lookup index of benchmark item pieces, sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        # Tokenization uses many times the input size in memory, so process items in small batches.
        batch_starts = range(0, max(len(items), 1), _ITEMS_PER_BATCH)
        batches = (
            _TokenizedTexts(items["text"].slice(offset, _ITEMS_PER_BATCH))
            for offset in batch_starts
        )
        hashed_batches = [(words.hashes, np.diff(words.bounds)) for words in batches]
        self._words, self._sizes = map(np.concatenate, zip(*hashed_batches))
        self._ids, self._bounds = items["item_id"].to_numpy(), offsets(self._sizes)
        self._budgets = np.floor(self._sizes * error_rate + 1e-9).astype(np.int64)
        self._budgets[self._sizes < min_words] = 0
        self.skipped = np.count_nonzero(self._sizes == 0)

        piece_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(items)), piece_counts)
        piece_idx = concat_ranges(0 * piece_counts, piece_counts)
        start, end = (
            self._sizes[item_idx] * boundary // piece_counts[item_idx]
            for boundary in (piece_idx, piece_idx + 1)
        )
        hashes = RollingHash(self._words).of(
            self._bounds[item_idx] + start, self._bounds[item_idx] + end
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._starts = start[order]
        self._lengths = np.unique(end - start).tolist()
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, batch: pa.RecordBatch) -> list:
        words = _TokenizedTexts(batch["text"])
        matches = []
        for row, item, spans in self._candidates(words):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            for low, high in spans:
                text = words.hashes[low:high].tolist()
                distance, end = find_best_match(pattern, text)
                if distance <= self._budgets[item]:
                    start = end - find_best_match(pattern[::-1], text[:end][::-1])[1]
                    matches.append(
                        (row, item, distance, *words.characters(low + start, low + end))
                    )
        rows, items, *match_columns = np.array(matches, np.int64).reshape(-1, 5).T
        return [batch["doc_id"].take(rows), self._ids[items], *match_columns]

    def _hits(self, words: _TokenizedTexts) -> np.ndarray:
        """Return the word position and piece index of every piece occurrence."""
        rolling_hash = RollingHash(words.hashes)
        hits = [np.empty((2, 0), np.int64)]
        for length in self._lengths:
            hashes = rolling_hash.windows(length)
            candidates = np.flatnonzero(
                self._filter[hashes >> np.uint64(64 - _FILTER_BITS)]
            )
            first = self._hashes.searchsorted(hashes[candidates])
            counts = self._hashes.searchsorted(hashes[candidates], side="right") - first
            hits.append(
                np.stack([np.repeat(candidates, counts), concat_ranges(first, counts)])
            )
        return np.concatenate(hits, axis=1)

    def _candidates(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[int, int, Iterator]]:
        """Yield the word spans that could contain a match, for each text and item with a hit."""
        positions, pieces = self._hits(words)
        order = np.lexsort((positions, self._items[pieces]))
        positions = positions[order]
        pieces = pieces[order]
        rows = words.rows[positions]
        items = self._items[pieces]
        aligned_starts = positions - self._starts[pieces]
        max_edits = self._budgets[items]
        low = np.maximum(aligned_starts - max_edits, words.bounds[rows])
        high = np.minimum(
            aligned_starts + self._sizes[items] + max_edits, words.bounds[rows + 1]
        )
        for start, end in pairwise([*run_starts(items, rows), len(rows)]):
            yield rows[start], items[start], zip(
                *merge_spans(low[start:end], high[start:end])
            )
