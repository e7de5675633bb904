"""Passage deduplication based on repeated spans of consecutive sentences."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct
from pyspark.sql.types import StructType

from tidemark.llm.arrays import RollingHash, is_run_start, offsets, run_bounds
from tidemark.llm.tables import (
    unique_column_name,
    deduplicate_by_key,
    materialize_table,
)
from tidemark.llm.words import Tokens
from tidemark.llm.workers import map_texts, to_strings
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

# The first set ends a sentence only when followed by whitespace; the CJK set always ends one.
_SENTENCE_TERMINATORS = ".!?…"
_CJK_SENTENCE_TERMINATORS = "。！？"


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum size at which a repeated span of sentences counts as a duplicate.

    A span needs ``sentences`` sentences and ``min_words`` words, so that a few short sentences do
    not match by chance. A span with fewer sentences qualifies if it has ``enough_words`` words.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


@tidies_up
def remove_repeated_sentences(
    docs: DataFrame, rule: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove from each ``text`` the sentences covered by a span that occurred earlier.

    Spans are the shortest runs that satisfy ``rule``, starting or ending at each sentence. They
    are compared by a 64-bit hash that ignores case and whitespace. Occurrences are ordered by
    ``doc_id``, then by position in the text, so the copy with the smallest id is retained.

    Adds ``n_sentences`` (counted before removal) and ``n_removed``. A null or empty text has no
    sentences and is unchanged; a text with every sentence removed becomes empty. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns pass through;
    existing columns with the output names are overwritten. Empty input returns no rows.
    """
    added_fields = StructType.fromDDL("n_sentences long, n_removed long")
    docs = deduplicate_by_key(docs.drop(*added_fields.names), "doc_id", "text")
    cuts_col = unique_column_name(docs, "cuts")
    span_list = collect_list(struct("first", "size")).alias(cuts_col)
    removals = materialize_table(
        _find_duplicate_spans(docs.select("doc_id", "text"), rule)
        .groupBy("doc_id")
        .agg(span_list)
    )
    joined = docs.join(removals, docs["doc_id"] == removals["doc_id"], "left").drop(
        removals["doc_id"]
    )
    return map_texts(
        joined,
        partial(_remove_sentences, cuts=cuts_col),
        StructType([*docs.schema, *added_fields]),
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanThresholds) -> DataFrame:
    """Return the ``first`` sentence and ``size`` of every span that repeats an earlier one."""
    schema = "doc_id long, first int, size int, hash long"
    spans = materialize_table(map_texts(texts, partial(_hash_spans, rule=rule), schema))
    candidates = spans.filter("hash is not null")
    aggregates = F.min("doc_id").alias("origin"), count("*").alias("n")
    repeated_hashes = materialize_table(
        candidates.groupBy("hash").agg(*aggregates).filter("n > 1").drop("n")
    )
    duplicates = (
        lookup_join(candidates, repeated_hashes, ["hash"])
        .filter("doc_id > origin")
        .drop("origin")
    )
    return duplicates.unionByName(spans.filter("hash is null"))


class _SentenceIndex:
    """Sentence boundaries for a batch. Sentence ``i`` spans tokens ``bounds[i] : bounds[i + 1]``."""

    def __init__(self, texts: list[str]):
        self.tokens = tokens = Tokens.of(texts)
        is_boundary = np.zeros(len(tokens.starts) + 1, bool)
        is_boundary[self._tokens_after(_SENTENCE_TERMINATORS)] = True
        is_boundary[1:-1] &= tokens.starts[1:] > tokens.ends[:-1]
        is_boundary[self._tokens_after("\n" + _CJK_SENTENCE_TERMINATORS)] = True
        is_boundary[[0, -1]] = True
        self.bounds = np.flatnonzero(is_boundary)
        self.rows = tokens.rows[self.bounds[:-1]]

    def _tokens_after(self, terminators: str) -> np.ndarray:
        is_terminator = np.logical_or.reduce(
            [self.tokens.points == ord(char) for char in terminators]
        )
        return np.searchsorted(
            self.tokens.starts, np.flatnonzero(is_terminator), side="right"
        )

    def spans(self, rule: SpanThresholds) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence index of each span, in text order."""
        word_offsets = offsets(self.tokens.is_word)[self.bounds]
        indices = np.arange(len(self.rows))

        def find_span_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets[:-1] + n_words)

        def find_span_starts(n_words: int) -> np.ndarray:
            return (
                np.searchsorted(word_offsets, word_offsets[1:] - n_words, side="right")
                - 1
            )

        ends = np.maximum(indices + rule.sentences, find_span_ends(rule.min_words))
        ends = np.minimum(ends, find_span_ends(rule.enough_words))
        starts = np.minimum(
            indices + 1 - rule.sentences, find_span_starts(rule.min_words)
        )
        starts = np.maximum(starts, find_span_starts(rule.enough_words))
        doc_starts, doc_ends = run_bounds(self.rows)
        forward = indices << 32 | ends
        backward = starts << 32 | indices + 1
        spans = np.sort(
            np.concatenate([forward[ends <= doc_ends], backward[starts >= doc_starts]])
        )
        return np.divmod(spans[is_run_start(spans)], 1 << 32)


def _hash_spans(batch: pa.RecordBatch, rule: SpanThresholds) -> list:
    """Hash each span. Duplicates within the batch are detected here and marked with a null hash."""
    sentences = _SentenceIndex(to_strings(batch["text"]))
    starts, ends = sentences.spans(rule)
    hashes = RollingHash(sentences.tokens.hashes).of(
        sentences.bounds[starts], sentences.bounds[ends]
    )
    doc_ids = batch["doc_id"].to_numpy()[sentences.rows[starts]]
    order = np.lexsort((doc_ids, hashes))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~is_run_start(hashes[order])
    starts_in_doc = starts - run_bounds(sentences.rows)[0][starts]
    return [
        doc_ids,
        starts_in_doc,
        ends - starts,
        pa.array(hashes.view(np.int64), mask=is_duplicate),
    ]


def _remove_sentences(batch: pa.RecordBatch, cuts: str) -> list:
    texts = to_strings(batch["text"])
    sentences = _SentenceIndex(texts)
    tokens, rows = sentences.tokens, sentences.rows
    n_sentences = np.bincount(rows, minlength=len(texts))

    span_starts, span_sizes = (
        field.to_numpy() for field in pc.list_flatten(batch[cuts]).flatten()
    )
    n_spans = pc.list_value_length(batch[cuts]).fill_null(0).to_numpy()
    span_starts = span_starts + np.repeat(offsets(n_sentences)[:-1], n_spans)
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(rows) + 1)
        for indices in (span_starts, span_starts + span_sizes)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    run_start_mask = is_run_start(rows, is_removed)
    starts = tokens.starts[sentences.bounds[:-1][is_removed & run_start_mask]]
    ends = tokens.ends[
        sentences.bounds[1:][is_removed & np.roll(run_start_mask, -1)] - 1
    ]
    ranges_by_row: dict[int, list[int]] = {}
    for row, start, end in zip(rows[is_removed & run_start_mask], starts, ends):
        text_start = tokens.text_starts[row]
        ranges_by_row.setdefault(row, []).extend((start - text_start, end - text_start))

    n_removed = np.bincount(rows[is_removed], minlength=len(texts))
    edited_texts = [
        _remove_text_ranges(texts[row], ranges_by_row[row]).encode(
            errors="surrogateescape"
        )
        for row in ranges_by_row
    ]
    columns = {name: batch[name] for name in batch.column_names if name != cuts}
    columns["text"] = pc.replace_with_mask(
        batch["text"],
        pa.array(n_removed > 0),
        pa.array(edited_texts, pa.binary()).view(pa.string()),
    )
    return [*columns.values(), n_sentences, n_removed]


def _remove_text_ranges(text: str, range_bounds: list[int]) -> str:
    """Remove the ranges given as alternating start and end offsets.

    The remaining segments are joined with the whitespace from whichever side of the removed range
    has more line breaks.
    """
    bounds = [0, *range_bounds, len(text)]
    segments = [
        segment
        for start, end in zip(bounds[::2], bounds[1::2])
        if (segment := text[start:end]).strip()
    ]
    parts, trailing_space = [], ""
    for segment in segments:
        leading_space = segment[: len(segment) - len(segment.lstrip())]
        if parts:
            parts.append(
                max(trailing_space, leading_space, key=lambda space: space.count("\n"))
            )
        parts.append(segment.strip())
        trailing_space = segment[len(segment.rstrip()) :]
    return "".join(parts)
