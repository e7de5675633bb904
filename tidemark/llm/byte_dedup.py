"""Exact substring deduplication of long byte sequences, using a sparse suffix sort.

Sorting all suffixes of a corpus would shuffle it many times. Instead, each window of the target
length is assigned a *minimizer*, its substring with the smallest hash. Equal windows have the same
minimizer at the same offset (winnowing; Schleimer, Wilkerson and Aiken, 2003), so it is enough to
sort the suffixes that start at minimizers occurring more than once. The result is exact.

Consecutive windows with the same minimizer form a *snippet*: ``size`` bytes from ``start``, with
the minimizer at offset ``lead`` and its hash as the ``key``. Snippets are the unit of work, so no
task needs more than a few hundred bytes of another document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tidemark.llm.arrays import (
    RollingHash,
    merge_spans,
    mix64,
    offsets,
    concat_ranges,
    run_bounds,
    run_starts,
)
from tidemark.llm.suffix_sort import SortedSuffixes, sort_suffixes
from tidemark.llm.tables import materialize_table, get_texts_by_id
from tidemark.llm.workers import to_byte_strings, map_groups, map_texts, numbers
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

MAX_GROUP_SIZE = 2048

_FAN_OUT = 4
_SNIPPET_SCHEMA = "doc_id long, start int, size int, lead int, key long"
_SPAN_COLUMNS = ["doc_id", "start", "size"]


@tidies_up
def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every byte of ``text`` that lies in a duplicated window of ``length`` bytes.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. No task sorts more than ``max_group`` suffixes for one
    minimizer.

    Returns ``doc_id``, the input's ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end``) and the ``kept`` bytes, which may begin or end within a character. Null text
    is treated as empty. Rows with a null ``doc_id`` are dropped, rows are deduplicated by
    ``doc_id``, other columns are ignored, and empty input returns no rows.
    """
    if min(length, max_group) < 1:
        raise ValueError("length and max_group must be positive")
    texts = get_texts_by_id(docs)
    duplicate_spans = reduce(
        DataFrame.unionByName, _find_duplicate_spans(texts, length, max_group)
    )
    spans_by_doc = materialize_table(
        duplicate_spans.groupBy("doc_id").agg(
            collect_list(struct(*_SPAN_COLUMNS[1:])).alias("cuts")
        )
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, schema)


def _find_duplicate_spans(
    texts: DataFrame, length: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the duplicated windows."""
    reach = 1 << (max(2 * length // 3, 1).bit_length() - 1)
    snippets = materialize_table(
        map_texts(texts, partial(_winnow, length=length, reach=reach), _SNIPPET_SCHEMA)
    )
    yield snippets.filter("key is null").select(*_SPAN_COLUMNS)

    keyed_snippets = snippets.filter("key is not null")
    duplicate_keys = materialize_table(
        keyed_snippets.groupBy("key").count().filter("count > 1").drop("count")
    )
    candidates = materialize_table(
        lookup_join(keyed_snippets, duplicate_keys, ["key"], "left_semi")
    )
    cuts_agg = collect_list(struct("start", "size", "lead", "key")).alias("cuts")
    texts_with_cuts = texts.join(candidates.groupBy("doc_id").agg(cuts_agg), "doc_id")
    snippets_with_bytes = map_texts(
        texts_with_cuts, _extract_snippet_bytes, f"{_SNIPPET_SCHEMA}, bytes binary"
    )

    while True:
        # Identical snippets are duplicates in full, so only one representative needs sorting.
        agg_exprs = [
            *(F.min(name).alias(name) for name in _SPAN_COLUMNS),
            F.count("*").alias("n"),
        ]
        distinct_snippets = materialize_table(
            snippets_with_bytes.groupBy("key", "lead", "bytes").agg(*agg_exprs)
        )
        yield candidates.join(
            distinct_snippets.filter("n = 1"), ["doc_id", "start"], "left_anti"
        ).select(*_SPAN_COLUMNS)

        skewed_keys = materialize_table(
            distinct_snippets.groupBy("key").count().filter(col("count") > max_group)
        )
        is_last = reach == 1 or skewed_keys.isEmpty()
        unskewed_snippets = (
            distinct_snippets
            if is_last
            else lookup_join(distinct_snippets, skewed_keys, ["key"], "left_anti")
        )
        kernel = partial(_find_longest_matches, length=length)
        yield map_groups(
            unskewed_snippets,
            "key",
            kernel,
            "doc_id long, start int, size int",
            MAX_GROUP_SIZE,
        )
        if is_last:
            return
        reach = max(reach // _FAN_OUT, 1)
        skewed_snippets = lookup_join(
            distinct_snippets, skewed_keys, ["key"], "left_semi"
        )
        snippets_with_bytes = _split_snippets(skewed_snippets, length, reach)
        candidates = snippets_with_bytes.filter("doc_id is not null")


def _split_snippets(snippets: DataFrame, length: int, reach: int) -> DataFrame:
    """Split snippets so that the minimizer offsets within each part differ by less than ``reach``.

    The windows of a part share a longer substring, which replaces the minimizer in its key. This
    breaks up skewed groups that shared only the old minimizer; snippets still grouped at a
    ``reach`` of 1 are identical. A snippet that represents several copies is already marked for
    removal, so it is carried forward with a null ``doc_id``.
    """
    lead, base = col("lead"), col("part") * reach
    min_lead = lead - (col("size") - length)
    parts = sequence((min_lead / reach).cast("int"), (lead / reach).cast("int"))
    high = least(lead, base + reach - 1)
    low = greatest(min_lead, base)
    shared_bytes = substring("bytes", lead - base + 1, length - reach + 1)
    return snippets.withColumn("part", explode(parts)).select(
        when(col("n") == 1, col("doc_id")).alias("doc_id"),
        (col("start") + lead - high).alias("start"),
        (high - low + length).alias("size"),
        (high - base).alias("lead"),
        xxhash64("key", "part", shared_bytes).alias("key"),
        substring("bytes", lead - high + 1, high - low + length).alias("bytes"),
    )


def _winnow(batch: pa.RecordBatch, length: int, reach: int) -> list:
    """Split texts into snippets, picking minimizers at window offsets below ``reach``.

    Identical snippets within the batch are deduplicated, and all their occurrences are emitted as
    duplicate spans with a null key. This keeps the output small for periodic text, which has one
    snippet per period.
    """
    texts = to_byte_strings(batch["text"])
    sizes = np.array([len(text) for text in texts])
    data = b"\0".join(texts)
    text_offsets = offsets(sizes + 1)
    rolling_hash = RollingHash(np.frombuffer(data, np.uint8))
    kgram_hashes = rolling_hash.windows(length - reach + 1)

    # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
    min_hashes = kgram_hashes.view(np.int64) & -(1 << 32) | np.arange(len(kgram_hashes))
    for level in range(reach.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    window_starts = concat_ranges(text_offsets[:-1], np.maximum(sizes - length + 1, 0))
    minimizers = min_hashes[window_starts]
    first_windows = run_starts(minimizers)
    start, minimizer_pos = (
        window_starts[first_windows],
        minimizers[first_windows] & 0xFFFFFFFF,
    )
    size = np.diff(first_windows, append=len(window_starts)) + length - 1

    duplicates, originals = _find_duplicate_snippets(data, rolling_hash, start, size)
    repeated = np.concatenate([duplicates, originals])
    span_start, span_end = merge_spans(start[repeated], (start + size)[repeated])
    start, size, minimizer_pos = (
        np.delete(column, duplicates) for column in (start, size, minimizer_pos)
    )

    starts = np.concatenate([start, span_start])
    padding = np.zeros(len(span_start), np.int64)
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    keys = np.concatenate([mix64(kgram_hashes[minimizer_pos]).view(np.int64), padding])
    return [
        batch["doc_id"].take(rows),
        starts - text_offsets[rows],
        np.concatenate([size, span_end - span_start]),
        np.concatenate([minimizer_pos - start, padding]),
        pa.array(keys, mask=np.arange(len(keys)) >= len(start)),
    ]


def _find_duplicate_snippets(
    data: bytes, rolling_hash: RollingHash, start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate snippets and of their first occurrences."""
    end = start + size
    snippet_hashes = rolling_hash.of(start, end) + size.view(np.uint64)
    order = np.argsort(snippet_hashes, kind="stable")
    first = order[run_bounds(snippet_hashes[order])[0]]
    duplicates = order[order != first]
    originals = first[order != first]
    bounds = zip(
        *(
            bound[indices].tolist()
            for indices in (duplicates, originals)
            for bound in (start, end)
        )
    )
    is_equal = np.array([data[a:b] == data[c:d] for a, b, c, d in bounds], bool)
    return duplicates[is_equal], originals[is_equal]


def _flatten_cuts(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Explode ``cuts`` into the row index of each element and one array per struct field."""
    counts = pc.list_value_length(batch["cuts"]).fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in pc.list_flatten(batch["cuts"]).flatten()]
    return np.repeat(np.arange(len(batch)), counts), fields


def _extract_snippet_bytes(batch: pa.RecordBatch) -> list:
    texts = to_byte_strings(batch["text"])
    rows, fields = _flatten_cuts(batch)
    spans = zip(rows.tolist(), fields[0].tolist(), fields[1].tolist())
    snippet_bytes = [texts[row][start : start + size] for row, start, size in spans]
    return [batch["doc_id"].take(rows), *fields, snippet_bytes]


def _find_longest_matches(batch: pa.RecordBatch, length: int) -> list:
    """Return each snippet's span covered by same-key matches of at least ``length`` bytes."""
    key, start, size, lead, copies = numbers(batch, "key", "start", "size", "lead", "n")
    data = b"".join(batch["bytes"].to_pylist())
    minimizer_pos = offsets(size)[:-1] + lead
    forward = sort_suffixes(data, minimizer_pos, size - lead, key)
    backward = sort_suffixes(data[::-1], len(data) - minimizer_pos, lead, key)

    low, high, backward_lcp = _find_closest_pairs(forward, backward)
    forward_lcp = forward.common_prefix(low, high)
    is_match = backward_lcp + forward_lcp >= length
    left, right = np.zeros((2, len(batch)), np.int64)
    for ranks in (low, high):
        np.maximum.at(left, forward.order[ranks[is_match]], backward_lcp[is_match])
        np.maximum.at(right, forward.order[ranks[is_match]], forward_lcp[is_match])
    should_emit = (
        (right > 0)
        & (copies == 1)
        & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    )
    return [
        batch["doc_id"].filter(should_emit),
        (start + lead - left)[should_emit],
        (left + right)[should_emit],
    ]


def _find_closest_pairs(
    forward: SortedSuffixes, backward: SortedSuffixes
) -> np.ndarray:
    """Return pairs of ranks in ``forward`` and the match length before their minimizers.

    Snippets that match for ``depth`` bytes backward form an LCP interval in the backward order.
    Within that interval, a snippet's longest forward match is with one of its neighbors in the
    forward order, so no other pairs need to be compared.
    """
    count = len(forward.order)
    ranks = np.argsort(forward.order)[backward.order]
    pairs = [np.empty((3, 0), np.int64)]
    for depth in np.unique(backward.lcp[backward.lcp >= 0]):
        interval = np.cumsum(backward.lcp < depth)
        is_branching = np.zeros(count + 1, bool)
        is_branching[interval[backward.lcp == depth]] = True
        interval, rank = np.divmod(
            np.sort((interval * count + ranks)[is_branching[interval]]), count
        )
        adjacent = np.flatnonzero(interval[1:] == interval[:-1])
        pairs.append(
            np.stack(
                [rank[adjacent], rank[adjacent + 1], np.full(len(adjacent), depth)]
            )
        )
    return np.concatenate(pairs, axis=1)


def _remove_spans(batch: pa.RecordBatch) -> list:
    texts = to_byte_strings(batch["text"])
    sizes = np.array([len(text) for text in texts])
    text_offsets = offsets(sizes + 1)
    rows, (start, size) = _flatten_cuts(batch)
    starts, ends = merge_spans(
        text_offsets[rows] + start, text_offsets[rows] + start + size
    )
    bounds = np.searchsorted(starts, text_offsets)
    starts, ends = (
        positions - np.repeat(text_offsets[:-1], np.diff(bounds))
        for positions in (starts, ends)
    )
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        retained_ranges = zip([0, *ends[row_slice]], [*starts[row_slice], None])
        texts[row] = b"".join([texts[row][a:b] for a, b in retained_ranges])
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [batch["doc_id"], sizes, pa.ListArray.from_arrays(bounds, spans), texts]
