"""Best-fit packing of tokenized documents into training sequences.

Documents are split only when they exceed the sequence length (Ding et al., "Fewer truncations
improve language modeling", 2024). Best fit depends only on piece lengths, so the plan is computed
from a length histogram, whose size is independent of the corpus (Krell et al., 2021). Each piece
is then assigned to a planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.llm.arrays import offsets, concat_ranges
from tidemark.llm.tables import unique_column_name, materialize_table, get_texts_by_id
from tidemark.llm.token_ids import encoder_for
from tidemark.llm.workers import map_texts
from tidemark.operators.ordering import (
    WindowOrdering,
    RunningSum,
    add_running_aggregates,
)
from tidemark.operators.skew import get_shuffle_partitions
from tidemark.storage import tidies_up

CAPACITY = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower ratio of distinct words to total words.
_BATCH_BYTES = 1 << 20
_MAX_PIECES_PER_SALT = 500


class SlotRange(NamedTuple):
    """Slots for ``count`` pieces of the same ``length``, with ranks starting at ``rank``.

    Consecutive sequences, starting at ``sequence_id``, each receive ``per_sequence`` pieces,
    beginning at token ``offset``.
    """

    length: int
    rank: int
    count: int
    sequence_id: int
    per_sequence: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into pieces of up to ``capacity``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in tokens, and ``ids``
    as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than
    ``capacity``. The ``tokenizers`` file is read on the driver, by default from ``$TOKENIZER_DIR``.

    A null or empty text yields one piece containing only ``eos_token_id``. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored.
    Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> list:
        encoded = encoder_for(tokenizer_json.value).encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece = concat_ranges(0 * piece_counts, piece_counts)
        end = token_counts[rows] - (piece_counts[rows] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        buffers = [
            None,
            *map(pa.py_buffer, ((4 * offsets(end - start)).astype(np.int32), ids)),
        ]
        piece_bytes = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
        return [batch["doc_id"].take(rows), piece, start, end - start, piece_bytes]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(get_texts_by_id(docs), chunk_batch, schema, size=_BATCH_BYTES)


@tidies_up
def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Pieces within a sequence are contiguous, and the number of sequences matches best-fit
    decreasing. Pieces of equal length are assigned in an order determined by ``doc_id`` and
    ``piece``. Other columns pass through; existing columns with the output names are overwritten.
    Empty input returns no rows.
    """
    pieces = materialize_table(pieces.drop("sequence_id", "offset"))
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(pieces.groupBy(clamped_length).count().collect())
    plan_rows = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_rows.T), SlotRange._fields)
    )

    rank_col = unique_column_name(pieces, "rank")
    slots_col = unique_column_name(pieces, "slots")
    slots, length = col(slots_col), col("length")
    slot_index = col(rank_col) - slots["rank"]
    placement = {
        "sequence_id": slots["sequence_id"] + floor(slot_index / slots["per_sequence"]),
        "offset": slots["offset"] + slot_index % slots["per_sequence"] * length,
    }
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of corpus size.
    plan = broadcast(plan.select(struct("*").alias(slots_col)))
    join_condition = (
        (length == slots["length"]) & (slot_index >= 0) & (slot_index < slots["count"])
    )
    ranked = _rank_within_length(pieces, histogram, rank_col)
    return (
        ranked.join(plan, join_condition)
        .withColumns(placement)
        .drop(rank_col, slots_col)
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout are tracked as one id range. Each length adds at most three
    ranges, so the plan size does not grow with the piece counts.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    plan: list[SlotRange] = []
    # Sorted (free tokens, first id, sequence count) tuples. The last holds the unused sequences.
    free_ranges = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free_tokens, first_id, n_sequences = free_ranges.pop(
                bisect_left(free_ranges, (length,))
            )
            per_sequence = min(free_tokens // length, n_pieces - rank)
            n_used = min(n_sequences, (n_pieces - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            rank += n_used * per_sequence
            insort(free_ranges, (free_tokens - per_sequence * length, first_id, n_used))
            if n_used < n_sequences:
                insort(
                    free_ranges, (free_tokens, first_id + n_used, n_sequences - n_used)
                )
    return plan


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each piece length, salting frequent lengths to avoid skew."""
    per_partition = sum(histogram.values()) // get_shuffle_partitions(pieces) + 1
    per_salt = min(per_partition, _MAX_PIECES_PER_SALT)
    lengths = range(max(histogram, default=0) + 1)
    salt_counts = [math.ceil(histogram.get(length, 1) / per_salt) for length in lengths]
    n_salts = from_json(lit(str(salt_counts)), "array<long>")[col("length").cast("int")]
    salt_col = unique_column_name(pieces, "salt")
    salted = pieces.withColumn(salt_col, pmod(xxhash64("doc_id", "piece"), n_salts))

    counts = materialize_table(salted.groupBy("length", salt_col).count())
    totals = add_running_aggregates(
        counts,
        WindowOrdering.of(counts, [salt_col], ["length"]),
        total=RunningSum(col("count")),
    )
    rank_offsets = materialize_table(
        totals.select("length", salt_col, (col("total") - col("count")).alias(rank_col))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
    )
    join_conditions = [salted[key] == rank_offsets[key] for key in ("length", salt_col)]
    joined = salted.join(rank_offsets, join_conditions).select(salted["*"], rank_col)
    return joined.withColumn(rank_col, col(rank_col) + local_rank - 1).drop(salt_col)
