"""Near-duplicate document grouping by the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidemark.llm.arrays import run_bounds
from tidemark.llm.bit_planes import unpack_bits, find_pairs_within_radius, pack_bits
from tidemark.llm.components import connected_components, union_links
from tidemark.llm.tables import materialize_table, get_texts_by_id
from tidemark.llm.workers import (
    to_byte_strings,
    map_batches,
    map_groups,
    map_texts,
    numbers,
)
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

SEED = 42
BUCKET_SIZE = 4096


def simhash_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and the search
    finds every link. ``component_id`` is the smallest ``doc_id`` in the connected component.
    Fingerprints are deduplicated first, so large groups of exact copies add no search cost.

    A null or blank text has fingerprint zero, which is matched like any other. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored.
    Empty input returns no rows.
    """
    return group_fingerprints(
        materialize_table(compute_fingerprints(docs, shingle)), radius, bucket_size
    )


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Compute each document's 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle`` words joined by
    spaces, or all the words of a shorter text. Repeated shingles count once per occurrence.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        fingerprint_bits = [
            _majority_bits(text, shingle) for text in to_byte_strings(batch["text"])
        ]
        return [batch["doc_id"], pack_bits(np.array(fingerprint_bits)).view(np.int64)]

    return map_texts(
        get_texts_by_id(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def _majority_bits(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    return unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2


@tidies_up
def group_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``."""
    if not 0 <= radius < 64:
        raise ValueError("the radius lies between 0 and 63")
    nodes = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    buckets = reduce(
        DataFrame.unionByName, _build_candidate_buckets(nodes, radius, bucket_size)
    )
    links = map_groups(
        buckets,
        "bucket",
        partial(_find_spanning_links, radius=radius),
        "a long, b long",
    )
    labels = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labeled = lookup_join(fingerprints, materialize_table(labels), ["fingerprint"])
    return labeled.select("doc_id", "fingerprint", "component_id")


def _build_candidate_buckets(
    nodes: DataFrame, radius: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield tables of small buckets such that any two fingerprints within the radius share one.

    The bits are split into ``radius + 1`` bands, so by the pigeonhole principle such a pair agrees
    on at least one band. Oversized buckets are split recursively in the same way, using the bits
    on which their members still differ. This avoids an all-pairs comparison, even for a very large
    corpus or a dense cluster of near duplicates.
    """

    def assign_buckets(df: DataFrame) -> DataFrame:
        mask = col("mask")
        bucket = xxhash64(mask, mask.bitwiseAND(col("fingerprint"))).alias("bucket")
        return df.withColumn("mask", explode("masks")).select(
            "node", "fingerprint", bucket
        )

    def compute_bucket_masks(batch: pa.RecordBatch) -> list:
        return [
            batch["bucket"],
            [_build_band_masks(bits, radius) for bits in batch["varying"].to_pylist()],
        ]

    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    members = assign_buckets(
        nodes.withColumn(
            "masks", lit(_build_band_masks(-1, radius)).cast("array<long>")
        )
    )
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        oversized = materialize_table(
            bucket_stats.filter(
                f"size > {bucket_size} and bit_count(varying) > {radius}"
            )
        )
        if oversized.isEmpty():
            yield members
            return
        oversized = materialize_table(
            map_batches(
                oversized, compute_bucket_masks, "bucket long, masks array<long>"
            )
        )
        yield lookup_join(members, oversized, ["bucket"], "left_anti")
        members = materialize_table(
            assign_buckets(lookup_join(members, oversized, ["bucket"])).distinct()
        )


def _build_band_masks(varying_bits: int, radius: int) -> list[int]:
    """Return one mask per band of ``varying_bits``, covering that band and all constant bits."""
    bit_values = [*(1 << position for position in range(63)), -1 << 63]
    bits = [bit for bit in bit_values if varying_bits & bit]
    return [~varying_bits | sum(bits[band :: radius + 1]) for band in range(radius + 1)]


def _find_spanning_links(batch: pa.RecordBatch, radius: int) -> list[np.ndarray]:
    """Return a spanning forest of the pairs within the radius: at most one link per fingerprint."""
    bucket_ids, node_ids, fingerprints = numbers(batch, "bucket", "node", "fingerprint")
    nodes, node_index = np.unique(node_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    search_starts = np.arange(1, len(batch) + 1)
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), search_starts, run_bounds(bucket_ids)[1], radius
    ):
        roots = union_links(roots, node_index[left], node_index[right])
    is_non_root = nodes[roots] != nodes
    return [nodes[roots][is_non_root], nodes[is_non_root]]
