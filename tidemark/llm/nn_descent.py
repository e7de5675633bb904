"""Approximate nearest-neighbor graph construction with NN-descent.

Implements Dong, Charikar and Li (2011), which relies on a neighbor's neighbor being a likely
neighbor. Each pass runs a local join, comparing every node's neighbors and reverse neighbors
pairwise. Random-projection LSH buckets are compared the same way, to initialize the graph and to
escape local optima.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tidemark.llm.arrays import is_run_start, mix64, offsets, run_bounds, run_starts
from tidemark.llm.components import union_links
from tidemark.llm.tables import sample_by_id, materialize_table
from tidemark.llm.vectors import normalize_vectors
from tidemark.llm.workers import map_batches, map_groups, numbers
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

_log = logging.getLogger(__name__)

_CAPACITY_GROWTH_FACTOR = 4
_MIN_RECALL = 0.9
_MAX_TABLES_PER_PASS = 16
_NEIGHBOR_LIST_SCHEMA = "node long, capacity int, neighbors array<long>, cosines array<double>, ties array<long>"


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for finding all links, i.e. pairs with cosine similarity of at least ``threshold``.

    Each neighbor list starts with a capacity of ``neighbors``. A list filled entirely with links is
    saturated and grows fourfold, up to ``max_neighbors``. ``group_size`` limits how many vectors a
    task compares at once.

    After each pass, ``audit_size`` nodes are checked against brute-force results. The search stops
    once their recall reaches ``recall`` and a pass adds few links to the whole graph. Both
    conditions must also hold when excluding nodes with ``max_neighbors`` or more links, which meet
    them easily. The search always stops after ``max_passes``, and fails if the audited recall is
    then below both ``recall`` and 0.9.
    """

    threshold: float = 0.9
    neighbors: int = 6
    max_neighbors: int = 96
    group_size: int = 1024
    audit_size: int = 2000
    recall: float = 0.99
    max_passes: int = 20

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.recall < 1:
            raise ValueError("threshold and recall lie between 0 and 1")
        if (
            min(self.neighbors, self.group_size - 1, self.audit_size, self.max_passes)
            < 1
        ):
            raise ValueError("lists, groups, the audit and the passes cannot be empty")


def build_neighbor_graph(
    points_df: DataFrame, settings: NNDescentConfig
) -> tuple[DataFrame, float]:
    """Return the neighbor graph and audited recall for a materialized ``node``/``vector`` table.

    Each row holds a node's nearest ``neighbors`` and their ``cosines`` in descending order. The
    first ``n_linked`` meet the threshold; a ``saturated`` node may have more links. ``ties`` lists
    nodes found in the same connected component, preserving connectivity when a list is full.
    """
    exact_degrees_df = _sample_exact_degrees(points_df, settings)
    num_points = points_df.count()
    graph_df = points_df.selectExpr(
        "node",
        f"{settings.neighbors} as capacity",
        "cast(array() as array<long>) as neighbors",
        "cast(array() as array<double>) as cosines",
        "cast(array() as array<long>) as ties",
        "0L as n_linked",
    )
    for pass_number in range(1, settings.max_passes + 1):
        graph_df, previous_df = (
            _descend(graph_df, points_df, num_points, settings, seed=pass_number),
            graph_df,
        )
        recall, growth = _measure_convergence(
            graph_df, previous_df, exact_degrees_df, settings
        )
        _log.info(
            "pass %d: %.4f new links a node, audited recall %.4f",
            pass_number,
            growth,
            recall,
        )
        has_converged = pass_number > 1 and growth <= 1 - settings.recall
        if has_converged and recall >= settings.recall:
            break
    else:
        if recall < min(_MIN_RECALL, settings.recall):
            raise RuntimeError(
                f"audited recall is only {recall:.4f} after max_passes={pass_number}"
            )
        _log.warning(
            "stopped after %d passes, at an audited recall of %.4f", pass_number, recall
        )
    return graph_df, recall


@tidies_up
def _descend(
    graph_df: DataFrame,
    points_df: DataFrame,
    num_points: int,
    settings: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Run one NN-descent pass, where ``seed`` is the pass number.

    Uses enough LSH tables, up to a cap, for a pair at the threshold to collide once on average.
    The first pass has no neighborhoods yet and doubles the tables so that neighbor lists overlap.
    """
    bits = math.ceil(math.log2(max(4 * num_points / settings.group_size, 2)))
    collision_prob = (1 - math.acos(settings.threshold) / math.pi) ** bits
    tables = min(math.ceil(1 / collision_prob), _MAX_TABLES_PER_PASS) * (
        2 if seed == 1 else 1
    )
    assign_buckets = partial(_assign_lsh_buckets, bits=bits, tables=tables, seed=seed)
    buckets_df = map_batches(
        points_df.select("node", "vector"), assign_buckets, "node long, meeting long"
    )
    neighborhoods_df = _sample_neighborhoods(graph_df, settings.neighbors, seed)
    groups_df = _split_oversized_groups(
        materialize_table(buckets_df.unionByName(neighborhoods_df)), settings, seed
    )
    return materialize_table(_refine_graph(graph_df, points_df, groups_df, settings))


def _assign_lsh_buckets(
    batch: pa.RecordBatch, bits: int, tables: int, seed: int
) -> list:
    vectors, dimensions = normalize_vectors(batch["vector"])
    hyperplanes = np.random.default_rng([seed, bits]).standard_normal(
        (vectors.shape[1], tables * bits)
    )
    hash_codes = (vectors @ hyperplanes > 0).reshape(-1, tables, bits) @ (
        1 << np.arange(bits)
    )
    table_ids = (dimensions[:, None] * tables + np.arange(tables)).astype(np.uint64)
    bucket_ids = mix64(mix64(table_ids) + hash_codes.astype(np.uint64)).view(np.int64)
    return [np.repeat(batch["node"].to_numpy(), tables), bucket_ids.ravel()]


def _sample_neighborhoods(
    graph_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Group each pivot node with its neighbors and reverse neighbors, keyed by ``meeting``.

    Each node joins a new sample of its groups on every pass, so hubs cost no more than other nodes.
    """
    edges_df = graph_df.select("node", explode("neighbors").alias("other"))
    memberships_df = edges_df.selectExpr(
        "stack(2, node, other, 0, other, node, 1) as (node, meeting, way)"
    )
    sample_window = Window.partitionBy("node", "way").orderBy(
        xxhash64("meeting", lit(seed))
    )
    sampled_df = memberships_df.withColumn(
        "draw", row_number().over(sample_window)
    ).filter(col("draw") <= sample_size)
    pivots_df = graph_df.filter("size(neighbors) > 0").selectExpr(
        "node", "node as meeting"
    )
    return sampled_df.select("node", "meeting").union(pivots_df)


def _split_oversized_groups(
    groups_df: DataFrame, settings: NNDescentConfig, seed: int
) -> DataFrame:
    """Split oversized groups with a random salt and collect each node's group IDs in ``meetings``."""
    oversized_df = (
        groups_df.groupBy("meeting").count().filter(col("count") > settings.group_size)
    )
    salt = pmod(xxhash64("node", "meeting", lit(seed)), col("slices"))
    split_counts_df = oversized_df.selectExpr(
        "meeting", f"ceil(count / {settings.group_size}) as slices"
    )
    return (
        lookup_join(groups_df, materialize_table(split_counts_df), ["meeting"], "left")
        .groupBy("node")
        .agg(collect_set(xxhash64("meeting", salt)).alias("meetings"))
    )


def _refine_graph(
    graph_df: DataFrame,
    points_df: DataFrame,
    groups_df: DataFrame,
    settings: NNDescentConfig,
) -> DataFrame:
    cutoff = coalesce(get("cosines", col("capacity") - 1), lit(-2.0)).alias("to_beat")
    members_df = (
        points_df.join(graph_df.select("node", "capacity", cutoff), "node")
        .join(groups_df, "node")
        .select(
            "node",
            "vector",
            "capacity",
            "to_beat",
            explode("meetings").alias("meeting"),
        )
    )
    candidates_df = map_groups(
        members_df,
        "meeting",
        partial(_local_join, settings=settings),
        _NEIGHBOR_LIST_SCHEMA,
    )
    schema = f"{_NEIGHBOR_LIST_SCHEMA}, n_linked long, saturated boolean"
    neighbor_lists_df = candidates_df.unionByName(
        graph_df.select(*candidates_df.columns)
    )
    return map_groups(
        neighbor_lists_df,
        "node",
        partial(_merge_neighbor_lists, settings=settings),
        schema,
    )


def _local_join(batch: pa.RecordBatch, settings: NNDescentConfig) -> list:
    """Compare all pairs in each group and return candidates that improve a node's neighbor list."""
    group, node, capacity, cutoff = numbers(
        batch, "meeting", "node", "capacity", "to_beat"
    )
    vectors, _ = normalize_vectors(batch["vector"])
    nodes, first_rows, node_index = np.unique(
        node, return_index=True, return_inverse=True
    )
    roots, candidates = np.arange(len(nodes)), []
    for start, end in pairwise([*run_starts(group), len(batch)]):
        cosines = vectors[start:end] @ vectors[start:end].T
        np.fill_diagonal(cosines, -3)
        if cosines.max() >= settings.threshold:
            roots = union_links(
                roots, *node_index[start + np.argwhere(cosines >= settings.threshold).T]
            )
        k = min(capacity[start:end].max(), end - start)
        top_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        above_cutoff = top_cosines > cutoff[start:end, None]
        candidates.append(
            (
                start + above_cutoff.nonzero()[0],
                start + top_indices[above_cutoff],
                top_cosines[above_cutoff],
            )
        )
    source_rows, neighbor_rows, cosine = map(np.concatenate, zip(*candidates))
    neighbor_lists = _select_top_neighbors(
        *_dedup_and_rank_pairs(node_index[source_rows], node[neighbor_rows], cosine),
        capacity[first_rows],
    )
    is_non_root = nodes[roots] != nodes
    component_links = pa.ListArray.from_arrays(
        offsets(is_non_root), nodes[roots][is_non_root]
    )
    return [nodes, capacity[first_rows], *neighbor_lists, component_links]


def _merge_neighbor_lists(batch: pa.RecordBatch, settings: NNDescentConfig) -> list:
    """Merge each node's candidates into its neighbor list, growing the capacity if saturated."""
    node, capacity = numbers(batch, "node", "capacity")
    nodes, first_rows, node_index = np.unique(
        node, return_index=True, return_inverse=True
    )

    def flatten_column(column: str) -> tuple[np.ndarray, np.ndarray]:
        sources = np.repeat(node_index, pc.list_value_length(batch[column]).to_numpy())
        return sources, pc.list_flatten(batch[column]).to_numpy()

    source, neighbor, cosine = _dedup_and_rank_pairs(
        *flatten_column("neighbors"), flatten_column("cosines")[1]
    )
    link_counts = np.bincount(
        source[cosine >= settings.threshold], minlength=len(nodes)
    )
    capacity = capacity[first_rows]
    saturated = link_counts >= capacity
    expanded_capacity = np.maximum(
        capacity, np.minimum(capacity * _CAPACITY_GROWTH_FACTOR, settings.max_neighbors)
    )
    capacity = np.where(saturated, expanded_capacity, capacity)

    link_sources, link_targets = np.unique(np.stack(flatten_column("ties")), axis=1)
    component_links = pa.ListArray.from_arrays(
        offsets(np.bincount(link_sources, minlength=len(nodes))), link_targets
    )
    neighbor_lists = _select_top_neighbors(source, neighbor, cosine, capacity)
    return [
        nodes,
        capacity,
        *neighbor_lists,
        component_links,
        np.minimum(link_counts, capacity),
        saturated,
    ]


def _dedup_and_rank_pairs(
    source: np.ndarray, neighbor: np.ndarray, cosine: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate pairs and sort them by source, descending cosine, then neighbor ID."""
    order = np.lexsort((-cosine, neighbor, source))
    order = order[is_run_start(source[order], neighbor[order])]
    order = order[np.lexsort((-cosine[order], source[order]))]
    return source[order], neighbor[order], cosine[order]


def _select_top_neighbors(
    source: np.ndarray, neighbor: np.ndarray, cosine: np.ndarray, capacity: np.ndarray
) -> list[pa.ListArray]:
    within_capacity = np.arange(len(source)) - run_bounds(source)[0] < capacity[source]
    list_offsets = offsets(
        np.bincount(source[within_capacity], minlength=len(capacity))
    )
    return [
        pa.ListArray.from_arrays(list_offsets, values[within_capacity])
        for values in (neighbor, cosine)
    ]


def _sample_exact_degrees(points_df: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Compute the exact ``degree`` of a fixed-size node sample by batched brute-force search."""
    vectors_df = points_df.select("node", "vector")
    sample = sample_by_id(vectors_df, "node", settings.audit_size)
    queries = (sample["node"].to_numpy(), *normalize_vectors(sample["vector"]))
    broadcast_queries = points_df.sparkSession.sparkContext.broadcast(queries)

    def count_links(batch: pa.RecordBatch) -> list:
        (query_nodes, query_vectors, query_dims), (batch_vectors, batch_dims) = (
            broadcast_queries.value,
            normalize_vectors(batch["vector"]),
        )
        width = min(query_vectors.shape[1], batch_vectors.shape[1])
        query_rows, batch_rows = np.nonzero(
            query_vectors[:, :width] @ batch_vectors[:, :width].T >= settings.threshold
        )
        is_self_match = query_nodes[query_rows] == batch["node"].to_numpy()[batch_rows]
        is_valid = (query_dims[query_rows] == batch_dims[batch_rows]) & ~is_self_match
        return np.unique(query_nodes[query_rows[is_valid]], return_counts=True)

    counts_df = map_batches(
        vectors_df, count_links, "node long, degree long", settings.group_size
    )
    return materialize_table(
        counts_df.groupBy("node").agg(F.sum("degree").alias("degree"))
    )


def _measure_convergence(
    graph_df: DataFrame,
    previous_df: DataFrame,
    exact_degrees_df: DataFrame,
    settings: NNDescentConfig,
) -> tuple[float, float]:
    """Return the audited recall and the mean new links per linked node since ``previous_df``.

    Recall is the mean fraction of true links found per audited node, with the true count capped at
    ``max_neighbors``. Each metric is computed over all nodes and over those below
    ``max_neighbors``, and the worse value is returned.
    """
    degree = col("degree")
    n_linked = col("n_linked")
    max_neighbors = settings.max_neighbors
    expected_links = when(degree > 0, least(degree, lit(max_neighbors)))
    node_recall = least(n_linked, expected_links) / expected_links
    new_links = when(n_linked > 0, n_linked - col("before"))
    recall = least(
        avg(node_recall), avg(when(degree < max_neighbors, node_recall)), lit(1.0)
    )
    growth = greatest(
        avg(new_links), avg(when(n_linked < max_neighbors, new_links)), lit(0.0)
    )
    joined_df = graph_df.join(
        previous_df.select("node", n_linked.alias("before")), "node"
    )
    return (
        joined_df.join(broadcast(exact_degrees_df), "node", "left")
        .agg(recall, growth)
        .first()
    )
