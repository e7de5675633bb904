"""Tests for NN-descent and near-duplicate grouping of embeddings."""

import math

import numpy as np
import pytest

from tests.llm.support import brute_force_components, make_dirty_df
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.embedding_dedup import embedding_groups
from tidemark.llm.nn_descent import NNDescentConfig, build_neighbor_graph

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def test_dense_clusters_chains_and_pairs_match_brute_force(spark):
    normal = np.random.default_rng(0).normal
    random_vectors = normal(size=(300, 24))
    center = normal(size=24)
    angles = np.arange(12) * 0.4
    vectors = np.concatenate(
        [
            random_vectors,
            random_vectors[:40] + normal(size=(40, 24)) * 0.2,
            np.repeat(random_vectors[:3], 30, axis=0),
            center + normal(size=(150, 24)) * 0.02,
            center + normal(size=24) * 0.3 + normal(size=(60, 24)) * 0.02,
            normal(size=24) + normal(size=(120, 24)) * 0.27,
            np.pad(
                np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 22)]
            ),
        ]
    )
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    groups_df = embedding_groups(
        vectors_df, NNDescentConfig(max_neighbors=24, group_size=100, recall=0.9999)
    )
    adjacency = pairwise_cosines(vectors) >= 0.9
    labels = brute_force_components(len(vectors), lambda a, b: adjacency[a, b])
    assert collect_sorted_rows(groups_df, *COLUMNS) == [
        (vec_id, adjacency[vec_id].sum(), label, label == vec_id)
        for vec_id, label in enumerate(labels)
    ]


def test_nn_descent_finds_pairs_missed_by_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.nn_descent._MAX_TABLES_PER_PASS", 1)
    vectors = np.random.default_rng(1).normal(size=(900, 6))
    points_df = create_df(
        spark, list(enumerate(vectors.tolist())), "node long, vector array<double>"
    )
    # Five 8-bit LSH tables alone would find about 80% of the pairs near the similarity threshold.
    graph_df, measured_recall = build_neighbor_graph(
        points_df, NNDescentConfig(group_size=24, max_passes=4)
    )
    true_degrees = (pairwise_cosines(vectors) >= 0.9).sum(axis=1)
    link_counts, capacity = np.array(
        collect_sorted_rows(graph_df, "node", "n_linked", "capacity")
    ).T[1:]
    assert (link_counts <= true_degrees).all() and capacity[
        link_counts >= 6
    ].min() >= 24
    assert math.isclose(
        measured_recall,
        (link_counts[true_degrees > 0] / true_degrees[true_degrees > 0]).mean(),
    )
    assert measured_recall > 0.95


def test_dense_cluster_does_not_mask_low_recall_at_max_passes(spark, monkeypatch):
    vectors = np.repeat(np.eye(3), [96, 2, 2], axis=0)
    points_df = create_df(
        spark, list(enumerate(vectors.tolist())), "node long, vector array<double>"
    )
    # The dense cluster's neighbor lists are full, and one of the two pairs is missed.
    stub_graph_df = create_df(
        spark, list(enumerate([6] * 96 + [1, 1, 0, 0])), "node long, n_linked long"
    )
    monkeypatch.setattr(
        "tidemark.llm.nn_descent._descend", lambda *_, seed: stub_graph_df
    )
    with pytest.raises(RuntimeError, match="only 0.5000 after max_passes=2"):
        build_neighbor_graph(
            points_df, NNDescentConfig(max_neighbors=6, recall=0.95, max_passes=2)
        )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        [1.0, 0.0, 0.0],
        [1.0, 0.0],
        [1e200, 1e199],
        [1e-200, 0.0],
        [-1.0, 0.0],
    ]
    vectors_df = make_dirty_df(
        create_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA),
        "vec_id",
        "vector",
        "node",
    )
    singleton_rows = [(vec_id, 0, vec_id, True) for vec_id in range(13)]
    linked_rows = [(13, 2, 13, True), (14, 2, 13, False), (15, 2, 13, False)]
    assert collect_sorted_rows(embedding_groups(vectors_df), *COLUMNS) == [
        *singleton_rows,
        *linked_rows,
        (16, 0, 16, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_df(spark, [], VECTORS_SCHEMA)).count() == 0
