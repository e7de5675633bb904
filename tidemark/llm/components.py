"""Distributed connected components over a link table (edge list) of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tidemark.llm.arrays import mix64
from tidemark.llm.tables import materialize_table
from tidemark.llm.workers import map_groups, numbers
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up

LINKS_PER_TASK = 500_000


def union_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add links to a union-find array in which every entry is the lowest index of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


@tidies_up
def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the links (``a``, ``b``) with its smallest reachable id, ``component``.

    Links are hash-partitioned on both endpoints, so high-degree nodes cause no skew. Each task
    finds its local components and elects a leader for each by random priority. Nodes with the same
    best leader are merged, and the process repeats on the contracted graph. Even a long chain
    shrinks by a constant factor per iteration.
    """
    links = materialize_table(links.select("a", "b").distinct())
    contractions = list(_iter_contractions(links, links_per_task))
    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_leaders = labels.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        joined = lookup_join(contraction, final_leaders, ["leader"], "left")
        labels = materialize_table(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    component_ids = materialize_table(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return materialize_table(
        lookup_join(labels, component_ids, ["leader"]).select("node", "component")
    )


def _iter_contractions(links: DataFrame, links_per_task: int) -> Iterator[DataFrame]:
    """Yield the ``node`` to ``leader`` mapping of each graph contraction pass."""
    seed = 0
    while True:
        seed += 1
        num_tasks = max(1, math.ceil(links.count() / links_per_task))
        partitioned_links = links.withColumn(
            "task", pmod(xxhash64("a", "b"), lit(num_tasks))
        )
        schema = "node long, leader long, priority long"
        kernel = partial(_find_local_leaders, seed=seed)
        local_leaders = materialize_table(
            map_groups(partitioned_links, "task", kernel, schema, links_per_task)
        )
        if num_tasks == 1:
            yield local_leaders.drop("priority")
            return
        best_leaders = materialize_table(
            local_leaders.groupBy("node").agg(
                min_by("leader", "priority").alias("leader")
            )
        )
        yield best_leaders
        relabeled = lookup_join(local_leaders, best_leaders.toDF("node", "a"), ["node"])
        relabeled = lookup_join(
            relabeled, best_leaders.toDF("leader", "b"), ["leader"], like=local_leaders
        )
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        links = materialize_table(
            relabeled.filter("a != b").select(*endpoints).distinct()
        )


def _find_local_leaders(batch: pa.RecordBatch, seed: int) -> tuple[np.ndarray, ...]:
    endpoints = np.concatenate(numbers(batch, "a", "b"))
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = union_links(np.arange(len(first_indices)), *np.split(inverse, 2))
    return endpoints[first_indices], endpoints[first_indices[roots]], priorities[roots]
