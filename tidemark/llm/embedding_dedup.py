"""Group near-duplicate embeddings using the connected components of a nearest-neighbor graph."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidemark.llm.arrays import run_starts
from tidemark.llm.components import connected_components
from tidemark.llm.nn_descent import NNDescentConfig, build_neighbor_graph
from tidemark.llm.tables import deduplicate_by_key, materialize_table
from tidemark.llm.vectors import is_finite_nonzero, normalize_vectors
from tidemark.llm.workers import map_batches, map_groups, numbers
from tidemark.operators.joins import lookup_join
from tidemark.storage import tidies_up


@tidies_up
def embedding_groups(
    embeddings: DataFrame, settings: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link and group rows whose ``embedding`` cosine similarity is at least the threshold.

    Returns ``vec_id``, the number of directly linked rows (``n_links``), the smallest reachable id
    (``component_id``), whether the row has that id (``kept``), and the search's ``audited_recall``.
    Links are computed in double precision, so there are no false positives. Identical vectors are
    deduplicated before the search, and links are counted exactly for nodes whose neighbor list
    overflows.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked. Rows with a null ``vec_id`` are dropped, rows
    are deduplicated by ``vec_id``, other columns are ignored, and empty input returns no rows.
    """
    vectors_df = embeddings.select("vec_id", col("embedding").alias("vector"))
    vectors_df = deduplicate_by_key(vectors_df, "vec_id", "vector")
    valid_df = vectors_df.filter(is_finite_nonzero(col("vector")))
    agg_exprs = F.min("vec_id").alias("node"), count("*").alias("copies")
    points = materialize_table(valid_df.groupBy("vector").agg(*agg_exprs))
    node_mapping = lookup_join(valid_df, points.drop("copies"), ["vector"]).select(
        "vec_id", "node"
    )

    graph, recall = build_neighbor_graph(points, settings)
    components = connected_components(
        graph.selectExpr("node as a", "explode(ties) as b")
    )
    saturated_counts = _count_saturated_links(points, graph, components, settings)
    node_summary = (
        points.join(components, "node", "left")
        .join(_count_listed_links(points, graph), "node", "left")
        .join(saturated_counts, "node", "left")
        .select(
            "node",
            (coalesce("counted", "listed", lit(0)) + col("copies") - 1).alias(
                "n_links"
            ),
            coalesce("component", "node").alias("component"),
        )
    )
    labeled_df = lookup_join(
        materialize_table(node_mapping), materialize_table(node_summary), ["node"]
    )
    component_id = coalesce("component", "vec_id")
    return vectors_df.join(labeled_df, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _count_listed_links(points: DataFrame, graph: DataFrame) -> DataFrame:
    """Count each node's linked rows as ``listed``, using the neighbor lists of both endpoints."""
    edges = graph.selectExpr("node", "explode(slice(neighbors, 1, n_linked)) as other")
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) as (node, other)"
    ).distinct()
    weighted_edges = lookup_join(
        materialize_table(symmetric_edges),
        points.selectExpr("node as other", "copies"),
        ["other"],
    )
    return weighted_edges.groupBy("node").agg(F.sum("copies").alias("listed"))


def _count_saturated_links(
    points: DataFrame,
    graph: DataFrame,
    components: DataFrame,
    settings: NNDescentConfig,
) -> DataFrame:
    """For each saturated node, count the linked rows of other nodes in its component.

    Nodes within half the threshold angle of a center form a clique, the *core*, whose links are
    counted without pairwise comparisons. A dense cluster of near-duplicates therefore takes linear
    time.
    """
    nodes = points.join(components, "node").join(
        graph.select("node", "saturated"), "node"
    )
    nodes = materialize_table(nodes)
    centers = (
        nodes.filter("saturated").groupBy("component").agg(min_by("vector", "node"))
    )
    nodes_with_center = lookup_join(
        nodes, materialize_table(centers.toDF("component", "center")), ["component"]
    )
    min_core_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9

    def flag_core_nodes(batch: pa.RecordBatch) -> list:
        cosines = (
            normalize_vectors(batch["vector"])[0]
            * normalize_vectors(batch["center"])[0]
        ).sum(axis=1)
        return [*batch.select(columns).columns, cosines >= min_core_cosine]

    columns = nodes.columns
    flagged_nodes = materialize_table(
        map_batches(
            nodes_with_center, flag_core_nodes, f"{nodes.schema.toDDL()}, core boolean"
        )
    )
    core_sizes = (
        flagged_nodes.filter("core")
        .groupBy("component")
        .agg(F.sum("copies").alias("total"))
    )
    saturated_core_nodes = lookup_join(
        flagged_nodes.filter("core and saturated"), core_sizes, ["component"]
    )

    # Core queries only need comparing with non-core nodes; other queries are compared with all.
    queries = flagged_nodes.filter("saturated")
    query_core_flags = when(col("core"), lit([False])).otherwise(lit([False, True]))
    tiles = _build_tiles(
        queries,
        flagged_nodes.withColumn("core", explode(query_core_flags)),
        settings.group_size,
    )
    kernel = partial(_count_links, threshold=settings.threshold)
    return (
        map_groups(tiles, "tile", kernel, "node long, links long")
        .unionByName(saturated_core_nodes.selectExpr("node", "total - copies as links"))
        .groupBy("node")
        .agg(F.sum("links").alias("counted"))
    )


def _build_tiles(queries: DataFrame, targets: DataFrame, block_size: int) -> DataFrame:
    """Replicate rows so that each query block shares one ``tile`` with each of its target blocks."""
    keys = ["component", "core"]
    is_query = col("is_query")
    combined_df = queries.withColumn("is_query", lit(True))
    combined_df = combined_df.unionByName(targets.withColumn("is_query", lit(False)))
    block_counts = combined_df.groupBy(*keys).agg(
        ceil(count_if(is_query) / block_size).alias("across"),
        ceil(count_if(~is_query) / block_size).alias("down"),
    )
    block_id = pmod(
        xxhash64("node"), when(is_query, col("across")).otherwise(col("down"))
    )
    num_replicas = when(is_query, col("down")).otherwise(col("across"))
    tile_coords = when(is_query, array(block_id, "other")).otherwise(
        array("other", block_id)
    )
    return (
        lookup_join(
            combined_df,
            materialize_table(block_counts.filter("across > 0 and down > 0")),
            keys,
        )
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .select(
            xxhash64(*keys, tile_coords).alias("tile"),
            "is_query",
            "node",
            "vector",
            "copies",
        )
    )


def _count_links(batch: pa.RecordBatch, threshold: float) -> list:
    tile, is_query, node, copies = numbers(batch, "tile", "is_query", "node", "copies")
    vectors = normalize_vectors(batch["vector"])[0]
    link_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise([*run_starts(tile), len(batch)]):
        query_mask = is_query[start:end]
        query_idx = start + np.flatnonzero(query_mask)
        target_idx = start + np.flatnonzero(~query_mask)
        is_linked = (vectors[query_idx] @ vectors[target_idx].T >= threshold) & (
            node[query_idx, None] != node[target_idx]
        )
        link_counts[query_idx] = is_linked @ copies[target_idx]
    return [node[is_query], link_counts[is_query]]
