"""One-dimensional nearest-neighbour join.

Points have a unique ``point_id`` and a finite double ``x``, as returned by ``filter_valid_points``.
Anchors have an ``anchor_id`` and an ``ax``.

An anchor's Voronoi cell extends to the midpoints between it and its neighbours. Ties, whether from
anchors at the same position or a point exactly on a midpoint, go to the lowest id. Points are
compared with the cell boundaries rather than by distance, so an extreme outlier is still assigned
to the outermost anchor even when floating-point distances would tie.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lag, lit, struct, when
from pyspark.sql.types import LongType

from tidemark.functions.numeric import is_finite
from tidemark.operators.asof import asof_join
from tidemark.operators.joins import TINY_TABLE_BYTES, get_broadcast_threshold
from tidemark.operators.ordering import WindowOrdering, add_lookback_columns
from tidemark.operators.search import array_literal, collect_if_small, add_search_index

_BYTES_PER_ANCHOR = 16


@dataclass(frozen=True)
class AnchorList:
    """Anchors collected to the driver, sorted by id."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def if_small(
        cls, anchors: DataFrame, limit: int | None = None
    ) -> AnchorList | None:
        """Collect the valid anchors, or return None above ``limit`` (default: broadcast size)."""
        max_bytes = max(get_broadcast_threshold(anchors.sparkSession), TINY_TABLE_BYTES)
        anchor_table = collect_if_small(
            filter_valid_anchors(anchors), limit or max_bytes // _BYTES_PER_ANCHOR
        )
        if anchor_table is None:
            return None
        return cls(*map(np.array, anchor_table.sort_by("anchor_id").columns))

    def territories(self) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor indices by position, and the lower bound of every cell but the first."""
        positions, anchor_indices = np.unique(self.positions, return_index=True)
        left, right = positions[:-1], positions[1:]
        midpoint = (left + right) / 2
        left_dist = midpoint - left
        right_dist = right - midpoint
        left_wins = (left_dist < right_dist) | (
            (left_dist == right_dist) & (anchor_indices[:-1] < anchor_indices[1:])
        )
        return anchor_indices, np.where(
            left_wins, np.nextafter(midpoint, math.inf), midpoint
        )


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with a finite position and cast it to double."""
    return points.filter(is_finite(col("x"))).withColumn("x", col("x").cast("double"))


def filter_valid_anchors(anchors: DataFrame) -> DataFrame:
    """Keep anchors with a finite position and cast it to double."""
    return anchors.filter(is_finite(col("ax"))).select(
        "anchor_id", col("ax").cast("double")
    )


def assign_nearest_anchor(
    points: DataFrame, anchors: DataFrame, max_collected: int | None = None
) -> DataFrame:
    """Add the ``anchor_id`` and ``ax`` of each point's nearest anchor, if one exists.

    If the anchors are small enough to collect, their cell boundaries are binary searched as array
    literals, which avoids a shuffle. Otherwise an as-of join finds the same boundary.
    """
    anchor_list = AnchorList.if_small(anchors, max_collected)
    if anchor_list is None:
        return _nearest_by_join(points, filter_valid_anchors(anchors))
    spark = points.sparkSession
    cell_index = col("_territory")
    anchor_indices, boundaries = anchor_list.territories()
    ids = array_literal(spark, anchor_list.ids[anchor_indices].tolist(), LongType())
    positions = array_literal(spark, anchor_list.positions[anchor_indices].tolist())
    return (
        add_search_index(points, "_territory", col("x"), boundaries.tolist())
        .withColumns(
            {"anchor_id": get(ids, cell_index), "ax": get(positions, cell_index)}
        )
        .drop("_territory")
    )


def _nearest_by_join(points: DataFrame, anchors: DataFrame) -> DataFrame:
    deduped_df = anchors.groupBy("ax").agg(F.min("anchor_id").alias("anchor_id"))
    current = struct("anchor_id", "ax")
    left = col("_left")

    def build_left_neighbour(window: WindowSpec) -> dict[str, Column]:
        return {"_left": lag(current).over(window)}

    midpoint = (left["ax"] + current["ax"]) / 2
    left_dist = midpoint - left["ax"]
    right_dist = current["ax"] - midpoint
    left_has_lower_id = left["anchor_id"] < current["anchor_id"]
    left_wins = (left_dist < right_dist) | (
        (left_dist == right_dist) & left_has_lower_id
    )
    cells_df = add_lookback_columns(
        deduped_df, WindowOrdering.of(deduped_df, ["ax"]), 1, build_left_neighbour
    ).select(
        coalesce(midpoint, lit(-math.inf)).alias("_border"),
        left_wins.cast("int").alias("_left_wins"),
        left,
        current.alias("_own"),
    )
    joined_df = asof_join(
        points,
        cells_df,
        [],
        at="x",
        valid_from="_border",
        version_id="_left_wins",
        row_id="point_id",
    )
    is_left_nearest = (col("x") == col("_border")) & (col("_left_wins") == 1)
    nearest = when(is_left_nearest, left).otherwise(col("_own"))
    return joined_df.select(
        *points.columns, *(nearest[name].alias(name) for name in anchors.columns)
    )
