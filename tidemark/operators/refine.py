"""Iterative algorithms that move points toward anchors, or anchors toward points.

A naive implementation scans all points once per round. However, a round preserves the order of the
points and applies the same linear update to all points of an anchor. It therefore needs only the
point counts between a few thresholds, which a ``Histogram`` computes exactly for a batch of rounds
in a few passes. The more anchors there are, the fewer rounds fit in a batch. The naive approach is
the fallback when fewer than two rounds fit, or when the weights do not preserve order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, get, lit

from tidemark.functions.numeric import step_toward
from tidemark.operators.histogram import Histogram, max_steps_per_attempt
from tidemark.operators.nearest import (
    AnchorList,
    assign_nearest_anchor,
    filter_valid_anchors,
)
from tidemark.operators.search import array_literal, add_search_index
from tidemark.storage import materialize, tidies_up


@dataclass(frozen=True)
class PullWeights:
    """Fractions of the distance a point moves per round toward its nearest anchor and the mean."""

    to_anchor: float = 0.01
    to_mean: float = 0.012

    @property
    def kept(self) -> float:
        """The remaining weight, applied to the point's current position."""
        return 1 - self.to_anchor - self.to_mean

    @property
    def keeps_order(self) -> bool:
        return self.to_anchor >= 0 and 0 < self.kept <= 1


def add_deviation_from_mean(points: DataFrame, mean: float | None = None) -> DataFrame:
    """Add ``mean_x`` and each point's ``deviation`` from it. Passing ``mean`` avoids a scan."""
    if mean is None:
        (mean,) = points.agg(avg("x")).first()
    mean_x = lit(mean).cast("double")
    return points.withColumns({"mean_x": mean_x, "deviation": col("x") - mean_x})


def shrink_step(
    points: DataFrame,
    anchors: DataFrame,
    weights: PullWeights = PullWeights(),
    mean: float | None = None,
) -> DataFrame:
    """Add ``new_x``, each point's position after one round."""
    x = col("x")
    anchor_step = step_toward(x, col("ax"), weights.to_anchor)
    mean_step = step_toward(x, col("mean_x"), weights.to_mean)
    assigned_df = assign_nearest_anchor(add_deviation_from_mean(points, mean), anchors)
    return assigned_df.select(
        *points.columns, (x + anchor_step + mean_step).alias("new_x")
    )


class PositionMap:
    """A piecewise linear map from initial positions in ``[low, high]`` to current positions.

    Points that had the same nearest anchor in every round form a segment, in which an initial ``x``
    maps to ``slope * x + offset``. A round splits at most one segment per anchor cell boundary.
    """

    def __init__(
        self, anchors: AnchorList, weights: PullWeights, low: float, high: float
    ):
        if not anchors.ids.size:
            raise ValueError("there is no anchor with a finite position")
        anchor_indices, self._borders = anchors.territories()
        self.targets = anchors.positions[anchor_indices]
        self._pull, self._high = weights, high
        self._starts = np.array([low])
        self._offsets = np.zeros(1)
        self._slope = 1.0
        self.thresholds = self._borders

    def advance(self, mean: float) -> None:
        """Apply one round and recompute the initial positions where the nearest anchor changes."""
        in_range = (self._starts[0] < self.thresholds) & (self.thresholds <= self._high)
        starts = np.union1d(self._starts, self.thresholds[in_range])
        offsets = self._offsets[np.searchsorted(self._starts, starts, "right") - 1]
        targets = self.targets[np.searchsorted(self.thresholds, starts, "right")]
        weights = self._pull
        self._starts = starts
        self._offsets = (
            weights.kept * offsets
            + weights.to_anchor * targets
            + weights.to_mean * mean
        )
        self._slope = max(weights.kept * self._slope, sys.float_info.min)

        mapped_starts = self._slope * starts + self._offsets
        segment = np.maximum(
            np.searchsorted(mapped_starts, self._borders, "right") - 1, 0
        )
        with np.errstate(over="ignore"):
            crossings = (self._borders - self._offsets[segment]) / self._slope
        self.thresholds = np.clip(
            crossings, starts[segment], np.append(starts[1:], np.inf)[segment]
        )

    def move(self, points: DataFrame) -> DataFrame:
        """Replace each initial ``x`` with its current position."""
        indexed_df = add_search_index(
            points, "_piece", col("x"), self._starts[1:].tolist()
        )
        offset = get(
            array_literal(points.sparkSession, self._offsets.tolist()), col("_piece")
        )
        return indexed_df.withColumn("x", col("x") * self._slope + offset).drop(
            "_piece"
        )


def compute_mean_traces(
    histogram: Histogram,
    anchors: AnchorList,
    weight_sets: Sequence[PullWeights],
    rounds: int,
    initial_traces: Sequence[Sequence[float]] | None = None,
    on_progress: Callable[[list[list[float]]], None] = lambda traces: None,
) -> list[list[float]]:
    """Return the mean position after each round for each weight set, sharing scans across sets.

    The total number of rounds must not exceed ``max_steps_per_attempt`` for these anchors. To
    resume, set ``initial_traces`` to the partial traces ``on_progress`` receives before a scan.
    """
    traces = [list(trace) for trace in initial_traces or [()] * len(weight_sets)]

    def extend_traces() -> None:
        for weights, trace in zip(weight_sets, traces):
            _extend_trace(histogram, anchors, weights, rounds, trace)
        on_progress(traces)

    histogram.settle(extend_traces)
    return traces


def _extend_trace(
    histogram: Histogram,
    anchors: AnchorList,
    weights: PullWeights,
    rounds: int,
    trace: list[float],
) -> None:
    """Run all remaining rounds, appending means only while the histogram counts are exact."""
    position_map = position_map_from_trace(histogram, anchors, weights, trace)
    mean = trace[-1] if trace else histogram.total / histogram.count
    for _ in range(len(trace), rounds):
        mean_target = (
            histogram.counts_between(position_map.thresholds)
            @ position_map.targets
            / histogram.count
        )
        position_map.advance(mean)
        mean += weights.to_anchor * (float(mean_target) - mean)
        if not histogram.has_guessed:
            trace.append(mean)


def position_map_from_trace(
    histogram: Histogram,
    anchors: AnchorList,
    weights: PullWeights,
    trace: Sequence[float],
) -> PositionMap:
    """Rebuild the position map by replaying a trace. The per-round means fully determine it."""
    position_map = PositionMap(anchors, weights, histogram.low, histogram.high)
    for mean in [histogram.total / histogram.count, *trace][:-1]:
        position_map.advance(mean)
    return position_map


def fit_anchors(
    points: DataFrame,
    anchors: DataFrame,
    rounds: int = 20,
    max_collected: int | None = None,
) -> DataFrame:
    """Move every anchor to the mean of its nearest points, ``rounds`` times (Lloyd's algorithm).

    Anchors with no points do not move. Returns ``fitted_ax`` and the last round's ``point_count``.
    """
    if rounds < 1:
        raise ValueError("fitting takes at least one round")
    anchor_list = AnchorList.if_small(anchors, max_collected)
    if (
        anchor_list is None
        or (rounds_per_batch := max_steps_per_attempt(len(anchor_list.ids))) < 2
    ):
        return _fit_from_dataframe(points, anchors, rounds, max_collected)

    histogram = Histogram(points, "x")
    fitted = anchor_list
    counts = np.zeros(len(anchor_list.ids))
    for completed_rounds in range(
        0, rounds if histogram.count and anchor_list.ids.size else 0, rounds_per_batch
    ):
        fit_batch = partial(
            _fit_from_histogram,
            histogram,
            fitted,
            min(rounds_per_batch, rounds - completed_rounds),
        )
        fitted, counts = histogram.settle(fit_batch)
    columns = [fitted.ids, fitted.positions, counts.astype("int64")]
    table = pa.table(columns, names=["anchor_id", "fitted_ax", "point_count"])
    return points.sparkSession.createDataFrame(table)


def _fit_from_histogram(
    histogram: Histogram, anchors: AnchorList, rounds: int
) -> tuple[AnchorList, np.ndarray]:
    for _ in range(rounds):
        anchor_indices, boundaries = anchors.territories()
        counts, totals = np.zeros((2, len(anchors.ids)))
        counts[anchor_indices] = histogram.counts_between(boundaries)
        totals[anchor_indices] = histogram.totals_between(boundaries)
        positions = np.divide(
            totals, counts, out=anchors.positions.copy(), where=counts > 0
        )
        anchors = replace(anchors, positions=positions)
    return anchors, counts


@tidies_up
def _fit_from_dataframe(
    points: DataFrame, anchors: DataFrame, rounds: int, max_collected: int | None
) -> DataFrame:
    for _ in range(rounds):
        centroids_df = (
            assign_nearest_anchor(points, anchors, max_collected)
            .groupBy("anchor_id")
            .agg(avg("x").alias("centre"), count("*").alias("point_count"))
        )
        joined_df = filter_valid_anchors(anchors).join(
            centroids_df, "anchor_id", "left"
        )
        anchors = materialize(joined_df.withColumn("ax", coalesce("centre", "ax")))
    return anchors.select(
        "anchor_id", col("ax").alias("fitted_ax"), "point_count"
    ).fillna(0)
