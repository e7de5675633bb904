"""The refinement job, which can be stopped and resumed from a checkpoint."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, bit_xor, col, xxhash64

from tidemark.operators.histogram import Histogram, max_steps_per_attempt
from tidemark.operators.nearest import (
    AnchorList,
    assign_nearest_anchor,
    filter_valid_anchors,
    filter_valid_points,
)
from tidemark.operators.refine import (
    PullWeights,
    position_map_from_trace,
    shrink_step,
    compute_mean_traces,
)
from tidemark.storage import SharedPath, pin_or_validate_settings
from tidemark.streaming.tables import SnapshotTable

ROUNDS = 500


def trace_to_dataframe(spark: SparkSession, means: Sequence[float | None]) -> DataFrame:
    """Convert per-round means to a DataFrame of zero-based ``round_no`` and ``mean_x``."""
    round_numbers = pa.array(range(len(means)), pa.int32())
    return spark.createDataFrame(
        pa.table({"round_no": round_numbers, "mean_x": pa.array(means, "f8")})
    )


def _checksum(df: DataFrame) -> int | None:
    """Compute an order-independent checksum of a set of distinct rows."""
    return df.agg(bit_xor(xxhash64(*df.columns))).first()[0]


class Refinement:
    """Iteratively moves every point toward its nearest anchor and the global mean.

    Completed rounds are checkpointed in ``folder``, and a job on the same folder resumes from the
    latest one. Rounds run in chunks (``_stretch``) whose size is limited by the number of anchors:
    500 rounds take one chunk for up to 262 anchors and four for 1,000. Within a chunk the means
    determine every position, so the points are checkpointed only between chunks. ``tolerance`` is
    passed to the histogram.
    """

    def __init__(
        self,
        points: DataFrame,
        anchors: DataFrame,
        folder: str | SharedPath,
        weights: PullWeights = PullWeights(),
        max_listed: int | None = None,
        tolerance: float = 0.0,
    ):
        self.spark = points.sparkSession
        self.folder = SharedPath(self.spark, folder)
        self.points = filter_valid_points(points).select("point_id", "x")
        self.anchors = anchors
        self.pull = weights
        self.tolerance = tolerance
        self.trace_file = self.folder / "trace.txt"
        self.final = SnapshotTable(
            self.folder / "final", "point_id bigint, final_x double, anchor_id bigint"
        )
        self._saved_means = self.folder / "means.json"
        self._saved_points = SnapshotTable(self.folder / "rounds", self.points.schema)
        self._listed = (
            AnchorList.if_small(anchors, max_listed) if weights.keeps_order else None
        )
        self._stretch = (
            max(max_steps_per_attempt(len(self._listed.ids)), 1) if self._listed else 1
        )
        self._histogram: tuple[int, Histogram] | None = None

        checksums = {
            "points": _checksum(self.points),
            "anchors": _checksum(filter_valid_anchors(anchors)),
        }
        self._has_points = checksums["points"] is not None
        algorithm_settings = {"stretch": self._stretch, "tolerance": tolerance}
        pin_or_validate_settings(
            self.folder, {**checksums, **asdict(weights), **algorithm_settings}
        )

    def means(self, rounds: int = ROUNDS) -> list[float | None]:
        """Run any rounds not yet checkpointed, and return the mean after every round."""
        if not self._has_points:
            return [None] * rounds
        means = (
            json.loads(self._saved_means.read_text())
            if self._saved_means.exists()
            else []
        )
        if len(means) > rounds:
            raise ValueError(f"{self.folder} is already past round {rounds}")
        while len(means) < rounds:
            means = self._finish_stretch(means, rounds)
        return means

    def write_trace(self, rounds: int = ROUNDS) -> DataFrame:
        """Write one line per round to ``trace_file``, and return the trace in full precision."""
        means = self.means(rounds)
        lines = (
            f"{round_no}\t{mean:.6f}\n"
            for round_no, mean in enumerate(means)
            if mean is not None
        )
        self.trace_file.write_text("".join(lines))
        return trace_to_dataframe(self.spark, means)

    def write_points(self, rounds: int = ROUNDS) -> DataFrame:
        """Write each point's final position and nearest anchor to ``final``, and read them back."""
        means = self.means(rounds)
        refined = self._points_after(rounds if self._has_points else 0, means)
        assigned = assign_nearest_anchor(refined, self.anchors)
        return self.final.replace(assigned.withColumnRenamed("x", "final_x"))

    def _finish_stretch(self, means: list[float], rounds: int) -> list[float]:
        chunk_start = len(means) - len(means) % self._stretch

        def checkpoint_means(traces: list[list[float]]) -> None:
            self._saved_means.write_text(json.dumps(means[:chunk_start] + traces[0]))

        if self._stretch == 1:
            traces = [
                list(self._saved_after(chunk_start + 1, means).agg(avg("x")).first())
            ]
            checkpoint_means(traces)
        else:
            histogram = self._histogram_after(chunk_start, means)
            chunk_size = min(self._stretch, rounds - chunk_start)
            traces = compute_mean_traces(
                histogram,
                self._listed,
                [self.pull],
                chunk_size,
                [means[chunk_start:]],
                checkpoint_means,
            )
        return means[:chunk_start] + traces[0]

    def _points_after(self, rounds: int, means: list[float]) -> DataFrame:
        if not rounds:
            return self.points
        if self._saved_points.exists(rounds):
            return self._saved_points.read(before=rounds + 1)
        chunk_start = rounds - 1 - (rounds - 1) % self._stretch
        points = self._saved_after(chunk_start, means)
        if self._stretch == 1:
            mean = means[chunk_start - 1] if chunk_start else None
            updated = shrink_step(points, self.anchors, self.pull, mean)
            return updated.select("point_id", col("new_x").alias("x"))
        histogram = self._histogram_after(chunk_start, means)
        return position_map_from_trace(
            histogram, self._listed, self.pull, means[chunk_start:rounds]
        ).move(points)

    def _saved_after(self, rounds: int, means: list[float]) -> DataFrame:
        points = self._points_after(rounds, means)
        if not rounds or self._saved_points.exists(rounds):
            return points
        return self._saved_points.replace(points, rounds)

    def _histogram_after(self, rounds: int, means: list[float]) -> Histogram:
        if self._histogram is None or self._histogram[0] != rounds:
            points = self._saved_after(rounds, means)
            self._histogram = rounds, Histogram(points, "x", self.tolerance)
        return self._histogram[1]
