"""An adaptive histogram of a large column, refined with Spark wherever it is too coarse.

Some iterative algorithms only need counts and sums between a few thresholds that depend on the
previous step. Querying Spark would take one pass per step. Instead, all steps run against the
histogram, which interpolates when a threshold falls inside a cell. A single pass then subdivides
all such cells. If no threshold falls inside a cell during an attempt, all its counts are exact.

Each of these cells is also split at the threshold itself, so every pass resolves at least the first
inexact step, and usually most of them. Regardless of data size, a pass returns at most
``MAX_CELLS`` cells, and at most twice that many are kept in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, least, lit, when

from tidemark.operators.search import array_literal, add_search_index

# Maximum number of thresholds that one attempt may query.
MAX_THRESHOLDS = 1 << 17
MAX_CELLS = 8 * MAX_THRESHOLDS

_DEFAULT_CELLS_PER_PASS = 32_768
_PARTS_PER_RANGE = (16, 2048)

T = TypeVar("T")

_CELL_DTYPE = np.dtype(
    [("low", "f8"), ("high", "f8"), ("count", "i8"), ("total", "f8")]
)


def max_steps_per_attempt(thresholds_per_step: int) -> int:
    """Return the number of iteration steps that fit in one attempt."""
    return MAX_THRESHOLDS // max(thresholds_per_step, 1)


class Histogram:
    """Disjoint cells over a column of finite doubles, each with its exact range, count and sum.

    Interpolating within a cell does not trigger refinement if the cell holds at most a
    ``tolerance`` fraction of the values.
    """

    def __init__(self, df: DataFrame, column: str, tolerance: float = 0.0):
        self._values = df.select(col(column).alias("value"))
        self._asked: list[np.ndarray] = []
        self._cuts: list[np.ndarray] = []
        self._set_cells(_aggregate_cells(self._values, lit(0)))
        self.count = int(self._cells["count"].sum())
        self.total = float(self._cells["total"].sum())
        self.low = float(self._cells["low"].min(initial=np.inf))
        self.high = float(self._cells["high"].max(initial=-np.inf))
        self._tolerated = tolerance * self.count

    @property
    def has_guessed(self) -> bool:
        """Whether any query in the current attempt returned an estimate beyond the tolerance."""
        return bool(self._cuts)

    def __len__(self) -> int:
        return len(self._cells)

    def counts_between(self, thresholds: np.ndarray) -> np.ndarray:
        """Count the values in each range delimited by ascending thresholds, including the tails."""
        cell_index, fraction = self._locate(thresholds)
        count_below = (
            self._count_before[cell_index] + fraction * self._cells["count"][cell_index]
        )
        return np.diff(count_below, prepend=0, append=self.count)

    def totals_between(self, thresholds: np.ndarray) -> np.ndarray:
        """Sum the values in the same ranges as ``counts_between``."""
        cell_index, fraction = self._locate(thresholds)
        cells = self._cells[cell_index]
        is_past_cell = fraction == 1
        partial_sums = np.where(
            is_past_cell, 0, fraction * cells["count"] * (cells["low"] + thresholds) / 2
        )
        full_sums = [
            run.sum()
            for run in np.split(self._cells["total"], cell_index + is_past_cell)
        ]
        return full_sums + np.diff(partial_sums, prepend=0, append=0)

    def settle(self, attempt: Callable[[], T]) -> T:
        """Rerun ``attempt``, refining the histogram between runs, until it needs no estimates."""
        while True:
            self._asked, self._cuts = [], []
            result = attempt()
            if not self.has_guessed:
                return result
            self.sharpen()

    def sharpen(self) -> None:
        """Subdivide the cells that required interpolation, in one pass over the data.

        Adjacent cells are subdivided too, since more accurate counts shift the later thresholds.
        """
        if len(self) > MAX_CELLS:
            self._merge_idle_cells()
        split_points = np.concatenate(self._cuts)
        nearby = self._cells_around(split_points, reach=1)
        to_split = nearby[self._cells["low"][nearby] < self._highs[nearby]]
        lows = np.union1d(self._cells["low"][to_split], split_points)
        highs = np.minimum(
            self._highs[self._highs.searchsorted(lows)], [*lows[1:], np.inf]
        )
        num_parts = np.clip(_DEFAULT_CELLS_PER_PASS // len(lows), *_PARTS_PER_RANGE)
        num_parts = int(min(num_parts, MAX_CELLS // len(lows)))

        spark = self._values.sparkSession
        value = col("value")
        cell = col("cell")
        low, high = (
            get(array_literal(spark, bounds.tolist()), cell - 1)
            for bounds in (lows, highs)
        )
        binned = add_search_index(self._values, "cell", value, lows.tolist())
        binned = binned.withColumns({"low": low, "high": high})
        fraction = expr("try_divide(value - low, high - low)")
        part_index = least(floor(fraction * num_parts), lit(num_parts - 1))
        refined = _aggregate_cells(
            binned, when(value <= col("high"), cell * num_parts + part_index)
        )
        self._set_cells(np.concatenate([np.delete(self._cells, to_split), refined]))

    def _cells_around(self, thresholds: np.ndarray, reach: int) -> np.ndarray:
        """Return the cell indices from one before each threshold's cell to ``reach`` after it."""
        nearby = np.add.outer(
            self._highs.searchsorted(thresholds), range(-1, reach + 1)
        )
        return np.unique(np.clip(nearby, 0, len(self) - 1))

    def _merge_idle_cells(self) -> None:
        """Merge each run of cells that is not near any threshold queried in the last attempt."""
        starts = np.union1d(
            [0], self._cells_around(np.concatenate(self._asked), reach=2)
        )
        merged = self._cells[starts]
        for name, ufunc in {
            "high": np.maximum,
            "count": np.add,
            "total": np.add,
        }.items():
            merged[name] = ufunc.reduceat(self._cells[name], starts)
        self._set_cells(merged)

    def _set_cells(self, cells: np.ndarray) -> None:
        self._cells = cells[np.argsort(cells["low"])]
        self._highs = self._cells["high"].copy()
        self._count_before = np.cumsum(self._cells["count"]) - self._cells["count"]

    def _locate(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each threshold's cell index and the fraction of that cell's values below it."""
        cell_index = np.minimum(
            np.searchsorted(self._highs, thresholds), len(self._cells) - 1
        )
        cells = self._cells[cell_index]
        low, high = cells["low"], cells["high"]
        is_inside = (low < thresholds) & (thresholds <= high)
        self._asked.append(thresholds)
        if (
            split_points := thresholds[is_inside & (cells["count"] > self._tolerated)]
        ).size:
            self._cuts.append(split_points)
        fraction = (thresholds > high).astype(float)
        # The cell's min is below the threshold and its max is not; assume the rest are uniform.
        low = low[is_inside]
        high = high[is_inside]
        count = cells["count"][is_inside]
        fraction[is_inside] = (
            1 + (count - 2) * (thresholds[is_inside] - low) / (high - low)
        ) / count
        return cell_index, fraction


def _aggregate_cells(values: DataFrame, cell_id: Column) -> np.ndarray:
    """Collect statistics per ``cell_id``, which must have bounded cardinality. Skip null ids."""
    aggregates = {"low": F.min, "high": F.max, "count": F.count, "total": F.sum}
    table = (
        values.groupBy(cell_id.alias("id"))
        .agg(
            *(aggregate("value").alias(name) for name, aggregate in aggregates.items())
        )
        .toArrow()
        .drop_null()
    )
    cells = np.empty(len(table), _CELL_DTYPE)
    for name in aggregates:
        cells[name] = table[name]
    return cells
