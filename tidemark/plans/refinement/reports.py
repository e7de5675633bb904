"""Reports over points and anchors. Points without a finite position are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from tidemark.functions.numeric import is_finite, step_toward
from tidemark.operators import nearest
from tidemark.operators.histogram import Histogram, max_steps_per_attempt
from tidemark.operators.refine import PullWeights, compute_mean_traces
from tidemark.plans.refinement.jobs import ROUNDS, Refinement, trace_to_dataframe
from tidemark.storage import create_scratch_path

ANCHOR_PERMILLES = (5, 10, 20)


def global_mean(points: DataFrame) -> DataFrame:
    """Return one row with the valid and invalid point counts and the mean of the valid points."""
    is_valid = is_finite(col("x"))
    return points.agg(
        count_if(is_valid).alias("usable"),
        count_if(~is_valid).alias("unusable"),
        avg(when(is_valid, col("x"))).alias("mean_x"),
    )


def nearest_anchor(
    points: DataFrame, anchors: DataFrame, weights: PullWeights = PullWeights()
) -> DataFrame:
    """Return each point's nearest anchor, the distance to it, and one round's step toward it."""
    x, ax = col("x"), col("ax")
    return nearest.assign_nearest_anchor(
        nearest.filter_valid_points(points), anchors
    ).select(
        "point_id",
        "anchor_id",
        F.abs(ax - x).alias("distance"),
        step_toward(x, ax, weights.to_anchor).alias("pull"),
    )


def approx_refine_trace(
    points: DataFrame,
    anchors: DataFrame,
    permilles: Sequence[int] = ANCHOR_PERMILLES,
    rounds: int = ROUNDS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Estimate per-round means for several anchor weights without updating the input points.

    Weights are given in thousandths. In any round, at most a fraction ``tolerance`` of the points
    is assigned to the wrong side of a boundary between anchors. This avoids the final passes that
    an exact trace requires.
    """
    spark = points.sparkSession
    weight_configs = [PullWeights(to_anchor=permille / 1000) for permille in permilles]
    anchor_list = nearest.AnchorList.if_small(anchors)
    within_step_limit = anchor_list and len(
        weight_configs
    ) * rounds <= max_steps_per_attempt(len(anchor_list.ids))
    histogram = Histogram(nearest.filter_valid_points(points), "x", tolerance)
    if (
        within_step_limit
        and histogram.count
        and all(weights.keeps_order for weights in weight_configs)
    ):
        traces = compute_mean_traces(histogram, anchor_list, weight_configs, rounds)
    else:
        with create_scratch_path(spark, "traces") as folder:
            jobs = (
                Refinement(
                    points, anchors, folder / str(index), weights, tolerance=tolerance
                )
                for index, weights in enumerate(weight_configs)
            )
            traces = [job.means(rounds) for job in jobs]
    trace_dfs = (
        trace_to_dataframe(spark, means).select(lit(permille), "*")
        for permille, means in zip(permilles, traces)
    )
    return reduce(DataFrame.union, trace_dfs).toDF(
        "anchor_permille", "round_no", "estimated_mean"
    )
