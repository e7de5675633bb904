"""A model of the probability that a sender is unreachable at its next reading.

The features are the sender's current reachability and its run length, since a long outage tends
to continue. The model is a lookup table of observed offline rates for each such state. Rates for
rare states are smoothed toward the baseline rate, which depends only on ``reachable``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    try_divide,
    when,
)

from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import (
    WindowOrdering,
    add_lookback_columns,
    add_row_numbers,
)
from tidemark.plans.telemetry.readings import SENDER_KEY
from tidemark.sources.tables import write_table
from tidemark.storage import SharedPath, materialize

logger = logging.getLogger(__name__)

TRAINING_PERCENT = 80

# Lower bounds of the run-length buckets: 1, 2 to 3, 4 to 7, 8 to 15, and 16 or more readings.
RUN_LENGTHS = (1, 2, 4, 8, 16)

# Smoothing strength: with this many examples, a state's rate and the baseline have equal weight.
PRIOR_EXAMPLES = 50

_FEATURE_COLUMNS = ("reachable", "run_length")


def build_outage_examples(raw_readings: DataFrame) -> DataFrame:
    """Build features and a ``next_offline`` label for every reading except each sender's last.

    Each example is built at the following reading, which supplies the label. Its features come
    only from the rows before that one.
    """
    is_reachable = col("reachable")

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def has_min_run_length(length: int) -> Column:
            frame = window.rowsBetween(-length, -1)
            return (
                F.abs(F.sum(when(is_reachable, 1).otherwise(-1)).over(frame)) == length
            )

        buckets = (
            when(has_min_run_length(length), length) for length in reversed(RUN_LENGTHS)
        )
        return {
            "previous_seq": lag("seq").over(window),
            "was_reachable": lag(is_reachable).over(window),
            "run_length": coalesce(*buckets),
        }

    readings = raw_readings.select("seq", *SENDER_KEY, "reachable")
    ordering = WindowOrdering.of(readings, ["seq"], SENDER_KEY, has_copies=True)
    return (
        add_lookback_columns(readings, ordering, max(RUN_LENGTHS), build_lag_features)
        .dropna(subset="previous_seq")
        .select("previous_seq", "was_reachable", "run_length", ~is_reachable)
        .toDF("seq", *_FEATURE_COLUMNS, "next_offline")
    )


def split_by_arrival(
    examples: DataFrame, train_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Split the examples by ``seq`` into the first ``train_percent``, rounded down, and the rest."""
    train_size = examples.count() * train_percent // 100
    numbered = add_row_numbers(
        examples.select("seq"), WindowOrdering.of(examples, ["seq"]), "number"
    )
    (cutoff_seq,) = (
        numbered.filter(col("number") == train_size).agg(F.max("seq")).first()
    )
    is_train = lit(False) if cutoff_seq is None else col("seq") <= cutoff_seq
    return examples.filter(is_train), examples.filter(~is_train)


def train(examples: DataFrame) -> DataFrame:
    """Fit the model: one row per state, with its smoothed ``probability`` and ``baseline`` rate."""
    all_states = (
        examples.sparkSession.range(1, numPartitions=1)
        .select(explode(lit([False, True])).alias("reachable"))
        .withColumn("run_length", explode(lit(list(RUN_LENGTHS))))
    )
    state_counts = (
        examples.unionByName(all_states, allowMissingColumns=True)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count("seq").alias("examples"), count_if("next_offline").alias("offline"))
    )
    window = Window.partitionBy("reachable")
    baseline_rate = try_divide(
        F.sum("offline").over(window), F.sum("examples").over(window)
    )
    smoothed_rate = (col("offline") + col("baseline") * PRIOR_EXAMPLES) / (
        col("examples") + PRIOR_EXAMPLES
    )
    with_baseline = state_counts.withColumn(
        "baseline", coalesce(baseline_rate, lit(0.5))
    )
    return with_baseline.withColumn("probability", smoothed_rate)


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's ``probability`` and ``baseline`` to each example."""
    return lookup_join(
        examples,
        model.select(*_FEATURE_COLUMNS, "probability", "baseline"),
        _FEATURE_COLUMNS,
    )


def mean_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of the baseline."""
    label = col("next_offline").cast("double")
    return predictions.agg(
        count("*").alias("examples"),
        avg((col("probability") - label) ** 2).alias("model_error"),
        avg((col("baseline") - label) ** 2).alias("baseline_error"),
    )


def train_and_evaluate(raw_readings: DataFrame, folder: str | SharedPath) -> DataFrame:
    """Train on the earlier examples and return predictions for the later ones.

    The ``model`` and its ``errors`` are saved as tables in ``folder``.
    """
    train_df, test_df = split_by_arrival(
        materialize(build_outage_examples(raw_readings)), TRAINING_PERCENT
    )
    predictions = predict(test_df, write_table(train(train_df), f"{folder}/model"))
    metrics = write_table(mean_squared_errors(predictions), f"{folder}/errors").first()
    logger.info("outage model on held-out readings: %s", metrics.asDict())
    return predictions.select("seq", "next_offline", "probability")
