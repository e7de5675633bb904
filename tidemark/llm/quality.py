"""Document quality grading with ordinal cumulative-link regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades:
``P(grade > k-th grade) = sigmoid(score - thresholds[k])``. This is McCullagh's proportional odds
model (1980). It is fitted on a bounded sample of the rated documents, then scores the whole corpus
in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, get
from pyspark.sql.types import StructType

from tidemark.llm.tables import (
    deduplicate_by_key,
    sample_by_id,
    materialize_table,
    get_texts_by_id,
)
from tidemark.llm.text_features import extract_hashed_features
from tidemark.llm.workers import map_texts, to_strings
from tidemark.operators.search import array_literal
from tidemark.storage import temporary_tables

_GRADES_SCHEMA = (
    "score double, expected_grade double, tail_probability double, kept boolean"
)
_FEATURE_ENTRY_SCHEMA = "example int, feature int, value float"

_PRIOR_EXAMPLES = 3


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the training ``grades``, the thresholds between them, and non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    bits: int

    def scores(self, texts: list[str]) -> np.ndarray:
        rows, columns, values = extract_hashed_features(texts, self.bits)
        weight_index = np.searchsorted(self.columns, columns)
        has_weight = np.append(self.columns, -1)[weight_index] == columns
        terms = values[has_weight] * self.weights[weight_index[has_weight]]
        return np.bincount(rows[has_weight], terms, len(texts)).astype(float)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return a probability matrix with one row per score and one column per grade."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(cutpoints - scores[:, None]), axis=1)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    bits: int = 24,
    l1_penalty: float = 0.01,
    n_passes: int = 3,
    features_per_pass: int = 200,
    n_steps: int = 500,
) -> OrdinalModel:
    """Fit the model to documents and their ``ratings`` (``doc_id``, ``grade``; higher is better).

    Trains on at most ``max_examples`` rated documents, sampled by a hash of the id. In each of
    ``n_passes`` passes, Spark selects the ``features_per_pass`` features that best explain the
    residuals. Only selected features are collected to the driver, for ``n_steps`` of gradient
    descent. The L1 regularization strength is ``l1_penalty`` divided by the square root of the
    number of examples. This keeps most word weights at zero, so long texts do not accumulate
    noise. Null grades are ignored, and a document with multiple ratings gets the lowest grade.
    """
    if min(max_examples, n_passes, features_per_pass) < 1:
        raise ValueError("a fit needs at least one example, one pass and one feature")
    texts = get_texts_by_id(docs)
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    sample = sample_by_id(
        grades.join(texts, "doc_id", "left_semi"), "doc_id", max_examples
    )
    levels, targets = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(levels, np.empty(0), np.empty(0, int), np.empty(0), bits)

    example_ids = pa.table(
        {"doc_id": sample["doc_id"], "example": np.arange(len(targets))}
    )
    training_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(example_ids)), "doc_id"
    )
    features = np.empty(0, int)
    residuals = targets - targets.mean()
    with temporary_tables():
        entries = materialize_table(
            map_texts(
                training_texts,
                partial(_extract_feature_entries, bits=bits),
                _FEATURE_ENTRY_SCHEMA,
            )
        )
        for _ in range(n_passes):
            is_active = col("feature").isin(features.tolist())
            new_features = _select_top_features(
                entries.filter(~is_active), residuals, features_per_pass
            )
            selected_entries = entries.filter(
                is_active | col("feature").isin(new_features)
            )
            matrix = _SparseMatrix.of(selected_entries.toArrow(), len(targets))
            weights, thresholds = _maximize_likelihood(
                matrix, targets, l1_penalty / np.sqrt(len(targets)), n_steps
            )
            features = matrix.features[weights != 0]
            residuals = ordinal_loss(matrix.times(weights), thresholds, targets)[
                1
            ] * len(targets)
    return OrdinalModel(levels, thresholds, features, weights[weights != 0], bits)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` to the documents.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
    ``min_probability``. Null text is treated as empty, and identical texts get identical results.
    A model fitted without any ratings returns null estimates and keeps every document.

    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other
    columns pass through; existing columns with the output names are overwritten. Empty input
    returns no rows.
    """
    added_fields = StructType.fromDDL(_GRADES_SCHEMA)
    docs = deduplicate_by_key(docs.drop(*added_fields.names), "doc_id", "text")

    def grade_batch(batch: pa.RecordBatch) -> list:
        scores = model.scores(to_strings(batch["text"]))
        if not len(model.grades):
            nulls = pa.nulls(len(batch), pa.float64())
            return [*batch.columns, scores, nulls, nulls, np.ones(len(batch), bool)]
        probabilities = model.probabilities(scores)
        tail_probability = probabilities[:, model.grades >= min_grade].sum(axis=1)
        expected_grade = (probabilities * model.grades).sum(axis=1)
        return [
            *batch.columns,
            scores,
            expected_grade,
            tail_probability,
            tail_probability >= min_probability,
        ]

    return map_texts(docs, grade_batch, StructType([*docs.schema, *added_fields]))


def _extract_feature_entries(batch: pa.RecordBatch, bits: int) -> list:
    rows, features, values = extract_hashed_features(to_strings(batch["text"]), bits)
    return [batch["example"].take(rows), features, values]


def _select_top_features(
    entries: DataFrame, residuals: np.ndarray, n_features: int
) -> list[int]:
    """Return the ``n_features`` features most strongly correlated with the residuals."""
    value, n_examples = col("value"), len(residuals)
    residual = get(array_literal(entries.sparkSession, residuals.tolist()), "example")
    variance = (F.sum(value * value) + _PRIOR_EXAMPLES) / n_examples - (
        F.sum(value) / n_examples
    ) ** 2
    # Cast to single precision so that summation order across tasks does not break ties.
    strength = (F.sum("product") ** 2 / variance).cast("float").alias("strength")
    scored = (
        entries.withColumn("product", value * residual).groupBy("feature").agg(strength)
    )
    return [
        row.feature
        for row in scored.orderBy(desc("strength"), "feature").take(n_features)
    ]


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse (COO) design matrix in which column ``j`` is the hashed feature ``features[j]``."""

    height: int
    features: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, n_rows: int) -> _SparseMatrix:
        """Build the matrix, sorting entries so that sums and the model ignore partitioning."""
        column_names = ("example", "feature", "value")
        entries = entries.sort_by([(name, "ascending") for name in column_names])
        rows, feature_hashes, values = (
            entries[name].to_numpy() for name in column_names
        )
        features = np.unique(feature_hashes)
        return cls(
            n_rows,
            features,
            rows.astype(np.intp),
            features.searchsorted(feature_hashes),
            values,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], len(self.features)
        )

    def means_and_spreads(self) -> tuple[np.ndarray, np.ndarray]:
        """Return column means and standard deviations, smoothed to avoid overfitting rare words."""
        means = self.transposed_times(np.full(self.height, 1 / self.height))
        sum_squares = np.bincount(self.columns, self.values**2, len(self.features))
        return means, np.sqrt((sum_squares + _PRIOR_EXAMPLES) / self.height - means**2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood and its gradients w.r.t. scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    low = cutpoints[targets] - scores
    high = cutpoints[targets + 1] - scores
    # Factor sigmoid(high) - sigmoid(low) to avoid catastrophic cancellation far from the thresholds.
    gap_factor = -np.expm1(low - high)
    loss = np.logaddexp(0, -high) + np.logaddexp(0, low) - np.log(gap_factor)
    grad_low = _sigmoid(low) + 1 / gap_factor - 1
    grad_high = _sigmoid(high) - 1 / gap_factor
    grad_cutpoints = np.bincount(targets, grad_low, len(cutpoints)) + np.bincount(
        targets + 1, grad_high, len(cutpoints)
    )
    return (
        loss.mean(),
        -(grad_low + grad_high) / len(scores),
        grad_cutpoints[1:-1] / len(scores),
    )


def _maximize_likelihood(
    matrix: _SparseMatrix, targets: np.ndarray, l1_penalty: float, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by accelerated proximal gradient descent with backtracking.

    This is FISTA (Beck and Teboulle, 2009). The parameters are the weights, the first threshold
    and the log gaps between consecutive thresholds, which keeps the thresholds ordered. Features
    are standardized; otherwise common words would force a step size too small for rare ones.
    """
    n_features = len(matrix.features)
    means, stds = matrix.means_and_spreads()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = params[:n_features] / stds
        return weights, np.cumsum(
            [params[n_features] + means @ weights, *np.exp(params[n_features + 1 :])]
        )

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weights, thresholds = unpack_params(params)
        return ordinal_loss(matrix.times(weights), thresholds, targets)

    params = lookahead = np.zeros(n_features + targets.max())
    step_size = 1.0
    for step in range(n_steps):
        loss, grad_scores, grad_thresholds = compute_loss(lookahead)
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *np.exp(lookahead[n_features + 1 :]),
        ]
        grad_weights = (
            matrix.transposed_times(grad_scores) + grad_gaps[0] * means
        ) / stds
        gradient = np.concatenate([grad_weights, grad_gaps])
        while True:
            candidate = lookahead - step_size * gradient
            shrinkage = step_size * l1_penalty / stds
            candidate[:n_features] -= np.clip(
                candidate[:n_features], -shrinkage, shrinkage
            )
            delta = candidate - lookahead
            if (
                compute_loss(candidate)[0]
                <= loss + delta @ (gradient + delta / (2 * step_size)) + 1e-12
            ):
                break
            step_size /= 2
        params, lookahead = candidate, candidate + step / (step + 3) * (
            candidate - params
        )
        step_size = min(step_size * 1.1, 100.0)
    return unpack_params(params)
