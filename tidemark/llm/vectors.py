"""Validation and L2 normalization of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is non-null, nonzero and has only finite components."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded float64 matrix of the L2-normalized vectors, and their dimensions."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions
