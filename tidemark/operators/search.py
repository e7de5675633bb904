"""Embed small tables in a query plan as literals and run binary searches over them."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType

_SMALL_ARRAY_LENGTH = 64


def collect_if_small(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    return table if len(table) <= limit else None


def build_pushdown_filter(
    keys_df: DataFrame, key: str, max_literals: int = _SMALL_ARRAY_LENGTH
) -> Column:
    """Build a literal predicate that matches every ``key`` in ``keys_df``, for data skipping.

    The lowest ``max_literals`` keys are matched individually and the rest by one range. Keys such
    as ids and timestamps increase, so the outliers that would widen a range are at the low end.
    """
    column = col(key)
    key_type = keys_df.schema[key].dataType
    # Collect strings as binary, because Spark does not guarantee valid UTF-8.
    arrow_safe_key = (
        column.cast("binary") if isinstance(key_type, StringType) else column
    )
    lowest_keys = (
        keys_df.select(key)
        .distinct()
        .orderBy(key)
        .limit(max_literals)
        .select(arrow_safe_key)
        .toArrow()[0]
    )
    literals = [lit(value).cast(key_type) for value in lowest_keys.to_pylist()]
    range_filter = lit(False)
    if len(literals) == max_literals:
        (max_key,) = keys_df.agg(F.max(arrow_safe_key)).toArrow()[0].to_pylist()
        range_filter = column.between(literals[-1], lit(max_key).cast(key_type))
    return reduce(operator.or_, map(column.eqNullSafe, literals), range_filter)


def array_literal(
    spark: SparkSession, values: Sequence, element_type: DataType = DoubleType()
) -> Column:
    """Build a single array literal from any number of JSON-compatible values."""
    parsed = from_json(lit(json.dumps(list(values))), ArrayType(element_type))
    if len(values) <= _SMALL_ARRAY_LENGTH:
        return parsed
    # On a local relation, Spark evaluates expressions before constant folding and would parse the
    # JSON for every row. A scalar subquery defers evaluation until the optimizer inlines it.
    return spark.sql("SELECT 1").select(parsed.alias("values")).scalar()


def add_search_index(
    df: DataFrame,
    name: str,
    value: Column,
    bounds: Sequence,
    bound_type: DataType = DoubleType(),
) -> DataFrame:
    """Add the column ``name`` with the number of ascending ``bounds`` at or below ``value``.

    Each binary search step is one projection in generated code, so the cost per row is logarithmic
    in the number of bounds.
    """
    node = col(name)
    left_child = node * 2
    df = df.withColumn(name, lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        stride = 1 << level
        pivots = array_literal(
            df.sparkSession, bounds[stride - 1 :: 2 * stride], bound_type
        )
        df = df.withColumn(
            name, left_child + when(get(pivots, node) <= value, 1).otherwise(0)
        )
    # The explode blocks predicate pushdown, which would double a filter's size at each search step.
    return df.withColumn(name, explode(array(node)))
