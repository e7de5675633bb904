"""As-of join: match each row with the version in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tidemark.operators.ordering import (
    RunningLast,
    WindowOrdering,
    add_running_aggregates,
)

_TIMELINE_COLUMNS = ("_time", "_side", "_tie")
_MATCH_COLUMN = "_match"


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    valid_from: str,
    version_id: str,
    row_id: str,
) -> DataFrame:
    """Join each row to the latest version of its key with ``valid_from <= at``.

    Ties on ``valid_from`` go to the highest ``version_id``. Rows with the same ``row_id`` are
    duplicates, and only one is kept. Both ids must be integers. Unmatched rows get nulls; null
    keys and timestamps never match.

    Both sides are unioned into one timeline and the latest version is forward-filled. This costs
    one shuffle of both sides, regardless of the number of versions per key. Hot keys are split by
    time, and hot timestamps by id.
    """
    value_columns = [column for column in versions.columns if column not in keys]
    valid_versions = _with_timeline_columns(
        versions.dropna(subset=[*keys, valid_from]), valid_from, 0, version_id
    )
    timeline = _with_timeline_columns(df, at, 1, row_id).unionByName(
        valid_versions.select(
            *keys, *_TIMELINE_COLUMNS, struct(*value_columns).alias(_MATCH_COLUMN)
        ),
        allowMissingColumns=True,
    )
    ordering = WindowOrdering.of(timeline, _TIMELINE_COLUMNS, keys, has_copies=True)
    matched = add_running_aggregates(
        timeline, ordering, **{_MATCH_COLUMN: RunningLast(col(_MATCH_COLUMN))}
    )
    return matched.filter(col("_side") == 1).select(*df.columns, f"{_MATCH_COLUMN}.*")


def _with_timeline_columns(
    df: DataFrame, time_col: str, side: int, tiebreak_col: str
) -> DataFrame:
    sort_keys = col(time_col), lit(side), col(tiebreak_col).cast("bigint")
    return df.withColumns(dict(zip(_TIMELINE_COLUMNS, sort_keys)))
