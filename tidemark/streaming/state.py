"""State stores that let batch operators run incrementally across micro-batches.

Spark's arbitrary stateful operators pass all rows for a key to a single Python call. This module
instead stores state in a keyed table and prepends its rows to each micro-batch. The micro-batch
then runs through the same operator as historical data, so results match and hot keys get the usual
skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lead,
    lit,
    sort_array,
    struct,
)

from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import (
    RunningAggregate,
    WindowOrdering,
    WindowColumnsBuilder,
    add_lookback_columns,
    add_running_aggregates,
    is_duplicate_sensitive,
)
from tidemark.operators.series import previous_value_aggregates, add_change_status
from tidemark.operators.skew import SkewProfile, profile_skew
from tidemark.operators.tap import MetricsObserver
from tidemark.storage import SharedPath, cache_in_scope, materialize
from tidemark.streaming.tables import BatchMetadataStore, KeyedTable


class _SeriesState:
    """Stores one state row per group of a stream ordered as described by ``WindowOrdering``.

    Each batch is read more than once, so callers should cache it. Its skew profile (``spread``) can
    be reused across steps.
    """

    def __init__(
        self,
        folder: SharedPath,
        order: Sequence[str],
        by: Sequence[str],
        has_copies: bool = False,
        has_few_groups: bool = False,
    ):
        self.order, self.by = tuple(order), tuple(by)
        self.has_copies = has_copies
        self.has_few_groups = has_few_groups or not by
        self._folder = folder
        self._table: KeyedTable | None = None

    def _ordering(
        self, batch_df: DataFrame, spread: SkewProfile | None
    ) -> WindowOrdering:
        spread = spread or profile_skew(batch_df, self.by, self.order)
        return WindowOrdering(
            self.order, self.by, spread, self.has_copies, self.has_few_groups
        )

    def _load(
        self, batch_df: DataFrame, batch_id: int, like: DataFrame
    ) -> DataFrame | None:
        """Load state for the batch's groups, or for all groups if ``has_few_groups`` is set.

        The state table takes its schema from ``like``.
        """
        self._table = self._table or KeyedTable(
            self._folder, like.schema, self.by, feed_batches=0
        )
        if self.has_few_groups:
            return self._table.lookup(batch_df.select(), batch_id)
        state_df = self._table.lookup(batch_df.select(*self.by).distinct(), batch_id)
        return None if state_df is None else materialize(state_df)


class RunningTotals(_SeriesState):
    """Applies ``add_running_aggregates`` across batches by storing each group's aggregates."""

    def advance(
        self,
        batch_df: DataFrame,
        batch_id: int,
        spread: SkewProfile | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per aggregate, accumulated from the start of the stream."""

        def compute_totals(df: DataFrame) -> DataFrame:
            total_exprs = (
                agg.total(name, self.order).alias(name)
                for name, agg in aggregates.items()
            )
            return df.groupBy(*self.by).agg(*total_exprs)

        if self.has_copies and is_duplicate_sensitive(aggregates):
            batch_df = cache_in_scope(batch_df.distinct())
        values_df = batch_df.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        state_df = self._load(batch_df, batch_id, like=compute_totals(values_df))
        if state_df is not None:
            values_df = values_df.unionByName(state_df, allowMissingColumns=True)
        self._table.upsert(compute_totals(values_df), batch_id)
        return add_running_aggregates(
            batch_df, self._ordering(batch_df, spread), state_df, **aggregates
        )


class LastValues(RunningTotals):
    """Applies ``detect_change`` across batches by storing each group's last value."""

    def detect_change(
        self, batch_df: DataFrame, batch_id: int, value_column: str
    ) -> DataFrame:
        non_null_df = batch_df.filter(col(value_column).isNotNull())
        return add_change_status(
            self.advance(
                non_null_df, batch_id, **previous_value_aggregates(value_column)
            ),
            value_column,
        )


class RecentRows(_SeriesState):
    """Applies ``add_lookback_columns`` across batches by storing each group's last ``reach`` rows."""

    def __init__(
        self,
        folder: SharedPath,
        order: Sequence[str],
        by: Sequence[str],
        reach: int,
        has_copies: bool = False,
    ):
        super().__init__(folder, order, by, has_copies)
        self.reach = reach

    def advance(
        self,
        batch_df: DataFrame,
        batch_id: int,
        build_columns: WindowColumnsBuilder,
        spread: SkewProfile | None = None,
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, reusing the sort to update the state."""

        def build_columns_with_tail_flag(window: WindowSpec) -> dict[str, Column]:
            is_tail = lead("_is_new", self.reach).over(window).isNull()
            return {**build_columns(window), "_is_tail": is_tail}

        def collect_recent_rows(df: DataFrame) -> DataFrame:
            row_struct = struct(
                *self.order, *batch_df.drop(*self.by, *self.order).columns
            )
            recent_rows = F.slice(
                sort_array(collect_list(row_struct), asc=False), 1, self.reach
            )
            return df.groupBy(*self.by).agg(recent_rows.alias("recent"))

        combined_df = batch_df.withColumn("_is_new", lit(True))
        state_df = self._load(batch_df, batch_id, like=collect_recent_rows(combined_df))
        if state_df is not None:
            previous_df = state_df.select(
                *self.by, inline("recent"), lit(False).alias("_is_new")
            )
            combined_df = combined_df.unionByName(previous_df)
        combined_df = cache_in_scope(
            add_lookback_columns(
                combined_df,
                self._ordering(batch_df, spread),
                self.reach,
                build_columns_with_tail_flag,
            )
        )
        # Each group has at most ``reach`` tail rows per block.
        self._table.upsert(
            collect_recent_rows(combined_df.filter("_is_tail")), batch_id
        )
        return combined_df.filter("_is_new").drop("_is_new", "_is_tail")


class IdDeduplicator:
    """Deduplicates redelivered rows by integer ID, no matter how late they arrive.

    IDs are stored in a table rather than in executor memory. Only IDs at or below the high-water
    mark of earlier batches are looked up. Since IDs mostly increase, most batches need no lookup.
    """

    def __init__(self, folder: SharedPath, id_column: str = "seq"):
        self.id_column = id_column
        self.ids = KeyedTable(
            folder / "ids", f"{id_column} bigint", [id_column], feed_batches=0
        )
        self._highest = BatchMetadataStore(folder / "highest")

    def record(self, batch_df: DataFrame, batch_id: int) -> Column | None:
        """Store the batch's IDs and update the high-water mark.

        Return a predicate matching rows at or below the previous mark, or None if there are none.
        """
        id_expr = col(self.id_column)
        high_water_mark = self._highest.before(batch_id)
        observer = MetricsObserver(
            batch_df,
            lowest=F.min(id_expr),
            highest=greatest(F.max(id_expr), lit(high_water_mark)),
        )
        self.ids.upsert(observer.rows.select(id_expr), batch_id)
        self._highest.save(observer["highest"], batch_id)
        if (
            high_water_mark is None
            or observer["lowest"] is None
            or observer["lowest"] > high_water_mark
        ):
            return None
        return id_expr <= high_water_mark

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose IDs do not appear in any earlier batch."""
        seen_ids_df = self.ids.lookup(df.select(self.id_column).distinct(), batch_id)
        return lookup_join(
            df, materialize(seen_ids_df.distinct()), [self.id_column], "left_anti"
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within and across batches. Rows that share an ID must be identical."""
        distinct_df = cache_in_scope(batch_df.distinct())
        is_late_or_duplicate = self.record(distinct_df, batch_id)
        if is_late_or_duplicate is None:
            return distinct_df
        return distinct_df.filter(~is_late_or_duplicate).unionByName(
            self.unseen(distinct_df.filter(is_late_or_duplicate), batch_id)
        )
