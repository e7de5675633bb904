"""Distributed suffix array and longest common prefix (LCP) construction over line ID sequences.

The input is a set of document segments with one row per line: ``doc_id``, position ``pos``,
``line_id``, segment ``size`` and the number of lines ``remaining`` in the segment, including the
current one. Each row represents the suffix from that line to the end of its segment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    desc,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from tidemark.llm.tables import materialize_table
from tidemark.operators.ordering import (
    RunningLast,
    WindowOrdering,
    RunningSum,
    add_running_aggregates,
)
from tidemark.storage import tidies_up

_POSITION_COLUMNS = ["doc_id", "pos"]

_END_SENTINEL = -1 << 63


@tidies_up
def suffix_array(lines_df: DataFrame) -> DataFrame:
    """Add each suffix's one-based sort ``index`` and its ``lcp`` with the previous suffix.

    ``lines_df`` is read several times, so it should be materialized. The result is materialized.
    """
    ranked_df = _rank_by_prefix_doubling(lines_df)
    ordering = WindowOrdering.of(ranked_df, ["line_id", "ranks", *_POSITION_COLUMNS])
    previous_suffix = RunningLast(
        struct(*_POSITION_COLUMNS, "remaining", "ranks"), before=True
    )
    ordered_df = add_running_aggregates(
        ranked_df, ordering, index=RunningSum(lit(1)), other=previous_suffix
    )
    return materialize_table(
        _with_lcp(ordered_df, lines_df).select(*lines_df.columns, "index", "lcp")
    )


def _lead_in_segment(column: str, step: int) -> Column:
    """Return the value of ``column`` ``step`` lines ahead, or null past the end of the segment."""
    lead_value = lead(column, step).over(Window.partitionBy("doc_id").orderBy("pos"))
    return when(col("remaining") > step, lead_value)


def _rank_by_prefix_doubling(lines_df: DataFrame) -> DataFrame:
    """Add a ``ranks`` array whose entry ``h`` orders the suffixes by their first ``2 ** h`` lines.

    Each pass pairs a rank with the rank ``2 ** h`` lines ahead and assigns new ranks to the pairs
    in sorted order. Only distinct pairs are sorted, so even a run shared by a third of the corpus
    costs one row, and Spark's skew join handles that hot key when the new ranks are joined back.
    Segments no longer than the ranked prefix are complete and skip later passes.
    """

    def with_rank_pairs(ranked_df: DataFrame, step: int) -> DataFrame:
        second_rank = coalesce(_lead_in_segment("rank", step), lit(_END_SENTINEL))
        return materialize_table(
            ranked_df.select(
                *lines_df.columns, "ranks", "rank", second_rank.alias("second")
            )
        )

    max_segment_size = lines_df.agg(F.max("size")).first()[0] or 0
    active_df = with_rank_pairs(
        lines_df.withColumns({"rank": col("line_id"), "ranks": array("line_id")}), 1
    )
    finished_dfs, step = [], 1
    while step < max_segment_size:
        finished_dfs.append(active_df.filter(col("size") <= step))
        active_df = active_df.filter(col("size") > step)
        pairs_df = (
            active_df.select("rank", "second").distinct().orderBy("rank", "second")
        )
        new_ranks_df = pairs_df.withColumn("name", monotonically_increasing_id())
        rank_updates = {
            "rank": col("name"),
            "ranks": array_append("ranks", col("name")),
        }
        step *= 2
        active_df = with_rank_pairs(
            active_df.join(new_ranks_df, ["rank", "second"]).withColumns(rank_updates),
            step,
        )
    return reduce(DataFrame.unionByName, finished_dfs, active_df).drop("rank", "second")


def _with_lcp(ordered_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the ``lcp`` of each suffix and its predecessor in the suffix array.

    Their shared ranks bound the LCP between ``known`` and ``bound`` lines. If the suffixes starting
    one line later are also adjacent, both matches end at the same line (Kasai's observation). Only
    the last pair in such a chain needs a line-by-line comparison, so the cost stays near linear
    even for long duplicates.
    """
    rank_matches = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    shared_levels = coalesce(
        array_size(F.filter(rank_matches, lambda is_equal: is_equal)), lit(0)
    )
    prefix_limit = F.pow(2, shared_levels).cast("long")
    min_remaining = least("remaining", "other.remaining")
    pairs_df = ordered_df.select(
        *lines_df.columns,
        "index",
        col("other.doc_id").alias("other_doc"),
        (col("other.pos") - col("pos")).alias("shift"),
        least(shiftright(prefix_limit, 1), min_remaining).alias("known"),
        least(prefix_limit - 1, min_remaining).alias("bound"),
    )
    matches_next = [
        _lead_in_segment(name, 1).eqNullSafe(col(name))
        for name in ("other_doc", "shift")
    ]
    pairs_df = materialize_table(
        pairs_df.withColumn(
            "chained", (col("known") > 1) & matches_next[0] & matches_next[1]
        )
    )

    probes_df = pairs_df.filter("not chained and known < bound").selectExpr(
        *_POSITION_COLUMNS,
        "other_doc",
        "shift",
        "explode(sequence(pos + known, pos + bound - 1)) as at",
    )
    line_ids_df = lines_df.select(*_POSITION_COLUMNS, "line_id")
    mismatches_df = (
        probes_df.withColumn("other_at", col("at") + col("shift"))
        .join(line_ids_df.toDF("doc_id", "at", "own_id"), ["doc_id", "at"])
        .join(
            line_ids_df.toDF("other_doc", "other_at", "other_id"),
            ["other_doc", "other_at"],
        )
        .filter("own_id != other_id")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("at").alias("mismatch"))
    )
    unchained_end = when(
        ~col("chained"), coalesce("mismatch", col("pos") + col("bound"))
    )
    reverse_window = Window.partitionBy("doc_id").orderBy(desc("pos"))
    match_end = last(unchained_end, ignorenulls=True).over(reverse_window)
    return pairs_df.join(mismatches_df, _POSITION_COLUMNS, "left").withColumn(
        "lcp", match_end - col("pos")
    )
