"""Deduplication of repeated runs of lines, using a suffix array over line IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    get,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidemark.llm.line_suffixes import suffix_array
from tidemark.llm.tables import (
    unique_column_name,
    deduplicate_by_key,
    materialize_table,
)
from tidemark.operators.joins import get_broadcast_threshold, lookup_join
from tidemark.operators.ordering import (
    RunningMax,
    WindowOrdering,
    add_running_aggregates,
)
from tidemark.operators.skew import get_shuffle_partitions
from tidemark.storage import tidies_up

# Estimated memory footprint of a document's removed runs in a join hash table.
_BYTES_PER_DOC, _BYTES_PER_RUN = 48, 32


@tidies_up
def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 40
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, which prevents chance
    matches on short lines. The first occurrence is the earliest one in the document with the
    smallest ``doc_id``. Lines are trimmed and compared by a 64-bit hash. Blank lines neither count
    toward nor interrupt a run, and are removed only when they fall inside a removed run.

    Adds ``n_lines`` (the input line count), ``n_removed`` and ``removed_runs`` (the zero-based
    ``start`` and exclusive ``end`` of each maximal removed run). Null or empty text has no lines
    and is unchanged; text with every line removed becomes empty. Rows with a null ``doc_id`` are
    dropped and the rest are deduplicated by ``doc_id``. Other columns pass through, unless an added
    column of the same name overwrites them. Empty input returns no rows.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("a run has at least one line and one character")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    suffixes_df = _with_lcp_intervals(
        suffix_array(shared_segments(docs, min_lines, min_chars))
    )
    runs_col = unique_column_name(docs, "runs")
    runs_df = _with_join_hint(
        materialize_table(_find_duplicate_runs(suffixes_df).toDF("doc_id", runs_col)),
        runs_col,
    )

    text = col("text")
    runs = coalesce(col(runs_col), array())
    n_lines = when(text != "", size(split(text, "\n"))).otherwise(0)
    n_removed = aggregate(
        runs, lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    output_columns = {
        "text": when(size(runs) > 0, _remove_line_runs(text, runs)).otherwise(text),
        "n_lines": n_lines.cast("long"),
        "n_removed": n_removed.cast("long"),
        "removed_runs": runs,
    }
    joined_df = docs.join(runs_df, docs["doc_id"] == runs_df["doc_id"], "left").drop(
        runs_df["doc_id"]
    )
    return joined_df.withColumns(output_columns).drop(runs_col)


@tidies_up
def shared_segments(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines that may belong to a repeated run, in the input schema of ``suffix_array``.

    Unique lines cannot be part of a match, so they are dropped and act as segment boundaries.
    ``line`` is the line number in the original text. ``needed`` is the length of the shortest
    qualifying run starting at that line, or null if none fits in the segment. ``longest`` extends
    to the end of the next line's shortest run, or else to the end of the segment. These runs
    overlap, so together they cover all longer runs.
    """
    lines_df = materialize_table(_explode_non_blank_lines(docs))
    repeated_ids_df = materialize_table(
        lines_df.groupBy("line_id").count().filter("count > 1").drop("count")
    )
    chars = col("chars")
    offset = col("offset")
    remaining = col("remaining")
    position_columns = {
        "segment": col("pos") - row_number().over(_line_order_window()),
        "offset": F.sum(chars).over(_line_order_window()) - chars,
    }
    repeated_lines_df = lookup_join(
        lines_df, repeated_ids_df, ["line_id"], "left_semi"
    ).withColumns(position_columns)

    segment_window = Window.partitionBy("doc_id", "segment").orderBy(offset)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_stats = {
        "size": count("*").over(full_window).cast("int"),
        "remaining": F.max("pos").over(full_window) - col("pos") + 1,
        "chars_left": F.max(offset + chars).over(full_window) - offset,
        "enough": count("*")
        .over(segment_window.rangeBetween(0, min_chars - 1))
        .cast("int"),
    }
    can_start_run = (remaining >= min_lines) & (col("chars_left") >= min_chars)
    min_run_length = when(can_start_run, greatest("enough", lit(min_lines))).alias(
        "needed"
    )
    segments_df = repeated_lines_df.withColumns(segment_stats).filter(
        col("size") >= min_lines
    )
    max_run_length = coalesce(
        lead(min_run_length).over(segment_window) + 1, remaining
    ).alias("longest")
    columns = (
        "doc_id",
        "pos",
        "line",
        "line_id",
        "size",
        remaining,
        min_run_length,
        max_run_length,
    )
    return materialize_table(segments_df.select(*columns))


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``pos`` indexing the document's non-blank lines."""

    def to_line_struct(text: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"), btrim(text, lit(" \t\r")).alias("text")
        )

    non_blank_lines = F.filter(
        transform(split("text", "\n"), to_line_struct), lambda row: row["text"] != ""
    )
    return docs.select("doc_id", posexplode(non_blank_lines)).selectExpr(
        "doc_id",
        "pos",
        "col.line",
        "xxhash64(col.text) as line_id",
        "length(col.text) as chars",
    )


def _line_order_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("pos")


def _with_lcp_intervals(suffixes_df: DataFrame) -> DataFrame:
    """Return one row per suffix and candidate run ``length``, with a null length if no run fits.

    For each length, the suffix array is split wherever the longest common prefix (LCP) is shorter.
    The suffixes in each resulting ``interval`` mark all occurrences of one run.
    """
    max_length = suffixes_df.agg(F.max("longest")).first()[0] or 1
    length = col("length")
    interval_starts = {
        f"start_{n}": RunningMax(when(col("lcp") <= n, col("index")))
        for n in range(max_length)
    }
    with_starts_df = add_running_aggregates(
        suffixes_df, WindowOrdering.of(suffixes_df, ["index"]), **interval_starts
    )
    runs_df = with_starts_df.withColumn(
        "length", explode_outer(sequence("needed", "longest"))
    )
    interval = (get(array(*interval_starts), length - 1) * max_length + length).alias(
        "interval"
    )
    return materialize_table(runs_df.select("doc_id", "pos", "line", length, interval))


def _find_duplicate_runs(suffixes_df: DataFrame) -> DataFrame:
    """Return each document's merged line ranges, covering all but the first run of each interval."""
    position = struct("doc_id", "pos")
    aggregates = count("length").alias("copies"), F.min(position).alias("origin")
    intervals_df = materialize_table(
        suffixes_df.groupBy("interval")
        .agg(*aggregates)
        .filter("copies > 1")
        .drop("copies")
    )
    duplicate_end = when(position != col("origin"), col("pos") + col("length"))
    is_covered = lag("reach", 1, 0).over(_line_order_window()) > col("pos")
    return (
        lookup_join(suffixes_df, intervals_df, ["interval"], "left")
        .withColumn("reach", F.max(duplicate_end).over(_line_order_window()))
        .filter("reach > pos")
        .withColumn("first", when(~is_covered, col("pos")))
        .withColumn("run", F.max("first").over(_line_order_window()))
        .groupBy("doc_id", "run")
        .agg(F.min("line").alias("start"), (F.max("line") + 1).alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))))
    )


def _with_join_hint(runs_df: DataFrame, runs_col: str) -> DataFrame:
    """Add a join hint based on the in-memory size of ``runs_df``, which far exceeds its file size.

    A hash join avoids sorting the texts, which would spill a second copy on top of the shuffle.
    """
    estimated_bytes = runs_df.agg(
        F.sum(_BYTES_PER_DOC + _BYTES_PER_RUN * size(runs_col).cast("long"))
    ).first()[0]
    required_partitions = (estimated_bytes or 0) / get_broadcast_threshold(
        runs_df.sparkSession
    )
    if required_partitions <= 1:
        return broadcast(runs_df)
    return runs_df.hint(
        "shuffle_hash"
        if required_partitions <= get_shuffle_partitions(runs_df)
        else "merge"
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        retained_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(retained_slices), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return transform(array(split(text, "\n")), join_retained_lines)[0]
