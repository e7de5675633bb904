"""Read and write headerless CSV files with RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.functions.numeric import floor_divide
from tidemark.operators.joins import lookup_join
from tidemark.operators.ordering import (
    WindowOrdering,
    RunningSum,
    add_running_aggregates,
)
from tidemark.storage import materialize

_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty fields and unparseable numbers become null.

    LF and CRLF line endings may be mixed. By default each line is one record, so an unmatched
    quote corrupts only that record. With ``multiline``, a quoted field may contain line breaks
    and extends to the next quote.
    """
    if not multiline:
        return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    record = regexp_replace("value", r"\r\z", "")
    # The parser treats a NUL in the last field as end of input, so append a dummy field.
    fields = from_csv(concat(record, lit(",")), f"{schema}, _end string", _CSV_OPTIONS)
    records = _read_multiline_records(spark, path).filter(record != "")
    return records.select(inline(array(fields))).drop("_end")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, in a format that round-trips through ``read_csv``."""
    df.write.options(**_CSV_OPTIONS, quoteAll="true").csv(path)


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's text as ``value``, concatenating lines spanned by a quoted field.

    Spark's built-in multiline mode reads each file in a single task and assumes that all files
    use the same line ending.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (regexp_count("value", lit('"')) % 2).alias("flip"),
        "value",
    )
    lines = materialize(lines)
    order_by = ["split", "line"]
    file_totals = materialize(
        lines.groupBy("file").agg(F.sum("flip").alias("all_flips"))
    )
    lines_with_counts = add_running_aggregates(
        lookup_join(lines, file_totals, ["file"]),
        WindowOrdering.of(lines, order_by, ["file"]),
        flips=RunningSum(col("flip")),
    )
    # Lines with an odd number of quotes alternately open and close a multiline field. A final
    # unpaired one is treated as a single-line record.
    pair_id = floor_divide(col("flips") + 1, 2)
    is_multiline = ((col("flips") % 2 == 1) | (col("flip") == 1)) & (
        2 * pair_id <= col("all_flips")
    )
    sorted_lines = sort_array(collect_list(struct(*order_by, "value")))["value"]
    record_text = array_join(sorted_lines, "\n").alias("value")
    multiline_records = (
        lines_with_counts.filter(is_multiline).groupBy("file", pair_id).agg(record_text)
    )
    return (
        lines_with_counts.filter(~is_multiline)
        .select("value")
        .union(multiline_records.select("value"))
    )
