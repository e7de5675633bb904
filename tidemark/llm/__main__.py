"""Run a corpus operator on a directory of tables and write the result as a Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.llm import queries
from tidemark.session import build_session
from tidemark.storage import temporary_tables

QUERIES = (
    queries.main_text,
    queries.license_scan,
    queries.quality_grades,
    queries.line_dedup,
    queries.sentence_dedup,
    queries.byte_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.benchmark_leaks,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="python -m tidemark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.query.__name__)
    with temporary_tables():
        args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
