"""Run a job, or write a report over a folder of tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.buckets import NUM_BUCKETS
from tidemark.plans.chat import queries as chat
from tidemark.plans.chat.counters import CounterHeartbeat, RequestCounter
from tidemark.plans.chat.jobs import DeliveryScreen, RequestIngest, WeatherReplies
from tidemark.plans.dispatch import queries as dispatch
from tidemark.plans.dispatch.jobs import SensorDispatch
from tidemark.plans.engagement import queries as engagement
from tidemark.plans.engagement.catalog import read_catalog, store_catalog
from tidemark.plans.engagement.jobs import CourseEngagement, counter_as_plays
from tidemark.plans.keyed_log import queries as keyed_log
from tidemark.plans.keyed_log.jobs import (
    Consumer,
    KeyCounter,
    LogPipeline,
    LogPublisher,
    ThresholdPrinter,
    TopicPublisher,
)
from tidemark.plans.keyed_log.reports import THRESHOLD
from tidemark.plans.refinement import queries as refinement
from tidemark.plans.refinement.jobs import ROUNDS, Refinement
from tidemark.plans.telemetry import queries as telemetry
from tidemark.plans.telemetry.jobs import ReadingIngest, TelemetryCollection
from tidemark.plans.telemetry.readings import MAX_SENDERS
from tidemark.session import build_session
from tidemark.sources.files import UNLIMITED_BATCH_BYTES
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.log import decode_records
from tidemark.sources.rate import read_rate_stream
from tidemark.sources.tables import read_table, read_table_stream, write_table
from tidemark.storage import temporary_tables
from tidemark.streaming.job import Lookup
from tidemark.streaming.ordered import OrderedJob

QUERIES = {
    name: query
    for module in (engagement, keyed_log, dispatch, telemetry, chat, refinement)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def course_engagement(spark: SparkSession, args: Namespace) -> None:
    """Report teaching hours, then keep watch time and view percentages live."""
    if args.rate:
        plays = counter_as_plays(read_rate_stream(spark, args.rate))
    else:
        plays = _read_stream(spark, args, "plays")
    catalog = read_catalog(spark, args.data, args.multiline)
    CourseEngagement(spark, args.out, catalog).run(plays, args.every)


def load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Store the catalog's CSV files as tables, setting incomplete rows aside."""
    stored = store_catalog(read_catalog(spark, args.data, args.multiline), args.out)
    stored.groupBy("file_name", "is_valid").count().show()


def publish_log(spark: SparkSession, args: Namespace) -> None:
    """Append keyed records to the partitioned log in the output folder, or to a topic."""
    if bool(args.servers) != bool(args.topic):
        raise SystemExit("--servers and --topic go together")
    if args.servers:
        job = TopicPublisher(spark, args.out, args.servers, args.topic)
    else:
        job = LogPublisher(spark, args.out, args.partitions)
    job.run(
        decode_records(_configure_backlog_stream(job, args, "log_records")), args.every
    )


def live_log(spark: SparkSession, args: Namespace) -> None:
    """Publish keyed records while a printer and a key counter show what they read."""
    job = LogPipeline(spark, args.out, args.log, args.servers, args.partitions)
    job.run(
        decode_records(_configure_backlog_stream(job.publisher, args, "log_records")),
        args.every,
    )


def print_above(spark: SparkSession, args: Namespace) -> None:
    """Emit a line, at most once, for each log record above a threshold."""
    _run_consumer(ThresholdPrinter(spark, args.out, args.group, args.threshold), args)


def popular_keys(spark: SparkSession, args: Namespace) -> None:
    """Count the log's keys, and show the most frequent after every batch."""
    _run_consumer(KeyCounter(spark, args.out, args.group), args)


def dispatch_sensors(spark: SparkSession, args: Namespace) -> None:
    """Deal readings to buckets and report each bucket's running mean."""
    job = SensorDispatch(spark, args.out, args.buckets)
    job.run(_configure_backlog_stream(job, args, "dispatch_messages"), args.every)


def ingest_readings(spark: SparkSession, args: Namespace) -> None:
    """Load landed telemetry files into a table split by date."""
    ReadingIngest(spark, args.out).run(
        _read_stream(spark, args, "mote_readings"), args.every
    )


def collect_telemetry(spark: SparkSession, args: Namespace) -> None:
    """Replace outages by means, admit senders, and report each collector's moving mean."""
    job = TelemetryCollection(spark, args.out, args.max_senders)
    job.run(_configure_backlog_stream(job, args, "mote_readings"), args.every)


def ingest_requests(spark: SparkSession, args: Namespace) -> None:
    """Load landed JSON chat messages into a request table."""
    lines = stream_lines(spark, args.data, args.batch_bytes)
    RequestIngest(spark, args.out).run(lines, args.every)


def screen_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Sort a gateway's deliveries into new messages, copies and stragglers."""
    job = DeliveryScreen(spark, args.out)
    job.run(_configure_backlog_stream(job, args, "chat_inbox"), args.every)


def answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Write one reply per chat request to an outbox."""
    job = WeatherReplies(spark, args.out, *_get_chat_lookups(spark, args))
    job.run(_configure_backlog_stream(job, args, "chat_requests"), args.every)


def count_requests(spark: SparkSession, args: Namespace) -> None:
    """Count answered requests per minute and keep a counter file current."""
    job = RequestCounter(spark, args.out, *_get_chat_lookups(spark, args))
    job.run(_read_stream(spark, args, "chat_requests"), args.every)


def tick_counters(spark: SparkSession, args: Namespace) -> None:
    """Write and reset the request counters every minute, also during a silence."""
    job = CounterHeartbeat(spark, args.out, *_get_chat_lookups(spark, args))
    job.run(_read_stream(spark, args, "chat_requests"), args.every or "10 seconds")


def refine_points(spark: SparkSession, args: Namespace) -> None:
    """Pull points toward anchors and their mean; write the trace and the final positions."""
    job = Refinement(
        spark.read.parquet(args.points), spark.read.parquet(args.anchors), args.out
    )
    job.write_trace(args.rounds)
    job.write_points(args.rounds)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the result of one query as a Parquet table, and show its first rows."""
    with temporary_tables():
        write_table(QUERIES[args.name](spark, args.data), args.out).show()


def _get_chat_lookups(spark: SparkSession, args: Namespace) -> list[Lookup]:
    return [
        partial(read_table, spark, args.data, name)
        for name in ("chat_rules", "forecasts")
    ]


def _read_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_table_stream(spark, args.data, table, args.batch_bytes)


def _configure_backlog_stream(
    job: OrderedJob, args: Namespace, table: str
) -> DataFrame:
    """The stream for a job that cuts its own batches, which is given its options here."""
    job.batch_bytes, job.sets_stragglers_aside = (
        args.batch_bytes,
        args.set_stragglers_aside,
    )
    return read_table_stream(job.spark, args.data, table, UNLIMITED_BATCH_BYTES)


def _run_consumer(consumer: Consumer, args: Namespace) -> None:
    records = consumer.subscribe(args.log, args.servers, args.start, args.batch_bytes)
    consumer.run(records, args.every)


def build_parser() -> ArgumentParser:
    """One subcommand per job, named and described by its function."""
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the cluster's address; by default that of spark-submit"
    )
    common.add_argument(
        "--out", required=True, help="the folder for results and saved state"
    )

    data = ArgumentParser(add_help=False)
    data.add_argument(
        "--data", required=True, help="the folder of input tables or files"
    )

    live = ArgumentParser(add_help=False)
    live.add_argument(
        "--every", help="go on forever with a batch this often, like '10 seconds'"
    )
    live.add_argument(
        "--batch-bytes", type=int, help="the most input to take into one batch"
    )

    ordered = ArgumentParser(add_help=False, parents=[data, live])
    ordered.add_argument(
        "--set-stragglers-aside",
        action="store_true",
        help="do not fail on new rows that come after their turn, but keep them in out_of_order",
    )

    catalog = ArgumentParser(add_help=False, parents=[data])
    catalog.add_argument(
        "--multiline", action="store_true", help="quoted fields hold line breaks"
    )

    log = ArgumentParser(add_help=False)
    log.add_argument(
        "--log", required=True, help="a log folder, or with --servers a topic"
    )
    log.add_argument("--servers", help="Kafka bootstrap servers")

    reader = ArgumentParser(add_help=False, parents=[log, live])
    reader.add_argument("--group", required=True, help="the consumer group")
    reader.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="where a new group begins; by default the printer earliest and the counter latest",
    )

    parser = ArgumentParser(prog="tidemark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries that 'report' can run.")

    def add(command: Callable[..., None], *options: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name, help=text, description=text, parents=[common, *options]
        )
        added.set_defaults(command=command)
        return added

    add(report, data).add_argument("name", choices=QUERIES, metavar="name")
    add(course_engagement, catalog, live).add_argument(
        "--rate",
        type=int,
        help="play the videos in turn, this many a second, instead of --data's",
    )
    add(load_catalog, catalog)
    publishing = add(publish_log, ordered)
    publishing.add_argument("--partitions", type=int, default=1)
    publishing.add_argument("--servers", help="Kafka bootstrap servers")
    publishing.add_argument("--topic", help="the topic to publish to on --servers")
    add(print_above, reader).add_argument("--threshold", type=int, default=THRESHOLD)
    add(popular_keys, reader)
    add(live_log, ordered, log).add_argument("--partitions", type=int, default=1)
    add(dispatch_sensors, ordered).add_argument(
        "--buckets", type=int, default=NUM_BUCKETS
    )
    add(ingest_readings, data, live)
    add(collect_telemetry, ordered).add_argument(
        "--max-senders", type=int, default=MAX_SENDERS
    )
    add(ingest_requests, data, live)
    add(screen_deliveries, ordered)
    add(answer_requests, ordered)
    add(count_requests, data, live)
    add(tick_counters, data, live)
    refining = add(refine_points)
    refining.add_argument(
        "--points", required=True, help="a Parquet table of point_id and x"
    )
    refining.add_argument(
        "--anchors", required=True, help="a Parquet table of anchor_id and ax"
    )
    refining.add_argument("--rounds", type=int, default=ROUNDS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or in the program's own arguments."""
    args = build_parser().parse_args(argv)
    if "command" not in args:
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig()
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.command.__name__, args.master
    )
    try:
        args.command(spark, args)
    except KeyboardInterrupt:
        raise SystemExit(
            f"stopped; run the command on {args.out} again to go on"
        ) from None
