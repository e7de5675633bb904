"""Jobs that ingest and answer a stream of chat requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from tidemark.functions.forecast import get_weather_description
from tidemark.operators.joins import lookup_join, prefilter_by_keys
from tidemark.operators.ordering import RunningMax
from tidemark.operators.tap import MetricsObserver
from tidemark.plans.chat.answers import (
    QUESTION_KEY,
    build_answer_versions,
    look_up_answers,
    render_replies,
    route_by_exact_match,
    prune_snapshots,
)
from tidemark.sources.json_lines import parse_lines
from tidemark.sources.tables import SCHEMAS, write_table
from tidemark.storage import SharedPath, cache_in_scope, materialize
from tidemark.streaming.job import Lookup, StreamJob, resolve_lookup
from tidemark.streaming.ordered import OrderedJob
from tidemark.streaming.state import LastValues, RunningTotals, IdDeduplicator
from tidemark.streaming.tables import AppendTable, KeyedTable, SnapshotTable

logger = logging.getLogger(__name__)

MESSAGE_SCHEMA = (
    "seq bigint, ts timestamp, payload struct<chat_id: bigint, content: string>"
)


def write_requests_with_metrics(
    requests: DataFrame, folder: str | SharedPath
) -> DataFrame:
    """Write the requests to a table unchanged and return one row of observed metrics."""
    observer = MetricsObserver(
        requests,
        rows_seen=count("*"),
        null_contents=count_if(col("content").isNull()),
        longest_content=F.max(length("content")),
        first_ts=F.min("ts"),
        last_ts=F.max("ts"),
    )
    write_table(observer.rows, folder)
    return observer.figures()


class RequestIngest(StreamJob):
    """Ingests raw JSON lines into a deduplicated request table.

    Lines that fail to parse or lack ``seq``, ``ts`` or ``chat_id`` are quarantined unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        self.requests = AppendTable(self.folder / "requests", SCHEMAS["chat_requests"])
        self.quarantine = AppendTable(self.folder / "quarantine", "line string")
        self._seen = IdDeduplicator(self.folder / "seen")

    def prepare(self, stream: DataFrame) -> DataFrame:
        flattened = parse_lines(stream, MESSAGE_SCHEMA).select(
            "line", "message.seq", "message.ts", "message.payload.*"
        )
        is_malformed = (
            col("seq").isNull() | col("ts").isNull() | col("chat_id").isNull()
        )
        return flattened.withColumn("line", when(is_malformed, col("line")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = cache_in_scope(batch)
        self.quarantine.append(parsed.dropna(subset="line"), batch_id)
        valid_requests = parsed.filter(col("line").isNull()).drop("line")
        self.requests.append(
            self._seen.first_deliveries(valid_requests, batch_id), batch_id
        )


class DeliveryScreen(OrderedJob):
    """Separates duplicate and out-of-order gateway deliveries for jobs that require ``seq`` order.

    A ``copy`` duplicates the ``seq`` of any earlier delivery, with no time limit. A ``straggler``
    has an unseen ``seq`` but arrives after a higher one. All other deliveries are ``new`` and are
    appended to ``messages``.
    """

    order = "delivery_no"

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        first_delivery_schema = "seq bigint, first_delivery_no bigint"
        self.verdicts = AppendTable(
            self.folder / "verdicts",
            f"delivery_no bigint, {first_delivery_schema}, highest_seq bigint, verdict string",
        )
        self.messages = AppendTable(self.folder / "messages", SCHEMAS["chat_inbox"])
        self.stragglers = AppendTable(self.folder / "stragglers", SCHEMAS["chat_inbox"])
        self._highest = RunningTotals(self.folder / "highest", [self.order], [])
        self._firsts = KeyedTable(
            self.folder / "firsts", first_delivery_schema, ["seq"], feed_batches=0
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_max_seq = RunningMax(col("seq"), before=True)
        with_max_seq = cache_in_scope(
            self._highest.advance(batch, batch_id, highest_seq=previous_max_seq)
        )
        is_new = coalesce(col("seq") > col("highest_seq"), lit(True))
        deliveries = with_max_seq.withColumn("first_delivery_no", col("delivery_no"))
        late_or_duplicate = cache_in_scope(
            self._with_first_delivery(
                with_max_seq.filter(~is_new), deliveries, batch_id
            )
        )

        is_duplicate = col("first_delivery_no") < col("delivery_no")
        status = when(is_new, "new").when(is_duplicate, "copy").otherwise("straggler")
        classified = (
            deliveries.filter(is_new)
            .unionByName(late_or_duplicate)
            .withColumn("verdict", status)
        )
        self.verdicts.append(classified, batch_id)
        self._firsts.upsert(classified.filter(~is_duplicate), batch_id)
        self.messages.append(with_max_seq.filter(is_new), batch_id)
        late_observer = MetricsObserver(
            late_or_duplicate.filter(~is_duplicate), count=count("*")
        )
        self.stragglers.append(late_observer.rows, batch_id)
        logger.info("batch %d has %d stragglers", batch_id, late_observer["count"])

    def _with_first_delivery(
        self, late_or_duplicate: DataFrame, deliveries: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add ``first_delivery_no``, searching both the current batch and earlier ones.

        Only late or duplicate deliveries need this lookup, which keeps it small.
        """
        candidates = prefilter_by_keys(
            deliveries.select(*self._firsts.columns), late_or_duplicate, ["seq"]
        )
        if (
            previous := self._firsts.lookup(
                late_or_duplicate.select("seq").distinct(), batch_id
            )
        ) is not None:
            candidates = candidates.unionByName(previous)
        first_deliveries = candidates.groupBy("seq").agg(
            F.min("first_delivery_no").alias("first_delivery_no")
        )
        return lookup_join(late_or_duplicate, materialize(first_deliveries), ["seq"])


class WeatherReplies(OrderedJob):
    """Writes exactly one reply per request to an outbox, flagging whether the answer changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        rules: Lookup,
        forecasts: Lookup,
    ):
        super().__init__(spark, folder)
        self.rules, self.forecasts = rules, forecasts
        self.outbox = AppendTable(
            self.folder / "outbox",
            "seq bigint, chat_id bigint, route string, answer string, status string, reply string",
        )
        # Persist lookup results so a retried batch gives the same answers, even if new forecasts
        # have arrived since the first attempt.
        self._looked_up = SnapshotTable(
            self.folder / "looked_up",
            "seq bigint, chat_id bigint, city string, route string, horizon int, "
            "reply_template string, answer string",
        )
        self._last_answers = LastValues(
            self.folder / "last_answers", ["seq"], QUESTION_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rules = resolve_lookup(self.rules)
        routed = cache_in_scope(
            route_by_exact_match(batch, rules).drop("content", "phrase")
        )
        answer_versions = build_answer_versions(
            rules, prune_snapshots(resolve_lookup(self.forecasts), routed)
        )
        lookup_results = look_up_answers(routed, rules, cache_in_scope(answer_versions))
        requests = cache_in_scope(self._looked_up.replace(lookup_results, batch_id))
        answer_changes = self._last_answers.detect_change(requests, batch_id, "answer")
        self.outbox.append(render_replies(requests, answer_changes), batch_id)


class SkyWatch(OrderedJob):
    """Flags whether each snapshot changes its city's next-day weather description."""

    order = "snapshot_id"

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        self.changes = AppendTable(
            self.folder / "changes",
            "snapshot_id bigint, city string, description string, "
            "previous_description string, status string",
        )
        self._last_skies = LastValues(
            self.folder / "last_skies", [self.order], ["city"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        description = get_weather_description(col("slots"), 1)
        return stream.select("snapshot_id", "city", description.alias("description"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        description_changes = self._last_skies.detect_change(
            batch, batch_id, "description"
        )
        self.changes.append(description_changes, batch_id)
