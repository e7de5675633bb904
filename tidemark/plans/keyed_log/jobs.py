"""Publisher and consumer jobs for the keyed log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, pmod, when, xxhash64

from tidemark.functions.codec import (
    encode_key,
    encode_value,
    is_valid_value,
    is_value_above,
)
from tidemark.functions.text import to_tsv_line
from tidemark.operators.ordering import RunningSum
from tidemark.operators.ranking import top_rows_with_ties
from tidemark.plans.keyed_log.reports import THRESHOLD, above_threshold
from tidemark.sources.log import (
    OFFSETS_SCHEMA,
    filter_after_offsets,
    decode_records,
    get_latest_offsets,
    write_to_kafka,
    read_log,
    read_log_stream,
    read_kafka_stream,
)
from tidemark.sources.tables import SCHEMAS, write_partitioned_tables
from tidemark.storage import SharedPath, materialize
from tidemark.streaming.delivery import AtMostOnceLedger
from tidemark.streaming.job import StreamJob, side_by_side
from tidemark.streaming.ordered import OrderedJob
from tidemark.streaming.state import RunningTotals
from tidemark.streaming.tables import (
    AppendTable,
    BatchMetadataStore,
    KeyedTable,
    SnapshotTable,
)

ROWS_SHOWN = 20

_TYPED_RECORD_SCHEMA = f"{OFFSETS_SCHEMA}, record_key string, record_value int"
_KEY_COUNT_SCHEMA = "record_key string, record_count bigint"
_PROGRESS_SCHEMA = (
    "log_partition int, records_read bigint, last_offset bigint, records_kept bigint"
)


def transcode_log(records: DataFrame, folder: str | SharedPath) -> DataFrame:
    """Write the log to a typed table, routing malformed records to a quarantine table.

    Only quarantined records retain their raw bytes. Returns the rows read back from both tables.
    """
    is_malformed = (F.col("key_bytes").isNotNull() & F.col("record_key").isNull()) | (
        F.col("value_bytes").isNotNull() & F.col("record_value").isNull()
    )
    decoded = decode_records(records).withColumn("is_broken", is_malformed)
    raw_cols = {
        col: when(F.col("is_broken"), F.col(col))
        for col in ("key_bytes", "value_bytes")
    }
    target_table = when(F.col("is_broken"), "quarantine").otherwise("typed")
    return write_partitioned_tables(decoded.withColumns(raw_cols), folder, target_table)


def _encode_records(records: DataFrame) -> DataFrame:
    """Serialize records to the log's wire format, dropping those with a null value."""
    return records.dropna(subset="record_value").select(
        "seq",
        "ts",
        encode_key(F.col("record_key")).alias("key_bytes"),
        encode_value(F.col("record_value")).alias("value_bytes"),
    )


def _partition_hash() -> Column:
    """Hash the record key, falling back to ``seq`` to spread null keys across partitions."""
    key = F.col("key_bytes")
    return when(key.isNull(), xxhash64("seq")).otherwise(xxhash64(key))


class LogPublisher(OrderedJob):
    """Appends ``seq``, ``ts``, ``record_key`` and ``record_value`` rows to a log directory.

    Records are hash-partitioned by key, and null keys are distributed evenly. Offsets start at 0
    in each partition and follow ``seq`` order. Records with a null value are dropped. Job state is
    stored inside the log directory, hidden from readers, so the state and the log stay in sync.
    """

    def __init__(
        self, spark: SparkSession, target: str | SharedPath, partitions: int = 1
    ):
        log_folder = SharedPath(spark, target)
        super().__init__(spark, log_folder / "_publisher", partitions=partitions)
        self.partitions = partitions
        self.log = AppendTable(
            log_folder, SCHEMAS["log_records"], split_by="log_partition"
        )
        self._sizes = RunningTotals(self.folder / "sizes", ["seq"], ["log_partition"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        partition = pmod(_partition_hash(), lit(self.partitions)).cast("int")
        return _encode_records(stream).withColumn("log_partition", partition)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        numbered = self._sizes.advance(batch, batch_id, records=RunningSum(lit(1)))
        self.log.append(
            numbered.withColumn("log_offset", F.col("records") - 1), batch_id
        )


class TopicPublisher(OrderedJob):
    """Publishes the same rows as ``LogPublisher`` to a Kafka topic, in ``seq`` order per key.

    Kafka only guarantees ordering per producer, so all of a key's rows in a batch are written by
    one task; ``batch_bytes`` bounds their size. A crash mid-batch may produce duplicates, but a
    graceful shutdown does not.
    """

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, servers: str, topic: str
    ):
        super().__init__(spark, folder, topic=topic)
        self.servers, self.topic = servers, topic
        self._last_sent = BatchMetadataStore(self.folder / "last_sent")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _encode_records(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._last_sent.before(batch_id + 1) != batch_id:
            sorted_batch = batch.repartition(_partition_hash()).sortWithinPartitions(
                "seq"
            )
            write_to_kafka(sorted_batch, self.servers, self.topic)
            self._last_sent.save(batch_id, batch_id)


class Consumer(StreamJob):
    """Base log consumer. Each ``group`` keeps its offsets and output in its own directory."""

    default_start = "earliest"

    def __init__(self, spark: SparkSession, folder: str | SharedPath, group: str):
        super().__init__(spark, f"{folder}/{group}")
        self.group = group
        self._start = SnapshotTable(self.folder / "start", OFFSETS_SCHEMA)

    def subscribe(
        self,
        log: str,
        servers: str | None = None,
        start: str | None = None,
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Return the input stream from a log directory, or a Kafka topic if ``servers`` is set.

        A new consumer group starts at the ``earliest`` offsets or after the ``latest`` ones.
        """
        start = start or self.default_start
        if servers:
            return read_kafka_stream(self.spark, servers, log, start)
        if start == "latest":
            self.start_after(get_latest_offsets(read_log(self.spark, log)))
        return read_log_stream(self.spark, log, batch_bytes)

    def start_after(self, offsets: DataFrame) -> None:
        """Start after ``offsets``. No-op if the group already has start offsets or a checkpoint."""
        if not (self._start.exists() or self.checkpoint.exists()):
            self._start.replace(offsets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_after_offsets(stream, self._start.read())
            if self._start.exists()
            else stream
        )


class ThresholdPrinter(Consumer):
    """Emits a line for each record above the threshold, with at-most-once delivery.

    A crash may lose one batch of lines but never duplicates any, and a graceful shutdown loses
    none. Lines are appended to the ``lines`` table, and the first rows of each batch are printed.
    Override ``emit`` to write to another sink.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        group: str = "printer",
        threshold: int = THRESHOLD,
    ):
        super().__init__(spark, folder, group)
        self.threshold = threshold
        self.lines = AppendTable(
            self.folder / "lines", f"{_TYPED_RECORD_SCHEMA}, line string"
        )
        self.undecodable = AppendTable(
            self.folder / "undecodable",
            f"{OFFSETS_SCHEMA}, key_bytes binary, value_bytes binary",
        )
        self.progress = SnapshotTable(self.folder / "progress", _PROGRESS_SCHEMA)
        self.ledger = AtMostOnceLedger(self.folder / "ledger")

    def emit(self, lines: DataFrame, batch_id: int) -> None:
        self.lines.append(lines, batch_id)
        self.lines.appended(batch_id).drop("line").show(ROWS_SHOWN, truncate=False)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.undecodable.append(
            batch.filter(~is_valid_value(F.col("value_bytes"))), batch_id
        )
        self._record_progress(batch, batch_id)
        line = to_tsv_line("log_partition", "log_offset", "record_key", "record_value")
        lines = above_threshold(batch, self.threshold).withColumn("line", line)
        self.ledger.deliver(batch_id, partial(self.emit, lines, batch_id))

    def _record_progress(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.select(
            "log_partition",
            lit(1).alias("records_read"),
            F.col("log_offset").alias("last_offset"),
            is_value_above(F.col("value_bytes"), self.threshold)
            .cast("int")
            .alias("records_kept"),
        )
        progress = (
            increments.unionByName(self.progress.read(before=batch_id))
            .groupBy("log_partition")
            .agg(
                F.sum("records_read").alias("records_read"),
                F.max("last_offset").alias("last_offset"),
                F.sum("records_kept").alias("records_kept"),
            )
        )
        self.progress.replace(progress, batch_id)


class KeyCounter(Consumer):
    """Counts records per key, storing and printing the most frequent keys after each batch.

    Counts only increase, so only the previous top keys and the updated keys need to be ranked.
    """

    output_mode = "update"
    default_start = "latest"

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, group: str = "counter"
    ):
        super().__init__(spark, folder, group)
        self.counts = KeyedTable(
            self.folder / "counts", _KEY_COUNT_SCHEMA, ["record_key"]
        )
        self.leaders = SnapshotTable(
            self.folder / "leaders", f"{_KEY_COUNT_SCHEMA}, line string"
        )
        self.progress = KeyedTable(
            self.folder / "progress", _PROGRESS_SCHEMA, ["log_partition"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Count by key and by partition in one aggregation. Per-key rows have a null partition."""
        records = decode_records(super().prepare(stream))
        return records.groupingSets(
            [["record_key"], ["log_partition"]], "record_key", "log_partition"
        ).agg(
            count("*").alias("record_count"), F.max("log_offset").alias("last_offset")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        is_key_row = F.col("log_partition").isNull()
        progress_cols = dict.fromkeys(
            ("records_read", "records_kept"), F.col("record_count")
        )
        self.progress.upsert(
            updates.filter(~is_key_row).withColumns(progress_cols), batch_id
        )
        counts = self.counts.upsert(updates.filter(is_key_row), batch_id)

        previous_top_keys = self.leaders.read(before=batch_id).drop("line")
        top_keys = top_rows_with_ties(
            counts.unionByName(previous_top_keys), "record_count"
        )
        lines = top_keys.withColumn("line", to_tsv_line("record_key", "record_count"))
        self.leaders.replace(lines, batch_id).drop("line").show(
            ROWS_SHOWN, truncate=False
        )


class CommittedOffsetReader(Consumer):
    """Delivers the records after the committed offsets, then advances those offsets.

    Commits are stored in a plain offsets table, so a reader can resume from any other consumer.
    Committing an offset marks all lower offsets as processed, so read file sources with
    ``UNLIMITED_BATCH_BYTES``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        commits: SnapshotTable,
        group: str = "reader",
    ):
        super().__init__(spark, folder, group)
        self.commits = commits
        self.delivered = AppendTable(self.folder / "delivered", _TYPED_RECORD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.start_after(self.commits.read())
        return super().prepare(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.delivered.append(decode_records(batch), batch_id)
        offsets = batch.select(*self.commits.columns).unionByName(self.commits.read())
        self.commits.replace(get_latest_offsets(offsets))


class LatestValues(Consumer):
    """Upserts the latest value for each key into a table. Records may arrive out of order."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, group: str = "latest"
    ):
        super().__init__(spark, folder, group)
        schema = "record_key string, seq bigint, record_value int"
        self.values = KeyedTable(self.folder / "values", schema, ["record_key"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_records(
                super().prepare(stream).filter(is_valid_value(F.col("value_bytes")))
            )
            .dropna(subset="record_key")
            .groupBy("record_key")
            .agg(
                F.max("seq").alias("seq"),
                max_by("record_value", "seq").alias("record_value"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.values.upsert(batch, batch_id)


class LogPipeline:
    """Runs a publisher, a threshold printer and a key counter on one log.

    The printer starts at the earliest offsets and the counter after the latest. ``log`` is a
    directory, or a Kafka topic if ``servers`` is set. Consumer output is written under ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        log: str,
        servers: str | None = None,
        partitions: int = 1,
    ):
        self.log, self.servers = log, servers
        if servers:
            self.publisher = TopicPublisher(spark, f"{folder}/publisher", servers, log)
        else:
            self.publisher = LogPublisher(spark, log, partitions)
        self.printer = ThresholdPrinter(spark, folder)
        self.counter = KeyCounter(spark, folder)

    def subscriptions(self) -> dict[StreamJob, DataFrame]:
        """Map each consumer to its stream. The first call pins the counter's starting offsets."""
        return {
            job: job.subscribe(self.log, self.servers)
            for job in (self.printer, self.counter)
        }

    def run(self, records: DataFrame, every: str | None = None) -> None:
        """Run until the consumers have caught up, or indefinitely if ``every`` is set."""
        publisher = {self.publisher: records}
        consumers = self.subscriptions()
        # A Kafka consumer only resolves the latest offsets on its first run.
        for streams in (
            [consumers | publisher] if every else [consumers, publisher, consumers]
        ):
            with side_by_side(streams, every):
                pass


def consumer_progress(*consumers: ThresholdPrinter | KeyCounter) -> DataFrame:
    """Return the last offset and the records read and kept, per consumer and partition."""
    progress_dfs = (
        consumer.progress.read().select(lit(consumer.group).alias("consumer"), "*")
        for consumer in consumers
    )
    return reduce(DataFrame.unionByName, progress_dfs)
