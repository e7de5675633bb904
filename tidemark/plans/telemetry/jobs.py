"""Streaming jobs that collect telemetry, and batch jobs that split stored telemetry into tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidemark.functions.time import utc_date
from tidemark.operators.joins import lookup_join, split_by_key_match
from tidemark.operators.ordering import RunningMax
from tidemark.operators.outages import (
    BUFFER_ROWS,
    backfill_lag_columns,
    build_backfill_messages,
)
from tidemark.operators.ranking import first_n_per_group
from tidemark.operators.series import (
    first_arrival_per_key,
    rank_keys_by_arrival,
    mean_aggregates,
    moving_mean_columns,
    add_mean,
)
from tidemark.operators.skew import SkewProfile, profile_skew, profile_skew_by_groupings
from tidemark.plans.telemetry.readings import (
    COLLECTOR_KEY,
    MAX_SENDERS,
    MOVING_MEAN_ROWS,
    MESSAGE_ORDER,
    SENDER_KEY,
    is_live,
    is_valid,
    filter_valid_readings,
)
from tidemark.sources.tables import SCHEMAS, write_partitioned_tables, write_table
from tidemark.storage import SharedPath, cache_in_scope, materialize, tidies_up
from tidemark.streaming.job import StreamJob
from tidemark.streaming.ordered import OrderedJob
from tidemark.streaming.state import RecentRows, RunningTotals, IdDeduplicator
from tidemark.streaming.tables import AppendTable, KeyedTable

_RAW_SCHEMA = SCHEMAS["mote_readings"]
_SENDER_SCHEMA = "collector_id bigint, sender_addr string"
_MESSAGE_SCHEMA = f"seq bigint, kind string, {_SENDER_SCHEMA}, temperature double"


def split_reachable(raw_readings: DataFrame, folder: str | SharedPath) -> DataFrame:
    """Write live and offline readings to separate tables, and read both back."""
    channel = when(col("reachable"), "live").otherwise("offline")
    readings = (
        filter_valid_readings(raw_readings, *SENDER_KEY, "reachable")
        .distinct()
        .withColumn("channel", channel)
    )
    return write_partitioned_tables(readings.drop("reachable"), folder, col("channel"))


@tidies_up
def admit_first_senders(
    raw_readings: DataFrame, folder: str | SharedPath, max_senders: int = MAX_SENDERS
) -> DataFrame:
    """Write each collector's first senders, their live readings, and the ignored readings.

    Returns the readings read back from the ``known`` and ``ignored`` tables.
    """
    live_readings = raw_readings.filter(is_live())
    senders = rank_keys_by_arrival(
        live_readings, "sender_addr", "seq", COLLECTOR_KEY
    ).select(
        *SENDER_KEY,
        col("arrival_no").alias("sender_no"),
        (col("arrival_no") <= max_senders).alias("admitted"),
    )
    senders = materialize(senders)
    write_table(senders.filter("admitted").drop("admitted"), f"{folder}/senders")
    flagged = lookup_join(
        filter_valid_readings(live_readings, *SENDER_KEY).distinct(),
        senders,
        SENDER_KEY,
        like=live_readings,
    )
    table_name = when(col("admitted"), "known").otherwise("ignored")
    return write_partitioned_tables(flagged, f"{folder}/readings", table_name)


class SenderBuffers:
    """Converts readings to messages, buffering each sender's ongoing outage across batches."""

    def __init__(self, folder: SharedPath, buffer_rows: int = BUFFER_ROWS):
        self._recent = RecentRows(
            folder, ["seq"], SENDER_KEY, buffer_rows, has_copies=True
        )

    def messages(
        self,
        raw_readings: DataFrame,
        batch_id: int,
        skew_profile: SkewProfile | None = None,
    ) -> DataFrame:
        backfill_args = "temperature", "reachable", self._recent.reach
        readings = filter_valid_readings(raw_readings, *SENDER_KEY, "reachable")
        with_lags = self._recent.advance(
            readings, batch_id, backfill_lag_columns(*backfill_args), skew_profile
        )
        return build_backfill_messages(with_lags, *backfill_args)


class CollectorBuffers:
    """Adds each collector's ``moving_mean``, buffering its most recent rows across batches."""

    def __init__(
        self,
        folder: SharedPath,
        order: Sequence[str],
        mean_rows: int = MOVING_MEAN_ROWS,
    ):
        self._recent = RecentRows(
            folder, order, COLLECTOR_KEY, mean_rows, has_copies=True
        )

    def with_means(
        self, df: DataFrame, batch_id: int, skew_profile: SkewProfile | None = None
    ) -> DataFrame:
        columns = moving_mean_columns("temperature", self._recent.reach)
        return self._recent.advance(df, batch_id, columns, skew_profile)


class SenderRegistry:
    """Tracks each collector's first senders and their row counts. Senders are never evicted."""

    def __init__(self, folder: SharedPath, max_senders: int = MAX_SENDERS):
        self.max_senders = max_senders
        schema = f"{_SENDER_SCHEMA}, sender_no int, first_seq bigint, accepted bigint"
        self.table = KeyedTable(folder, schema, SENDER_KEY)

    def admit(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Register new senders up to the limit, and split the rows into admitted and ignored."""
        senders = first_arrival_per_key(df, SENDER_KEY, "seq").withColumnRenamed(
            "row_count", "accepted"
        )
        registered = self.table.lookup(df.select(*COLLECTOR_KEY).distinct(), batch_id)
        if registered is not None:
            senders = (
                senders.unionByName(registered.drop("sender_no"))
                .groupBy(*SENDER_KEY)
                .agg(
                    F.min("first_seq").alias("first_seq"),
                    F.sum("accepted").alias("accepted"),
                )
            )
        admitted = first_n_per_group(
            senders, ["first_seq"], COLLECTOR_KEY, self.max_senders, "sender_no"
        )
        return split_by_key_match(df, self.table.upsert(admitted, batch_id), SENDER_KEY)


class TelemetryCollection(OrderedJob):
    """Runs the full pipeline: backfills outages, admits senders and computes moving means."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        max_senders: int = MAX_SENDERS,
        buffer_rows: int = BUFFER_ROWS,
        mean_rows: int = MOVING_MEAN_ROWS,
    ):
        super().__init__(
            spark,
            folder,
            max_senders=max_senders,
            buffer_rows=buffer_rows,
            mean_rows=mean_rows,
        )
        self.means = AppendTable(
            self.folder / "means", f"{_MESSAGE_SCHEMA}, moving_mean double"
        )
        self.ignored = AppendTable(self.folder / "ignored", _MESSAGE_SCHEMA)
        self.quarantine = AppendTable(self.folder / "quarantine", _RAW_SCHEMA)
        self.registry = SenderRegistry(self.folder / "senders", max_senders)
        self._senders = SenderBuffers(self.folder / "outages", buffer_rows)
        self._collectors = CollectorBuffers(
            self.folder / "recent", MESSAGE_ORDER, mean_rows
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch.filter(~is_valid()), batch_id)
        sender_skew, collector_skew = profile_skew_by_groupings(
            batch, [SENDER_KEY, COLLECTOR_KEY], ["seq"]
        )
        messages = self._senders.messages(batch, batch_id, sender_skew).drop(
            "source_rows"
        )
        accepted, ignored = self.registry.admit(
            cache_in_scope(materialize(messages)), batch_id
        )
        self.ignored.append(ignored, batch_id)
        means = self._collectors.with_means(
            cache_in_scope(accepted), batch_id, collector_skew
        )
        self.means.append(means, batch_id)


class Backfill(OrderedJob):
    """Forwards live readings, and emits an outage's mean when its sender reconnects."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        self.messages = AppendTable(
            self.folder / "messages", f"{_MESSAGE_SCHEMA}, source_rows int"
        )
        self._senders = SenderBuffers(self.folder / "outages")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", *SENDER_KEY, "temperature", "reachable")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.messages.append(self._senders.messages(batch, batch_id), batch_id)


class CollectorMeans(OrderedJob):
    """Emits the collector's moving mean after each live reading."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        schema = "seq bigint, collector_id bigint, moving_mean double"
        self.means = AppendTable(self.folder / "means", schema)
        self._collectors = CollectorBuffers(self.folder / "recent", ["seq"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_live()).select("seq", *COLLECTOR_KEY, "temperature")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_valid_readings(batch, *COLLECTOR_KEY)
        self.means.append(self._collectors.with_means(readings, batch_id), batch_id)


class SenderAdmission(OrderedJob):
    """Maintains the sender registry, and forwards the live readings of admitted senders."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        max_senders: int = MAX_SENDERS,
    ):
        super().__init__(spark, folder, max_senders=max_senders)
        self.registry = SenderRegistry(self.folder / "senders", max_senders)
        schema = f"seq bigint, {_SENDER_SCHEMA}, temperature double"
        self.admitted = AppendTable(self.folder / "admitted", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_live()).select("seq", *SENDER_KEY, "temperature")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = cache_in_scope(filter_valid_readings(batch, *SENDER_KEY).distinct())
        admitted, _ = self.registry.admit(readings, batch_id)
        self.admitted.append(admitted, batch_id)


class LateReadings(OrderedJob):
    """Flags late readings and excludes them from their sender's running mean.

    A reading is late if its timestamp is at or before the latest one already seen from its sender.
    """

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        schema = f"seq bigint, {_SENDER_SCHEMA}, is_late boolean, sender_mean double"
        self.flagged = AppendTable(self.folder / "flagged", schema)
        self._clocks = RunningTotals(
            self.folder / "clocks", ["seq"], SENDER_KEY, has_copies=True
        )
        self._totals = RunningTotals(self.folder / "totals", ["seq"], SENDER_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_valid_readings(batch, *SENDER_KEY, "ts")
        skew_profile = profile_skew(readings, SENDER_KEY, ["seq"])
        prior_max_ts = RunningMax(col("ts"), before=True)
        with_max_ts = self._clocks.advance(
            readings, batch_id, skew_profile, newest=prior_max_ts
        )
        is_late = coalesce(col("ts") <= col("newest"), lit(False))
        flagged = cache_in_scope(
            with_max_ts.withColumn("is_late", is_late).drop("ts", "newest")
        )
        on_time_temperature = when(~col("is_late"), col("temperature"))
        totals = self._totals.advance(
            flagged, batch_id, skew_profile, **mean_aggregates(on_time_temperature)
        )
        self.flagged.append(add_mean(totals, "sender_mean"), batch_id)


class ReadingIngest(StreamJob):
    """Ingests landed files, in any order, into a date-partitioned table and audits row counts."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        schema = f"{_RAW_SCHEMA}, reading_date date"
        self.stored = AppendTable(
            self.folder / "readings", schema, split_by="reading_date"
        )
        self.quarantine = AppendTable(self.folder / "quarantine", schema)
        self._landed = AppendTable(
            self.folder / "landed",
            "collector_id bigint, reading_date date, count bigint",
        )
        self._seen = IdDeduplicator(self.folder / "seen")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("reading_date", utc_date(col("ts")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._landed.append(
            batch.groupBy(*COLLECTOR_KEY, "reading_date").count(), batch_id
        )
        deduplicated = self._seen.first_deliveries(batch, batch_id)
        self.quarantine.append(deduplicated.filter(~is_valid()), batch_id)
        self.stored.append(deduplicated.filter(is_valid()), batch_id)

    def accounts(self) -> DataFrame:
        """Reconcile landed row counts with stored and quarantined rows, per collector and date."""
        group_cols = [*COLLECTOR_KEY, "reading_date"]
        zero, one = lit(0), lit(1)
        count_dfs = [
            self._landed.read().select(*group_cols, "count", zero, zero),
            self.quarantine.read().select(*group_cols, zero, one, zero),
            self.stored.read().select(*group_cols, zero, zero, one),
        ]
        landed, rejected, stored = map(F.sum, ("landed", "rejected", "stored"))
        return (
            reduce(DataFrame.union, count_dfs)
            .toDF(*group_cols, "landed", "rejected", "stored")
            .groupBy(*group_cols)
            .agg(
                landed.alias("landed"),
                (landed - rejected - stored).alias("repeats"),
                rejected.alias("rejected"),
                stored.alias("stored"),
            )
        )
