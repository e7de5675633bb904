"""Jobs that dispatch a stream of readings or maintain the dispatcher's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by, when

from tidemark.functions.text import format_quotient
from tidemark.operators.buckets import NUM_BUCKETS, rebalance, assign_new_keys
from tidemark.operators.series import mean_aggregates, add_mean
from tidemark.operators.skew import SkewProfile, profile_skew
from tidemark.plans.dispatch.assignment import (
    ROUND_ROBIN,
    STICKY,
    assign_buckets,
    is_reading,
    is_valid,
    filter_readings,
    filter_readings_by_policy,
    tag_policy,
    validation_status,
)
from tidemark.sources.tables import write_partitioned_tables
from tidemark.storage import SharedPath, cache_in_scope, materialize
from tidemark.streaming.ordered import OrderedJob
from tidemark.streaming.state import RunningTotals
from tidemark.streaming.tables import (
    AppendTable,
    BatchMetadataStore,
    KeyedTable,
    SnapshotTable,
)

SENSOR_BUCKETS_SCHEMA = "sensor_id string, bucket int"
_ASSIGNED_SCHEMA = (
    "seq bigint, sensor_id string, temperature int, policy string, bucket int"
)


def split_valid(messages: DataFrame, folder: str | SharedPath) -> DataFrame:
    """Write readings to the valid or quarantine table, with their status in ``verdict``."""
    validated_df = filter_readings(messages).withColumn("verdict", validation_status())
    return write_partitioned_tables(
        validated_df, folder, when(is_valid(), "valid").otherwise("quarantine")
    )


def rebalance_sensors(
    assignments: SnapshotTable, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Rebalance stored sensor assignments, e.g. after adding a bucket, and return the mapping."""
    reassignments = materialize(rebalance(assignments.read(), "sensor_id", buckets))
    assignments.replace(reassignments.withColumnRenamed("new_bucket", "bucket"))
    return reassignments


class Dispatcher:
    """Assigns buckets per batch, persisting the policy, round-robin offset and sensor buckets."""

    def __init__(self, folder: SharedPath, buckets: int = NUM_BUCKETS):
        self.buckets = buckets
        self.sensors = KeyedTable(
            folder / "sensors", SENSOR_BUCKETS_SCHEMA, ["sensor_id"]
        )
        self._state = BatchMetadataStore(
            folder / "state", {"policy": STICKY, "turns": 0, "sensors": 0}
        )

    def assign(
        self, messages: DataFrame, batch_id: int, skew_profile: SkewProfile
    ) -> DataFrame:
        """Return the batch's readings, each with its ``policy`` and ``bucket``."""
        state = self._state.before(batch_id)
        tagged_df = cache_in_scope(
            tag_policy(messages, state["policy"]).drop("period_no")
        )
        last_policy, round_robin_count = tagged_df.agg(
            max_by("policy", "seq"),
            count_if(is_reading() & (col("policy") == ROUND_ROBIN)),
        ).first()

        sticky_df = filter_readings_by_policy(tagged_df, STICKY)
        sensor_count = state["sensors"]
        existing_df = self.sensors.lookup(
            sticky_df.select("sensor_id").distinct(), batch_id
        )
        existing_df = None if existing_df is None else materialize(existing_df)
        new_assignments = assign_new_keys(
            sticky_df,
            "sensor_id",
            "seq",
            self.buckets,
            existing_df,
            sensor_count,
            skew_profile,
        )
        upserted_df = self.sensors.upsert(new_assignments, batch_id)

        next_state = {
            "policy": last_policy or state["policy"],
            "turns": state["turns"] + round_robin_count,
            "sensors": sensor_count + upserted_df.count(),
        }
        self._state.save(next_state, batch_id)
        sensor_buckets = (
            upserted_df if existing_df is None else upserted_df.unionByName(existing_df)
        )
        return assign_buckets(
            tagged_df, skew_profile, self.buckets, sensor_buckets, state["turns"]
        )


class BucketRouter(OrderedJob):
    """Appends every reading, valid or invalid, to a table partitioned by bucket."""

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, buckets: int = NUM_BUCKETS
    ):
        super().__init__(spark, folder, buckets=buckets)
        self.dispatcher = Dispatcher(self.folder / "dispatcher", buckets)
        self.routed = AppendTable(
            self.folder / "routed", _ASSIGNED_SCHEMA, split_by="bucket"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        assigned_df = self.dispatcher.assign(
            batch, batch_id, profile_skew(batch, order=["seq"])
        )
        self.routed.append(assigned_df, batch_id)


class SensorDispatch(OrderedJob):
    """Assigns every reading, quarantines invalid ones, and writes each bucket's running mean."""

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, buckets: int = NUM_BUCKETS
    ):
        super().__init__(spark, folder, buckets=buckets)
        self.dispatcher = Dispatcher(self.folder / "dispatcher", buckets)
        self.means = AppendTable(
            self.folder / "means",
            f"{_ASSIGNED_SCHEMA}, bucket_mean double, mean_text string",
        )
        self.quarantine = AppendTable(
            self.folder / "quarantine", f"{_ASSIGNED_SCHEMA}, verdict string"
        )
        self._totals = RunningTotals(
            self.folder / "totals", ["seq"], ["bucket"], has_few_groups=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        skew_profile = profile_skew(batch, order=["seq"])
        assigned_df = cache_in_scope(
            self.dispatcher.assign(batch, batch_id, skew_profile)
        )
        rejected_df = assigned_df.filter(~is_valid()).withColumn(
            "verdict", validation_status()
        )
        self.quarantine.append(rejected_df, batch_id)
        totals = self._totals.advance(
            assigned_df.filter(is_valid()),
            batch_id,
            skew_profile,
            **mean_aggregates(col("temperature")),
        )
        mean_text = format_quotient(col("total"), col("count"))
        self.means.append(
            add_mean(totals, "bucket_mean").withColumn("mean_text", mean_text), batch_id
        )


class SensorMeans(OrderedJob):
    """Writes each sensor's running mean after every valid reading."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        super().__init__(spark, folder)
        schema = "seq bigint, sensor_id string, valid_count bigint, sensor_mean double"
        self.means = AppendTable(self.folder / "means", schema)
        self._totals = RunningTotals(self.folder / "totals", ["seq"], ["sensor_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_readings(stream).filter(is_valid())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = self._totals.advance(
            batch, batch_id, **mean_aggregates(col("temperature"))
        )
        means = add_mean(totals, "sensor_mean").withColumnRenamed(
            "count", "valid_count"
        )
        self.means.append(means, batch_id)
