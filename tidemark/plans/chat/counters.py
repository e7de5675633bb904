"""Streaming jobs that count chat requests per minute."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, when, window

from tidemark.functions.text import to_json_line
from tidemark.functions.time import (
    MINUTE,
    floor_time,
    to_interval_string,
    period_no,
    period_start,
)
from tidemark.operators.ordering import (
    RunningMax,
    WindowOrdering,
    add_running_aggregates,
)
from tidemark.operators.time_windows import category_counts, fill_missing_periods
from tidemark.plans.chat.answers import (
    QUESTION_KEY,
    WEATHER_ROUTES,
    build_answer_versions,
    is_weather,
    route_by_exact_match,
    prune_snapshots,
    weather_requests,
    join_answers_asof,
)
from tidemark.sources.rate import read_rate_stream
from tidemark.storage import SharedPath, cache_in_scope
from tidemark.streaming.job import Lookup, StreamJob, resolve_lookup
from tidemark.streaming.state import IdDeduplicator
from tidemark.streaming.tables import AppendTable, BatchMetadataStore, KeyedTable

_COUNTS_SCHEMA = "forecast bigint, wind bigint"
_MINUTE_COUNTS_SCHEMA = f"minute_start timestamp, {_COUNTS_SCHEMA}"


def _minute_start(minute_index: int) -> Column:
    return period_start(lit(minute_index).cast("bigint"), MINUTE)


class _AnswerCounter(StreamJob):
    """Base job that counts each answered request once and initializes the counter file to zero."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        rules: Lookup,
        forecasts: Lookup,
    ):
        super().__init__(spark, folder)
        self.rules, self.forecasts = rules, forecasts
        self.counter_file = self.folder / "counters.json"
        self._counts = KeyedTable(
            self.folder / "minutes", _MINUTE_COUNTS_SCHEMA, ["minute_start"]
        )
        self._seen = IdDeduplicator(self.folder / "seen")
        if not self.counter_file.exists():
            self._write_counters(self._counts.read(before=0))

    def _new_requests(self, batch: DataFrame, batch_id: int) -> DataFrame:
        routed = route_by_exact_match(batch, resolve_lookup(self.rules)).select(
            "seq", "ts", *QUESTION_KEY
        )
        return self._seen.first_deliveries(routed, batch_id)

    def _count(self, requests: DataFrame, timestamp: Column, batch_id: int) -> None:
        """Increment the per-minute counts, bucketing requests by ``timestamp``.

        A minute with only unanswered requests gets a row of zeros.
        """
        bucketed = requests.withColumn("minute_start", floor_time(timestamp, MINUTE))
        weather_rows = bucketed.filter(is_weather())
        forecasts = prune_snapshots(resolve_lookup(self.forecasts), weather_rows)
        increments = (
            join_answers_asof(
                weather_rows,
                cache_in_scope(
                    build_answer_versions(resolve_lookup(self.rules), forecasts)
                ),
            )
            .unionByName(bucketed.filter(~is_weather()), allowMissingColumns=True)
            .withColumn("route", when(col("answer").isNotNull(), col("route")))
            .groupBy("minute_start")
            .agg(*category_counts("route", WEATHER_ROUTES))
        )
        self._counts.add(increments, batch_id)

    def _write_counters(self, minute_counts: DataFrame) -> None:
        """Write one minute's counts to the counter file, or zeros if the input is empty."""
        counters = minute_counts.agg(
            *(F.sum(route).alias(route) for route in WEATHER_ROUTES)
        ).fillna(0)
        (line,) = counters.select(to_json_line(*WEATHER_ROUTES)).first()
        self.counter_file.write_text(f"{line}\n")


class RequestCounter(_AnswerCounter):
    """Counts answered requests per event-time minute, including late arrivals.

    The counter file holds the last completed minute, the one before that of the latest request.
    Use ``CounterHeartbeat`` if the file must also be updated while the stream is idle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        rules: Lookup,
        forecasts: Lookup,
    ):
        super().__init__(spark, folder, rules, forecasts)
        self._newest_minute = BatchMetadataStore(self.folder / "newest_minute")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_requests = self._new_requests(batch, batch_id)
        self._count(new_requests, col("ts"), batch_id)
        previous_max_minute = lit(self._newest_minute.before(batch_id))
        (max_minute,) = new_requests.agg(
            greatest(period_no(F.max("ts"), MINUTE), previous_max_minute)
        ).first()
        if self._newest_minute.save(max_minute, batch_id) is not None:
            is_last_completed = col("minute_start") == _minute_start(max_minute - 1)
            self._write_counters(self._counts.read().filter(is_last_completed))

    def minutes(self) -> DataFrame:
        """Return the counts for every minute so far, with zeros for idle minutes."""
        all_minutes = fill_missing_periods(self._counts.read(), "minute_start", MINUTE)
        return all_minutes.withColumn("counters_json", to_json_line(*WEATHER_ROUTES))


class CounterHeartbeat(_AnswerCounter):
    """Writes and resets the counters at each minute boundary, even while the stream is idle.

    Each tick appends an immutable row to ``ticks`` and overwrites the counter file. A request
    counts toward the first tick after it arrives, regardless of its event time. A heartbeat stream
    makes every trigger run a batch, so start the job with an ``every`` that evenly divides a minute.

    ``clock`` returns seconds since the epoch. Pass ``None`` to replay history: a request's arrival
    time is then the running maximum of ``ts``, and ``let_pass`` simulates idle time at the end.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        rules: Lookup,
        forecasts: Lookup,
        clock: Callable[[], float] | None = time.time,
    ):
        super().__init__(spark, folder, rules, forecasts)
        self.clock = clock
        # Each append uses its last tick's minute index as the batch ID, so the job can resume
        # from the table alone.
        self.ticks = AppendTable(
            self.folder / "ticks",
            f"tick_at timestamp, {_COUNTS_SCHEMA}, counters_json string",
        )
        self._last_tick = max(self.ticks.folder.numbers("batch="), default=None)
        if self._last_tick is not None:
            self._show_last_tick()

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.clock is None:
            return stream
        heartbeats = read_rate_stream(self.spark, rows_per_second=1).select("ts")
        return stream.unionByName(heartbeats, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.dropna(subset="seq")
        if self.clock:
            self._tick_until(int(self.clock() // MINUTE.total_seconds()))
        if requests.isEmpty():
            return
        new_requests = self._new_requests(requests, batch_id)
        if self.clock:
            self._count(new_requests, _minute_start(self._last_tick), batch_id)
        else:
            self._replay(new_requests, batch_id)

    def let_pass(self, idle_time: timedelta) -> None:
        """Advance the replay clock by ``idle_time``. Does nothing before the first tick."""
        if self._last_tick is not None:
            self._tick_until(self._last_tick + idle_time // MINUTE)

    def _replay(self, new_requests: DataFrame, batch_id: int) -> None:
        minute_index = period_no(col("ts"), MINUTE)
        first_minute, last_minute = new_requests.agg(
            min_by(minute_index, "seq"), F.max(minute_index)
        ).first()
        if first_minute is None:
            return
        min_arrival_minute = (
            first_minute - 1 if self._last_tick is None else self._last_tick
        )
        with_arrival = cache_in_scope(
            add_running_aggregates(
                new_requests,
                WindowOrdering.of(new_requests, ["seq"]),
                arrival=RunningMax(col("ts")),
            )
        )
        self._count(
            with_arrival,
            greatest("arrival", _minute_start(min_arrival_minute)),
            batch_id,
        )
        self._tick_until(last_minute, first_minute)

    def _tick_until(self, end_tick: int, initial_tick: int | None = None) -> None:
        if self._last_tick is not None:
            start_tick = self._last_tick + 1
        else:
            start_tick = end_tick if initial_tick is None else initial_tick
        if start_tick > end_tick:
            return
        in_range = col("minute_start").between(
            _minute_start(start_tick - 1), _minute_start(end_tick - 1)
        )
        ticks = self.spark.range(start_tick, end_tick + 1).select(
            period_start(col("id"), MINUTE).alias("tick_at"),
            period_start(col("id") - 1, MINUTE).alias("minute_start"),
        )
        tick_counts = ticks.join(
            self._counts.read().filter(in_range), "minute_start", "left"
        ).fillna(0)
        self.ticks.append(
            tick_counts.withColumn("counters_json", to_json_line(*WEATHER_ROUTES)),
            end_tick,
        )
        self._last_tick = end_tick
        self._show_last_tick()

    def _show_last_tick(self) -> None:
        is_last_tick = col("tick_at") == _minute_start(self._last_tick)
        self._write_counters(self.ticks.appended(self._last_tick).filter(is_last_tick))


class FinalizedMinuteCounts(StreamJob):
    """Appends each minute's weather request counts once, after a ``late_limit`` watermark delay."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | SharedPath,
        rules: DataFrame,
        late_limit: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, folder)
        self.rules, self.late_limit = rules, late_limit
        self.minutes = AppendTable(self.folder / "minutes", _MINUTE_COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate weather requests and count them per minute.

        Deduplication uses an aggregation which, unlike ``dropDuplicates``, combines rows map-side.
        """
        return (
            weather_requests(stream, self.rules)
            .withWatermark("ts", to_interval_string(self.late_limit))
            .groupBy(window("ts", to_interval_string(MINUTE)), "seq", "route")
            .count()
            .groupBy("window")
            .agg(*category_counts("route", WEATHER_ROUTES))
            .withColumn("minute_start", col("window.start"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.minutes.append(batch, batch_id)
