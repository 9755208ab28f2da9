"""Streaming consumer: decode messages, store and score readings against the current ranges, log anomalies and alert."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, when

from fenceline.functions.times import time_lit, utc_now
from fenceline.operators.alerts import COOLDOWN
from fenceline.operators.decoding import (
    accepted,
    validate_messages,
    add_noise,
    rejected,
)
from fenceline.operators.ranges import IQR, METHODS
from fenceline.operators.scoring import Scope, is_anomaly, make_scorer
from fenceline.sources.files import Folder
from fenceline.sources.store import Store
from fenceline.sources.workspace import cached
from fenceline.streaming.job import Batch, StreamJob
from fenceline.streaming.throttle import AlertThrottle


@dataclass(frozen=True)
class ConsumerSettings:
    """Anomaly detection and alerting settings for the consumer.

    Setting `noise_seed` adds 1% noise to readings before they are stored. Anomaly timestamps and the cooldown use
    broker time, so a replay produces the same alerts. Set `wall_clock` to use processing time instead.
    """

    scope: Scope = Scope.MACHINE
    methods: tuple[str, ...] = METHODS
    cooldown: timedelta = COOLDOWN
    noise_seed: int | None = None
    wall_clock: bool = False

    def __post_init__(self) -> None:
        if not self.methods or not set(self.methods) <= set(METHODS):
            raise ValueError(
                f"The methods must be some of {METHODS}, not {self.methods}."
            )


class Consumer(StreamJob):
    """Ingests a message stream into `store`. Late and duplicate messages are processed like any other.

    Each micro-batch uses the latest version of the ranges, so a refresh takes effect without a restart.
    """

    def __init__(
        self, store: Store, folder: Folder, settings: ConsumerSettings | None = None
    ) -> None:
        super().__init__(folder)
        self.store = store
        self.settings = settings or ConsumerSettings()
        self.throttle = AlertThrottle(
            store.outbox, folder, self.settings.cooldown, tie_break="message_id"
        )
        self._scorer = lru_cache(maxsize=1)(self._load_scorer)
        self._newest_load: str | None = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Decode each message, keeping its raw value only if it has to be quarantined."""
        raw_value = when(col("reject_reason").isNotNull(), col("msg_value"))
        return (
            validate_messages(stream_df)
            .withColumn("msg_value", raw_value)
            .drop("envelope")
        )

    def process(self, batch: Batch) -> None:
        """Store, score and alert. Each step reads the previous step's stored output, so retries are consistent."""
        store, seed = self.store, self.settings.noise_seed
        with cached(batch.rows) as validated_df:
            readings = accepted(validated_df)
            store.readings.append(
                readings if seed is None else add_noise(readings, seed), batch.load
            )
            store.quarantine.append(rejected(validated_df), batch.load)
        store.anomalies.append(
            self._log_entries(store.readings.read_load(batch.load)), batch.load
        )
        self.throttle.process(
            batch._replace(rows=store.anomalies.read_load(batch.load))
        )
        self._newest_load = batch.load

    def position(self) -> datetime | None:
        """Return the latest broker timestamp in the last batch this consumer stored, or None if there is none."""
        if self._newest_load is None:
            return None
        tables = (self.store.readings, self.store.quarantine)
        load_id = self._newest_load
        accepted_df, quarantined_df = (
            table.read_load(load_id).select("logged_at") for table in tables
        )
        return accepted_df.union(quarantined_df).agg(F.max("logged_at")).first()[0]

    def _load_scorer(self, version: int) -> Callable[[DataFrame], DataFrame]:
        return make_scorer(
            self.store.ranges.read(version), self.settings.scope, self.settings.methods
        )

    def _log_entries(self, readings: DataFrame) -> DataFrame:
        version = self.store.ranges.version()
        anomalies_df = self._scorer(version)(readings).filter(is_anomaly())
        return anomalies_df.withColumns(
            {
                # The ID is unique per reading and method, and stable across retries.
                "id": shiftleft("id", 1) + (col("method") == IQR).cast("long"),
                "created_at": (
                    time_lit(utc_now())
                    if self.settings.wall_clock
                    else col("logged_at")
                ),
                "bounds_version": lit(version),
            }
        )
