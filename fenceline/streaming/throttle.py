"""Alert throttling for a stream of anomalies, with the resulting alerts written to an outbox."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fenceline import schemas
from fenceline.operators import alerts
from fenceline.operators.alerts import ALERT_KEYS, COOLDOWN, COOLDOWN_STATE_TTL
from fenceline.operators.cooldown import throttle
from fenceline.operators.skew import lookup
from fenceline.sources.files import Folder
from fenceline.sources.tables import AppendTable
from fenceline.streaming.job import Batch, StateTable, StreamJob, latest


class AlertThrottle(StreamJob):
    """Writes at most one alert per machine and method to the outbox per `cooldown`, measured on `created_at`.

    The `memory` state table holds each key's last alert, persists across restarts, and expires a key one day after
    that alert. It can be seeded from `alerts.rebuild_cooldown_state`.
    """

    def __init__(
        self,
        outbox: AppendTable,
        folder: Folder,
        cooldown: timedelta = COOLDOWN,
        tie_break: str = "id",
    ) -> None:
        super().__init__(folder)
        self.outbox = outbox
        self.cooldown = cooldown
        self.tie_break = tie_break
        self.memory = StateTable(folder / "last_alerts", schemas.LAST_ALERTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Drop anomalies with a null machine, method or timestamp."""
        return alerts.filter_alertable(stream, "created_at")

    def process(self, batch: Batch) -> None:
        """Append the batch's alerts to the outbox and update the cooldown state."""
        state = self.memory.recall(batch)
        elapsed = col("created_at") - col("last_alert_at")
        is_eligible = elapsed.isNull() | (elapsed >= self.cooldown)
        candidates = (
            lookup(batch.rows, state, ALERT_KEYS, "left")
            .filter(is_eligible)
            .select(*batch.rows.columns)
        )
        anomalies_to_alert = throttle(
            candidates, ALERT_KEYS, "created_at", self.cooldown, self.tie_break
        )
        self.outbox.append(alerts.render_alerts(anomalies_to_alert), batch.load)

        updated_state = state.union(
            alerts.to_cooldown_state(self.outbox.read_load(batch.load))
        )
        state_ttl = max(COOLDOWN_STATE_TTL, self.cooldown)
        self.memory.keep(
            alerts.prune_cooldown_state(
                updated_state, latest(batch.rows, "created_at"), state_ttl
            ),
            batch,
        )
