"""Tables shared by the consumer, the range refresh and the dashboards."""

from pyspark.sql import DataFrame

from fenceline import schemas
from fenceline.schemas import INT, LONG, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import AppendTable, DatePartitionedTable, VersionedTable

# Load ID of a store's initial historical data.
HISTORY_LOAD = "history"

# Row provenance metadata. These columns are null for the historical load.
PROVENANCE_COLUMNS = ("message_id", "logged_at", "bounds_version")

_STORED_READINGS = schema(schemas.READINGS, message_id=LONG, logged_at=TIMESTAMP_NTZ)
_STORED_ANOMALIES = schema(schemas.ANOMALIES, message_id=LONG, bounds_version=INT)


def outbox_table(folder: Folder) -> AppendTable:
    """Return the outbox table of alerts pending delivery."""
    return AppendTable(folder, schemas.ALERTS)


class Store:
    """Tables of readings, ranges, anomalies, rejected messages and alerts under one root directory.

    Rows ingested from a topic also record their source message, and anomalies record the range version that flagged
    them. Row IDs are derived from topic offsets, so a store must ingest from a single topic.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.readings = DatePartitionedTable(
            folder / "sensor_data", _STORED_READINGS, "sent_time"
        )
        self.ranges = VersionedTable(folder / "anomaly_range", schemas.RANGES)
        self.staged_ranges = VersionedTable(
            folder / "staged_range", schemas.STAGED_RANGES
        )
        self.anomalies = DatePartitionedTable(
            folder / "anomaly_log", _STORED_ANOMALIES, "sent_time"
        )
        self.quarantine = AppendTable(folder / "quarantine", schemas.QUARANTINE)
        self.outbox = outbox_table(folder / "alert_outbox")
        self.logs = (self.readings, self.anomalies, self.quarantine, self.outbox)

    @classmethod
    def existing(cls, folder: Folder) -> "Store":
        """Open the store in `folder`. Raise if it is missing, so a mistyped path is not read as an empty store."""
        if not folder.exists():
            raise FileNotFoundError(f"There is no store at {folder.path}.")
        return cls(folder)._checked()

    def create(self) -> "Store":
        """Create any missing tables."""
        for table in (self.ranges, *self.logs):
            table.folder.create()
        return self._checked()

    def _checked(self) -> "Store":
        if any(
            table.folder.names("load=") for table in (self.readings, self.anomalies)
        ):
            raise ValueError(
                f"The store at {self.folder.path} is not arranged by day. `load` it into a new one."
            )
        return self

    def register_views(self) -> dict[str, DataFrame]:
        """Register the current table snapshots as temporary views and return them keyed by view name.

        Readings and anomalies also expose their send date as `day`. Filtering on it enables partition pruning.
        """
        views = {
            "sensor_data": self.readings.read("day").select(
                *schemas.READINGS.names, "day"
            ),
            "anomaly_range": self.ranges.read(),
            "anomaly_log": self.anomalies.read("day").select(
                *schemas.ANOMALIES.names, "day"
            ),
            "quarantine": self.quarantine.read(),
            "alert_outbox": self.outbox.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views
