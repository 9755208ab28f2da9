"""Populate the alert outbox from an anomaly log."""

import uuid

from pyspark.sql import DataFrame

from fenceline.operators.alerts import render_alerts, select_alerts
from fenceline.sources.tables import AppendTable


def append_new_alerts(outbox: AppendTable, anomalies: DataFrame) -> None:
    """Append alerts that are not already in the outbox. Safe to rerun as the anomaly log grows."""
    new_alerts = select_alerts(anomalies).join(
        outbox.read().select("id"), "id", "left_anti"
    )
    outbox.append(render_alerts(new_alerts), f"log-{uuid.uuid4().hex}")
