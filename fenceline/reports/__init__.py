"""Read-only reports on readings, anomalies, messages and metrics, implemented as DataFrame transformations."""
