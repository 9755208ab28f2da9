"""Models trained on the readings to detect faults that fixed range checks miss."""
