"""Merge a message backlog into the stored readings after downtime."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from fenceline.operators.decoding import accepted, validate_messages, rejected
from fenceline.sources.store import Store
from fenceline.sources.workspace import cached

_READING_KEY = ["machine_id", "sent_time"]


def merge_backlog(store: Store, messages: DataFrame) -> DataFrame:
    """Append readings missing from the store, quarantine invalid messages, and return the new readings.

    Readings are deduplicated by machine and timestamp, since stored measures may include noise. The earliest message in
    the topic is kept for each key. Both writes are anti-joined against existing rows, so the merge is idempotent.
    """
    load_id = f"backlog-{uuid.uuid4().hex}"
    with cached(validate_messages(messages).drop("envelope")) as validated:
        quarantined_ids = store.quarantine.read().select("message_id")
        store.quarantine.append(
            rejected(validated).join(quarantined_ids, "message_id", "left_anti"),
            load_id,
        )
        readings = accepted(validated)
        agg_exprs = (
            min_by(name, "message_id").alias(name)
            for name in readings.columns
            if name not in _READING_KEY
        )
        deduplicated = readings.groupBy(*_READING_KEY).agg(*agg_exprs)
        existing_keys = (
            store.readings.read_near(readings).select(*_READING_KEY).distinct()
        )
        store.readings.append(
            deduplicated.join(existing_keys, _READING_KEY, "left_anti"), load_id
        )
    return store.readings.read_load(load_id)
