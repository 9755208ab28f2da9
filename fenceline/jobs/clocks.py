"""Correct timestamps for sender clock skew so that readings fall in the right panel and training window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fenceline.functions.times import (
    DAY,
    MINUTE,
    from_micros,
    duration_micros,
    to_micros,
)
from fenceline.operators.decoding import accepted, validate_messages, rejected
from fenceline.operators.percentiles import exact_percentiles
from fenceline.operators.skew import lookup
from fenceline.schemas import LONG, QUARANTINE, READINGS, TEXT, TIMESTAMP_NTZ, schema
from fenceline.sources.files import Folder
from fenceline.sources.tables import AppendTable, DatePartitionedTable
from fenceline.sources.workspace import materialize_to_parquet

CLOCK_OFFSETS = schema(machine_id=TEXT, offset_micros=LONG)
CORRECTED_READINGS = schema(
    READINGS,
    message_id=LONG,
    offset_micros=LONG,
    corrected_time=TIMESTAMP_NTZ,
    correction=TEXT,
)

_LOAD_ID = "all"


def correct_clocks(
    messages: DataFrame,
    folder: Folder,
    tolerance: timedelta = 5 * MINUTE,
    max_delay: timedelta = DAY,
) -> DataFrame:
    """Write `clock_offsets`, `corrected_readings` and `quarantine` to `folder`, and return the corrected readings.

    A machine's offset is the median of sender time minus broker time, or 0 if that is within `tolerance`. Its readings
    are `shifted` by the offset. Timestamps still more than `tolerance` ahead or `max_delay` behind are `replaced` with
    the broker timestamp. The original `sent_time` is preserved. Rerunning with the same `folder` resumes the job.
    """
    offsets = AppendTable(folder / "clock_offsets", CLOCK_OFFSETS)
    corrected = DatePartitionedTable(
        folder / "corrected_readings", CORRECTED_READINGS, "corrected_time"
    )
    raw = when(col("reject_reason").isNotNull(), col("msg_value"))
    validated = materialize_to_parquet(
        validate_messages(messages).withColumn("msg_value", raw).drop("envelope"),
        "decoded",
    )
    AppendTable(folder / "quarantine", QUARANTINE).append(rejected(validated), _LOAD_ID)

    readings = accepted(validated).withColumn(
        "lead", to_micros("sent_time") - to_micros("logged_at")
    )
    medians = exact_percentiles(readings, ["machine_id"], [0.5], ["lead"])
    median = col("percentiles")[0]
    estimated_offset = when(
        F.abs(median) > duration_micros(tolerance), median
    ).otherwise(0)
    offsets.append(medians.withColumn("offset_micros", estimated_offset), _LOAD_ID)

    offset = col("offset_micros")
    is_plausible = (col("lead") - offset).between(
        -duration_micros(max_delay), duration_micros(tolerance)
    )
    shifted_time = from_micros(to_micros("sent_time") - offset)
    correction_columns = {
        "corrected_time": when(is_plausible, shifted_time).otherwise(col("logged_at")),
        "correction": when(~is_plausible, "replaced")
        .when(offset != 0, "shifted")
        .otherwise("none"),
    }
    corrected.append(
        lookup(readings, offsets.read(), ["machine_id"]).withColumns(
            correction_columns
        ),
        _LOAD_ID,
    )
    return corrected.read()
