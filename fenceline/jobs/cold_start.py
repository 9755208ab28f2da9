"""Bootstrap an empty store end to end: publish a capture, consume it, fit initial ranges and emit alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from fenceline.functions.times import time_lit
from fenceline.jobs.refresh import refresh_ranges
from fenceline.operators.decoding import capture_to_messages
from fenceline.sources.files import Folder
from fenceline.sources.store import Store
from fenceline.sources.topics import FolderTopic
from fenceline.streaming.consumer import Consumer


def start_from_capture(
    frames: DataFrame, store: Store, workspace: Folder, first_fit_time: datetime
) -> None:
    """Replay a capture through the pipeline in event time.

    Frames before `first_fit_time` are stored unscored, since no ranges exist yet. Exact ranges are then fitted on
    them, and later frames are scored and may trigger alerts. Rerunning with the same `workspace` resumes the job.
    """
    topic = FolderTopic(workspace / "topic")
    consumer = Consumer(store, workspace / "consumer")
    messages = capture_to_messages(
        frames, coalesce("sent_time", time_lit(first_fit_time)).alias("logged_at")
    )
    is_before_fit = col("logged_at") < time_lit(first_fit_time)

    topic.append(messages.filter(is_before_fit), "before-first-fit")
    consumer.catch_up(topic.stream())
    if store.ranges.version() == 0:
        refresh_ranges(store, first_fit_time, exact=True)
    topic.append(messages.filter(~is_before_fit), "after-first-fit")
    consumer.catch_up(topic.stream())
