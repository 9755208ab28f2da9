"""Streaming service that runs the consumer and periodically refits the ranges from the data it stores."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fenceline.functions.times import floor_datetime, utc_now
from fenceline.jobs.refresh import ConcurrentRefreshError, refresh_ranges
from fenceline.operators.ranges import REFRESH_PERIOD
from fenceline.streaming.consumer import Consumer
from fenceline.streaming.job import SPARK_FAILURES, StreamJob

AS_SOON_AS_POSSIBLE = timedelta(0)

_SHORTEST_PERIOD = timedelta(seconds=0.1)
_log = logging.getLogger(__name__)


@contextmanager
def running(
    job: StreamJob, stream: DataFrame, interval: timedelta | None = AS_SOON_AS_POSSIBLE
) -> Iterator[StreamingQuery]:
    """Start `job`, yield its streaming query, and stop the query on exit."""
    query = job.start(stream, interval)
    try:
        yield query
    finally:
        query.stop()


def tick_while_active(
    query: StreamingQuery, period: timedelta = REFRESH_PERIOD
) -> Iterator[None]:
    """Yield immediately, then at each wall-clock multiple of `period`, until `query` terminates or fails."""
    while True:
        yield
        now = utc_now()
        # The 1% margin avoids waking up just before the period boundary.
        if query.awaitTermination(
            (floor_datetime(now, period) + period * 1.01 - now).total_seconds()
        ):
            return


def serve(
    consumer: Consumer,
    messages: DataFrame,
    interval: timedelta | None = AS_SOON_AS_POSSIBLE,
    period: timedelta = REFRESH_PERIOD,
    clock: Callable[[], datetime | None] = utc_now,
    retries: int = 3,
) -> None:
    """Consume `messages` every `interval` while refreshing the ranges every `period`, as of the time from `clock`.

    If `interval` is None, stop once the available messages are consumed. Refreshes are skipped while `clock` returns
    None. A failed refresh leaves the previous ranges in place until the next one. If `retries` consecutive retries
    also fail, stop the query and re-raise the error.
    """
    if period < _SHORTEST_PERIOD:
        raise ValueError(
            f"Refreshes must be at least {_SHORTEST_PERIOD.total_seconds()} seconds apart."
        )
    consecutive_failures = 0
    with running(consumer, messages, interval) as query:
        for now in filter(None, (clock() for _ in tick_while_active(query, period))):
            try:
                refresh_ranges(
                    consumer.store, floor_datetime(now, period), open_end=True
                )
            except (ConcurrentRefreshError, *SPARK_FAILURES):
                consecutive_failures += 1
                if consecutive_failures > retries:
                    raise
                _log.exception("The refresh at %s failed.", now)
            else:
                consecutive_failures = 0
