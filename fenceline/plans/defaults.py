"""Default timestamps for the built-in queries. They are independent of the wall clock, so results are reproducible."""

from datetime import datetime

from fenceline.functions.times import DAY, HOUR

AS_OF = datetime(2025, 3, 6)
HISTORY_START = AS_OF - 3 * DAY
NEXT_NOON = AS_OF + 12 * HOUR
