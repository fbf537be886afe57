"""Late-data filtering for streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR

# A row is on time if it is delivered at most this long after its time bin.
ALLOWED_LATENESS = 2 * HOUR


def is_on_time() -> Column:
    """Return whether a feed row has a time bin and was delivered within the allowed lateness.

    The result depends only on the row, not on its batch. A watermark depends on previously read
    rows, so it would drop on-time rows whenever files reach the inbox out of order.
    """
    lateness = clock.elapsed(clock.time_bin(), "delivered_at")
    return F.coalesce(lateness <= ALLOWED_LATENESS, F.lit(False))
