"""Split a stored feed into batches by arrival time."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_batches(
    feed_df: DataFrame, num_batches: int = 3, arrived: str = "delivered_at"
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(batch_id, df)`` for equal time intervals of the ``arrived`` column, oldest first."""
    arrival_micros = F.unix_micros(arrived)
    start, end = (
        feed_df.agg(F.min(arrival_micros), F.max(arrival_micros) + 1).fillna(0).first()
    )
    boundaries = [
        start + (end - start) * i // num_batches for i in range(num_batches + 1)
    ]
    for lower, upper in pairwise(boundaries):
        range_sql = f"timestamp_micros({lower}) AND timestamp_micros({upper - 1})"
        yield f"delivered-{lower}-{upper}", feed_df.filter(
            f"{arrived} BETWEEN {range_sql}"
        )
