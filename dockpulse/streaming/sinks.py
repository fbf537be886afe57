"""Streaming sinks that write each row exactly once, even when a micro-batch is replayed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dockpulse.storage.workspace import materialized


def create_append_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Create a writer that appends a non-aggregated stream to a Parquet table."""
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def create_update_writer(
    groups: DataFrame, write_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create an update-mode writer that passes an aggregation's changed rows to ``write_fn``.

    The rows are materialized first: Spark updates its state only when they are computed, and
    ``write_fn`` may read them twice or not at all.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            write_fn(materialized_df, batch_id)

    return groups.writeStream.outputMode("update").foreachBatch(write_batch)
