"""Idempotent loading of a source into a raw catalog table."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from dockpulse.session import bounded_tasks
from dockpulse.sources.snapshots import read_source
from dockpulse.storage.catalog import register_table_if_exists, publish_table


class LoadResult(NamedTuple):
    """The action taken by ``load_raw_table`` and the table's resulting row and column counts."""

    table: str
    action: str
    row_count: int
    column_count: int


def load_raw_table(spark: SparkSession, source_path: str, table: str) -> LoadResult:
    """Load a source into a raw table, preserving its schema, unless the table already exists.

    An existing table, even an empty one, is never appended to or replaced. The table is published
    only after the write completes, so an interrupted load is safe to retry. Each file is sorted by
    time bin to enable data skipping on ``tbin_utc``. Larger sources produce more files, which keeps
    the sort size per task bounded.
    """
    action = "skipped"
    if not register_table_if_exists(spark, table):
        df = read_source(spark, source_path)
        sorted_df = (
            df.sortWithinPartitions("tbin_utc") if "tbin_utc" in df.columns else df
        )
        with bounded_tasks(df):
            publish_table(sorted_df, table)
        action = "created"
    table_df = spark.table(table)
    return LoadResult(table, action, table_df.count(), len(table_df.columns))
