"""Data quality jobs that isolate invalid data from consumers without discarding any of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.operators import cleaning
from dockpulse.session import bounded_tasks
from dockpulse.storage.catalog import publish_table
from dockpulse.storage.versioned import VersionedTable
from dockpulse.storage.workspace import materialize

DEDUPED_TABLE = "deduped_snapshots"
TRUSTED_TABLE = "trusted_snapshots"
QUARANTINE_TABLE = "quarantined_snapshots"


def _write_clustered_by_station(
    df: DataFrame, table: str, source_df: DataFrame
) -> DataFrame:
    """Write snapshots derived from ``source_df``, clustered by station within each file.

    In time order, a Parquet page for a large network contains no repeated stations. The writer then
    abandons dictionary encoding and repeats the id, name and coordinates in every row. Each task
    sorts its own size-bounded partition, so clustering needs no shuffle.
    """
    with bounded_tasks(source_df):
        return publish_table(df.sortWithinPartitions("station_id"), table)


def dedupe_snapshots(raw: DataFrame, database: str) -> DataFrame:
    """Write one row per station and bin to a separate table, leaving ``raw`` unchanged."""
    return _write_clustered_by_station(
        cleaning.dedupe_snapshots(raw), f"{database}.{DEDUPED_TABLE}", raw
    )


def quarantine_snapshots(raw: DataFrame, database: str) -> DataFrame:
    """Split ``raw`` into trusted and quarantine tables, overwriting both; return the latter."""
    trusted_df, quarantined_df = cleaning.split_valid_invalid(raw)
    _write_clustered_by_station(trusted_df, f"{database}.{TRUSTED_TABLE}", raw)
    return publish_table(quarantined_df, f"{database}.{QUARANTINE_TABLE}")


class DeliveryRouter:
    """Routes all rows of each delivery to either the ``published`` or the ``holding`` table.

    Both are partitioned by delivery date, so moving a delivery rewrites only its partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        delivery_date = clock.date_of("delivered_at")
        self.published = VersionedTable(spark, f"{folder}/published", delivery_date)
        self.holding = VersionedTable(spark, f"{folder}/holding", delivery_date)

    def admit(self, feed: DataFrame) -> DataFrame:
        """Validate and write the deliveries in ``feed``, and return each one's validation result.

        Validation covers all rows received so far for a delivery, keyed by ``record_id``. It can
        therefore be resubmitted or sent in parts, and is unpublished if a later part makes it fail.
        """
        published_df, held_df = (
            self._stored(table, feed) for table in (self.published, self.holding)
        )
        existing_df = published_df.unionByName(
            held_df.join(published_df, "record_id", "left_anti")
        )
        merged_df = feed.unionByName(existing_df.join(feed, "record_id", "left_anti"))
        validation_df = materialize(cleaning.validate_deliveries(merged_df))

        def filter_by_action(
            df: DataFrame, action: str, how: str = "left_semi"
        ) -> DataFrame:
            # Both join sides are read directly from files, so Spark can split a skewed delivery.
            deliveries_df = validation_df.filter(F.col("action") == action)
            return df.join(deliveries_df, "delivery_id", how).select(*feed.columns)

        # New rows never make a held delivery valid, so rows only move from published to holding.
        # Write to holding first: if the job stops between writes, resubmitting completes the move.
        not_held_df = merged_df.join(held_df, "record_id", "left_anti")
        unpublished_df = merged_df.join(published_df, "record_id", "left_anti")
        self.holding.append(
            filter_by_action(not_held_df, cleaning.HELD), rebalance=False
        )
        to_publish_df = filter_by_action(unpublished_df, cleaning.ACCEPTED)
        affected_dates = set()
        if self.published.exists():
            affected_dates = self.published.partitions_of(
                filter_by_action(published_df, cleaning.HELD)
            )
            retained_df = filter_by_action(
                self.published.read(affected_dates), cleaning.HELD, "left_anti"
            )
            to_publish_df = to_publish_df.unionByName(retained_df)
        self.published.replace(
            to_publish_df, partitions=affected_dates, rebalance=False
        )
        return validation_df

    @staticmethod
    def _stored(table: VersionedTable, feed: DataFrame) -> DataFrame:
        """Read existing rows for the deliveries in ``feed``, using their id range to skip old files."""
        if not table.exists():
            return feed.limit(0)
        min_id, max_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        in_range_df = table.read().filter(F.col("delivery_id").between(min_id, max_id))
        return materialize(
            in_range_df.join(feed.select("delivery_id").distinct(), "delivery_id")
        )
