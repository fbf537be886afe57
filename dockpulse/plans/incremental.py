"""Tables that are updated incrementally, batch by batch, without rescanning the history.

Each table commits the batch ID atomically with the rows. To recover from an interruption, replay
the batches: those already committed are skipped. Results do not depend on batch boundaries or
batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.operators import network, stations
from dockpulse.operators.readings import (
    PRECEDENCE,
    with_arrival_tiebreak,
    deduplicate_per_bin,
    filter_keyed_rows,
)
from dockpulse.operators.staging import stage_snapshots
from dockpulse.schema import RAW_COLUMNS
from dockpulse.storage.versioned import BatchId, VersionedTable


class CurrentReadings:
    """One row per station and bin, partitioned by UTC date, supporting late rows and corrections.

    The latest observation is kept. Ties prefer feed rows over historical rows, then the highest
    ``record_id``. A batch rewrites only the affected date partitions.
    """

    _COLUMNS = (*RAW_COLUMNS, "record_id")

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, clock.date_of(clock.time_bin()))

    def apply(self, raw: DataFrame, batch_id: BatchId) -> None:
        """Upsert feed rows or historical rows. Historical rows are those with no ``record_id``.

        Rows without a station or bin are ignored.
        """
        if "record_id" not in raw.columns:
            raw = raw.withColumn("record_id", F.lit(None).cast("long"))
        self.table.merge(
            filter_keyed_rows(raw).select(*self._COLUMNS), self._winners, batch_id
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def _winners(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Deduplicate existing and incoming rows, shuffling and ranking only possible conflicts."""
        combined = filter_keyed_rows(existing.unionByName(incoming))
        return deduplicate_per_bin(combined, with_arrival_tiebreak(PRECEDENCE)).select(
            *self._COLUMNS
        )


class StationMart:
    """The station mart, stored with the partial aggregates needed for incremental updates.

    Input is append-only, so duplicates and corrections are all counted, as in a full build.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder)

    def apply(self, raw: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch of raw rows, reading only the batch and the stored mart."""
        totals = stations.station_totals(stage_snapshots(raw))
        if self.table.exists():
            existing = self.table.read().select(*totals.columns)
            totals = stations.merge_station_totals(totals.unionByName(existing))
        self.table.replace(
            stations.mart_from_totals(totals, *stations.MERGE_COLUMNS), batch_id
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read().drop(*stations.MERGE_COLUMNS)


class BinSummaries:
    """Mergeable aggregates per time bin, partitioned by UTC date.

    Stores each bin's totals, plus presence bitmaps so that a station appearing in multiple batches
    is counted only once per bin.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partition_date = clock.date_of(F.coalesce("time_bin", "block_start"))
        self._table = VersionedTable(spark, folder, partition_date)

    def add(self, staged: DataFrame, dates: set[str], batch_id: BatchId) -> DataFrame:
        """Merge staged rows into the summaries for ``dates`` and return their ``network_bins``."""
        summaries = network.bin_summaries(staged)
        if self._table.exists():
            summaries = network.merge_bin_summaries(
                summaries.unionByName(self._table.read(dates))
            )
        self._table.replace(summaries, batch_id, dates)
        return network.bins_from_summaries(self._table.read(dates))


class HourlyMart:
    """The hourly mart. A batch updates only the affected hours, regardless of how late it is."""

    def __init__(self, spark: SparkSession, folder: str, zone: str = LOCAL_ZONE):
        self._zone = zone
        self._summaries = BinSummaries(spark, f"{folder}/summaries")
        self.table = VersionedTable(
            spark, f"{folder}/mart", clock.date_of("hour_start_utc")
        )

    def apply(self, raw: DataFrame, batch_id: BatchId) -> None:
        """Apply a batch of raw rows. If interrupted between the two commits, replay the batch."""
        if self.table.has_batch(batch_id):
            return
        staged = stage_snapshots(raw)
        hours = staged.select(clock.floor_to("time_bin", HOUR).alias("hour_start_utc"))
        dates = self.table.partitions_of(hours)
        affected_hours = hours.toDF("touched").distinct()
        join_condition = F.expr("hour_start_utc <=> touched")

        bins = self._summaries.add(staged, dates, batch_id)
        mart = network.mart_from_bins(bins, self._zone).join(
            affected_hours, join_condition, "left_semi"
        )
        if self.table.exists():
            mart = mart.unionByName(
                self.table.read(dates).join(affected_hours, join_condition, "left_anti")
            )
        self.table.replace(mart, batch_id, dates)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()
