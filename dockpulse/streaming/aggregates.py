"""Streaming jobs that maintain aggregates per time bin, hour, window or station.

Results are published as rows arrive and updated by later batches, so the output table always
includes bins and windows that are still open.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockpulse.functions import clock
from dockpulse.functions.columns import sum_aggregates
from dockpulse.functions.conditions import station_state
from dockpulse.functions.rates import issue_rate, percent, state_counts
from dockpulse.operators.network import BIN_COUNTS
from dockpulse.operators.readings import filter_keyed_rows
from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import priority_level
from dockpulse.plans.incremental import BinSummaries, HourlyMart
from dockpulse.schema import FEED_SCHEMA
from dockpulse.storage.versioned import VersionedTable
from dockpulse.streaming.job import OnTimeJob, StreamJob
from dockpulse.streaming.lateness import is_on_time
from dockpulse.streaming.sinks import create_append_writer, create_update_writer


class UpsertJob(StreamJob):
    """Base class for per-station streaming aggregations that upsert changed rows into a table."""

    @abstractmethod
    def aggregate(self, feed: DataFrame) -> DataFrame:
        """Aggregate the feed to one row per ``station_id``."""

    @cached_property
    def table(self) -> VersionedTable:
        """The output table, unpartitioned because every delivery updates nearly all stations."""
        return VersionedTable(self.spark, f"{self.folder}/table")

    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the aggregate rows changed by a micro-batch."""
        self.table.upsert(changes, ["station_id"], batch_id)

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"table": create_update_writer(self.aggregate(feed), self.store)}

    def read(self) -> DataFrame:
        return self.table.read()


class StationPriority(UpsertJob):
    """Maintains each station's rebalancing priority score and level, including late rows."""

    def aggregate(self, feed: DataFrame) -> DataFrame:
        by_station = feed.filter("station_id IS NOT NULL").groupBy("station_id")
        counts = by_station.agg(*state_counts("_observations"))
        score = percent(issue_rate("_observations"))
        return priority_level(counts.withColumn("rebalancing_priority_score", score))


class CurrentState(UpsertJob):
    """Maintains each station's latest observed state. Late rows never overwrite newer ones."""

    def aggregate(self, feed: DataFrame) -> DataFrame:
        observation = F.struct(
            "ts_utc",
            "record_id",
            clock.observed_at().alias("observed_at"),
            "bikes",
            "ebike",
            "capacity",
            station_state().alias("state"),
        )
        return (
            feed.filter("station_id IS NOT NULL AND ts_utc IS NOT NULL")
            .groupBy("station_id")
            .agg(F.max(observation).alias("newest"))
            .select("station_id", "newest.*")
            .drop("ts_utc")
        )


class SlidingIssueRate(OnTimeJob):
    """Computes per-station issue rates from on-time rows (1-hour window, 15-minute slide)."""

    def dated_by(self) -> Column:
        return F.col("window_start")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            filter_keyed_rows(batch_df)
            .groupBy("station_id", F.window("time_bin", "60 minutes", "15 minutes"))
            .agg(*state_counts())
            .selectExpr(
                "station_id",
                "window.start AS window_start",
                "total AS observations",
                "operational AS operational_observations",
                "empty + full AS issue_observations",
            )
        )
        self.table.merge(counts, self._added, batch_id)

    @staticmethod
    def _added(existing: DataFrame, counts: DataFrame) -> DataFrame:
        keys = counts.columns[:2]
        measures = counts.columns[2:]
        totals = (
            counts.union(existing.select(*counts.columns))
            .groupBy(*keys)
            .agg(*sum_aggregates(measures))
        )
        rate = F.try_divide("issue_observations", "operational_observations")
        return totals.withColumn("issue_rate", rate)


class NetworkBins(OnTimeJob):
    """Maintains network-wide counts per bin from on-time rows. Other rows go to a side output."""

    def dated_by(self) -> Column:
        return F.col("time_bin")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        staged = stage_snapshots(batch_df)
        dates = self.table.partitions_of(staged)
        bins = BinSummaries(self.spark, f"{self.folder}/summaries").add(
            staged, dates, batch_id
        )
        self.table.replace(bins.select("time_bin", *BIN_COUNTS), batch_id, dates)

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_writer = create_append_writer(
            feed.filter(~is_on_time()), f"{self.folder}/left_out"
        )
        return {**super().sinks(feed), "left_out": rejected_writer}

    def read_left_out(self) -> DataFrame:
        """Read the feed rows rejected for arriving late or having no time bin."""
        return self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.folder}/left_out")


class NetworkHourly(StreamJob):
    """Maintains the hourly mart from all feed rows with a time bin, including late rows.

    Any hour may be updated at any time, so state is stored in tables instead of executor memory.
    """

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        mart = HourlyMart(self.spark, self.folder)
        writer = feed.filter("tbin_utc IS NOT NULL").writeStream
        return {"mart": writer.foreachBatch(mart.apply)}

    def read(self) -> DataFrame:
        return HourlyMart(self.spark, self.folder).read()
