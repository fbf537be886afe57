"""Row-level streaming jobs: staging, deduplication and anomaly detection."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.conditions import is_valid
from dockpulse.operators.readings import filter_keyed_rows
from dockpulse.operators.staging import stage_snapshots
from dockpulse.schema import FEED_SCHEMA, RAW_COLUMNS
from dockpulse.storage.versioned import VersionedTable
from dockpulse.streaming.job import OnTimeJob, StreamJob
from dockpulse.streaming.sinks import create_append_writer


class AppendJob(StreamJob):
    """Base class for stateless, append-only streaming jobs."""

    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Transform the feed into the rows to append."""

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        df = self.transform(feed)
        return {
            "table": create_append_writer(
                df, f"{self.folder}/table", *self.partition_by
            )
        }

    def read(self) -> DataFrame:
        schema = self.transform(self.spark.createDataFrame([], FEED_SCHEMA)).schema
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/table")
            .select(*schema.names)
        )


class StageSnapshots(AppendJob):
    """Stages all feed rows, even late or invalid ones, into a table partitioned by UTC date."""

    partition_by = ("observation_date",)

    def transform(self, feed: DataFrame) -> DataFrame:
        return stage_snapshots(feed, "record_id")


class DeduplicateSnapshots(OnTimeJob):
    """Deduplicates on-time snapshots. Corrections differ in at least one column, so they are kept.

    Each batch is compared only with stored rows in its own time bin range. A snapshot therefore
    drops out of the comparison once a duplicate of it can no longer be on time.
    """

    def dated_by(self) -> Column:
        return clock.time_bin()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_snapshots = batch_df.select(*RAW_COLUMNS).distinct()
        if self.table.exists():
            dates, min_bin, max_bin = batch_df.agg(
                F.collect_set(self.table.partition_key),
                F.min("tbin_utc"),
                F.max("tbin_utc"),
            ).first()
            existing = self.table.read(dates).filter(
                F.col("tbin_utc").between(min_bin, max_bin)
            )
            new_snapshots = new_snapshots.subtract(existing)
        self.table.append(new_snapshots, batch_id)


class BaselineDeviation(AppendJob):
    """Flags valid rows whose bike count deviates from the baseline for that station and local hour.

    The query is stateless, so adaptive query execution applies and handles skewed join keys.
    """

    min_history_rows = 12
    min_bikes_off = 5
    min_spreads_off = 3
    zone = LOCAL_ZONE

    def learn(self, history: DataFrame) -> "BaselineDeviation":
        """Compute and store the baseline from ``history``. Call once, before the first start."""
        baseline = (
            self._by_hour(history)
            .groupBy("station_id", "local_hour")
            .agg(
                F.avg("bikes").alias("usual_bikes"),
                F.stddev_pop("bikes").alias("spread"),
                F.count("*").alias("history_rows"),
            )
        )
        self._baseline().replace(
            baseline.filter(F.col("history_rows") >= self.min_history_rows)
        )
        return self

    def transform(self, feed: DataFrame) -> DataFrame:
        diff = F.abs(F.col("bikes") - F.col("usual_bikes"))
        return (
            self._by_hour(feed)
            .join(self._baseline().read(), ["station_id", "local_hour"])
            .filter(
                (diff > self.min_bikes_off)
                & (diff > F.col("spread") * self.min_spreads_off)
            )
            .select(
                "record_id", "station_id", "time_bin", "bikes", "usual_bikes", "spread"
            )
        )

    def _baseline(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/baseline")

    def _by_hour(self, raw_df: DataFrame) -> DataFrame:
        valid_df = filter_keyed_rows(raw_df).filter(is_valid())
        return valid_df.withColumn("local_hour", clock.hour_of("time_bin", self.zone))
