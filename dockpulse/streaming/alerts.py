"""Streaming jobs that detect sustained outages and reporting gaps in each station's time series.

A row may fill a gap or correct a reading, so it can open, extend, split or retract an alert. Each
job logs the data it needs from every batch and recomputes the alerts that extend past the batch's
earliest bin, its *horizon*. This covers roughly the last two hours when files arrive in order, and
more when a file is delayed.

Detection reuses the batch operators. Unlike a per-station stateful function, they pre-aggregate
before the shuffle, which limits skew when one terminal floods the feed.
"""

from abc import abstractmethod
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.series import (
    assign_overlapping_slices,
    assign_time_slices,
    with_next_row,
)
from dockpulse.functions import clock
from dockpulse.functions.clock import BIN, DAY, MINUTE
from dockpulse.functions.conditions import ISSUE_STATES
from dockpulse.operators.outages import state_runs
from dockpulse.operators.readings import (
    STATE_PRECEDENCE,
    get_latest_per_bin,
    filter_keyed_rows,
)
from dockpulse.storage.versioned import NULL_PARTITION, VersionedTable
from dockpulse.streaming.job import OnTimeJob


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _date_partitions_since(table: VersionedTable, micros: int) -> set[str]:
    start_date = str(date(1970, 1, 1) + timedelta(days=micros // DAY))
    return {key for key in table.partitions() if key >= start_date} | {NULL_PARTITION}


class AlertJob(OnTimeJob):
    """Maintains alerts. Those ending more than ``reach`` before a batch's horizon are unchanged."""

    reach: int

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per station and bin, with the columns needed for detection."""

    @abstractmethod
    def find(self, open_alerts: DataFrame | None, horizon: int) -> DataFrame:
        """Detect alerts around and after the horizon, given the stored alerts they supersede."""

    @cached_property
    def log(self) -> VersionedTable:
        """The append-only log of reduced rows from all batches."""
        return VersionedTable(
            self.spark, f"{self.folder}/log", clock.date_of("time_bin")
        )

    def logged_since(self, micros: int) -> DataFrame:
        """Read log rows at or after the given timestamp, pruning earlier date partitions."""
        recent = self.log.read(_date_partitions_since(self.log, micros))
        return recent.filter(F.col("time_bin") >= _timestamp_literal(micros))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = filter_keyed_rows(batch_df)
        bin_micros = F.unix_micros("time_bin")
        min_bin, max_bin = keyed_df.agg(F.min(bin_micros), F.max(bin_micros)).first()
        candidate_bounds = (min_bin, max_bin, self.log.properties().get("newest"))
        bounds = [bound for bound in candidate_bounds if bound is not None]
        properties = {"horizon": min(bounds), "newest": max(bounds)} if bounds else {}
        self.log.replace(
            self.reduce(keyed_df), batch_id, partitions=(), properties=properties
        )
        self._revise(self.log.properties().get("horizon", 0), batch_id)

    def _revise(self, horizon: int, batch_id: int) -> None:
        if not self.table.exists():
            self.table.replace(self.find(None, horizon), batch_id)
            return
        cutoff = horizon - self.reach
        is_open = self.dated_by().isNull() | (
            self.dated_by() >= _timestamp_literal(cutoff)
        )
        dates = _date_partitions_since(self.table, cutoff)
        existing = self.table.read(dates)
        recomputed = self.find(existing.filter(is_open), horizon).filter(is_open)
        self.table.replace(
            recomputed.unionByName(existing.filter(~is_open)), batch_id, dates
        )


class OutageAlerts(AlertJob):
    """Emits one alert per run of readings in which a station stays empty or full for 30 minutes."""

    reach = BIN
    min_readings = 6

    def dated_by(self) -> Column:
        return F.col("last_bin")

    def reduce(self, df: DataFrame) -> DataFrame:
        return get_latest_per_bin(df, STATE_PRECEDENCE).drop("rows_merged")

    def find(self, open_alerts: DataFrame | None, horizon: int) -> DataFrame:
        """Detect outages, looking back ``min_readings`` bins before the horizon.

        A run truncated by the lookback that can still grow already has an alert with its start bin.
        """
        cutoff = horizon - self.min_readings * BIN
        runs = state_runs(
            assign_overlapping_slices(self.reduce(self.logged_since(cutoff))),
            ISSUE_STATES,
        )
        outages = runs.filter(F.col("readings") >= self.min_readings)
        if open_alerts is not None:
            earlier_alerts = open_alerts.filter(
                F.col("first_bin") < _timestamp_literal(cutoff)
            )
            start = F.when(
                F.col("first_bin") < _timestamp_literal(cutoff + BIN), F.col("began")
            )
            outages = outages.join(
                earlier_alerts.selectExpr("station_id", "first_bin AS began"),
                "station_id",
                "left",
            ).withColumn("first_bin", F.coalesce(start, "first_bin"))
        return outages.select(
            "station_id",
            "first_bin",
            clock.add_duration("first_bin", (self.min_readings - 1) * BIN).alias(
                "alert_bin"
            ),
            "last_bin",
            F.col("state").alias("kind"),
        )


class SilentStations(AlertJob):
    """Detects reporting gaps over 30 minutes. ``back_bin`` is null while a gap is ongoing."""

    reach = 0
    max_silence = 30 * MINUTE

    def dated_by(self) -> Column:
        return F.col("back_bin")

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.select("station_id", "time_bin").distinct()

    def find(self, open_alerts: DataFrame | None, horizon: int) -> DataFrame:
        """Detect gaps. A station's last bin before the horizon is recent or in an open alert."""
        recent = self.logged_since(horizon - self.max_silence)
        if open_alerts is not None:
            recent = recent.union(open_alerts.select("station_id", "last_seen_bin"))
        latest_bin = self.log.properties().get("newest", 0)
        gap_duration = clock.elapsed(
            "time_bin", F.coalesce("following.time_bin", _timestamp_literal(latest_bin))
        )
        bins = assign_time_slices(self.reduce(recent))
        gaps = with_next_row(bins, "time_bin", where=gap_duration > self.max_silence)
        return gaps.selectExpr(
            "station_id", "time_bin AS last_seen_bin", "following.time_bin AS back_bin"
        )
