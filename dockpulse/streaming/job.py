"""The feed's streaming source and the base classes for starting and resuming streaming jobs."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockpulse.functions import clock
from dockpulse.schema import FEED_SCHEMA
from dockpulse.session import changed_settings
from dockpulse.sources.deliveries import delivery_batches
from dockpulse.storage.versioned import VersionedTable
from dockpulse.streaming.lateness import is_on_time


def read_inbox(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed rows from the Parquet files that collectors write to the ``inbox`` folder.

    ``files_per_batch`` limits each micro-batch, so a backlog is processed in steps, oldest first.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(inbox)


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints in one ``folder`` on shared storage.

    When restarted on the same folder, from any process, it resumes from its checkpoints with
    exactly-once semantics.

    ``state_partitions`` overrides the session's shuffle partition count, which is often far too
    high for streaming: Spark never coalesces state partitions, and each writes files every batch.
    The value is fixed when the job first starts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        # Results are published as rows arrive, so no-data micro-batches have nothing to write.
        self._settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    @abstractmethod
    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``feed``, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as '5 minutes', or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        sinks = self.sinks(read_inbox(self.spark, inbox, files_per_batch))
        with changed_settings(self.spark, self._settings):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, sink in sinks.items()
            ]

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> None:
        """Process the files that arrived since the last run, then stop."""
        queries = self.start(inbox, files_per_batch=files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, feed: DataFrame, batches: int = 3) -> DataFrame:
        """Replay a stored feed through a new job in arrival order and return the output.

        The job stops after each batch and resumes from its checkpoints for the next.
        """
        inbox = f"{self.folder}/inbox"
        for _, batch_df in delivery_batches(feed.select(*FEED_SCHEMA.names), batches):
            batch_df.write.parquet(inbox, mode="append")
            self.catch_up(inbox)
        return self.read()


class OnTimeJob(StreamJob):
    """A job that merges each micro-batch of on-time rows into a table partitioned by UTC date.

    It holds no in-memory state. Each batch reads only the date partitions relevant to its bins, so
    files may arrive in any order and old partitions are not rescanned.
    """

    @abstractmethod
    def dated_by(self) -> Column:
        """Return the timestamp column whose date is the table's partition key."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of on-time feed rows, which may be replayed after a restart."""

    @cached_property
    def table(self) -> VersionedTable:
        """The output table."""
        return VersionedTable(
            self.spark, f"{self.folder}/table", clock.date_of(self.dated_by())
        )

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"table": feed.filter(is_on_time()).writeStream.foreachBatch(self.apply)}

    def read(self) -> DataFrame:
        return self.table.read()
