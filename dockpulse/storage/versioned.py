"""Versioned Parquet tables that apply each batch of changes exactly once.

Overwriting Parquet in place can lose rows if the job fails mid-write, and leaves no record of which
batches were applied. Instead, Spark writes each batch to a new folder. The batch becomes visible
when a small commit file is created, listing each partition's current folders and the batches
applied so far. A failure before the commit leaves the table unchanged, and a replayed batch is
skipped.

Concurrent writers are not supported. Files are never deleted; see ``unused_folders``.
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockpulse.functions.columns import all_of
from dockpulse.storage.filesystem import Location

# String IDs may arrive in any order. Integer IDs come from streams and arrive in order, so only the
# latest is stored. A batch without an ID is always treated as new.
BatchId = str | int | None

NULL_PARTITION = "none"

_PARTITION_COLUMN = "partition_key"
_UNPARTITIONED_KEY = "all"
# Writing up to this many files per task is cheaper than an extra shuffle to consolidate them.
_FEW_PARTITIONS = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write a few partitions without sorting, unless the limit is already configured.

    The setting is never restored, as that would fail writes other threads planned without a sort.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _FEW_PARTITIONS + 1)


@dataclass
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batch_names: list[str] = field(default_factory=list)
    last_batch_number: int = -1
    properties: dict[str, int | str] = field(default_factory=dict)

    def after(self, batch_id: BatchId) -> "_Commit":
        """Return a copy with the version incremented and the batch ID recorded."""
        commit = copy.deepcopy(self)
        commit.version += 1
        if isinstance(batch_id, int):
            commit.last_batch_number = batch_id
        elif batch_id is not None:
            commit.batch_names.append(batch_id)
        return commit


class VersionedTable:
    """A Parquet table with a commit log, optionally partitioned by an expression such as a date."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | None = None
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._known = _Commit()
        self._is_divided = partition_by is not None
        self.partition_key = (
            F.coalesce(partition_by.cast("string"), F.lit(NULL_PARTITION))
            if self._is_divided
            else F.lit(_UNPARTITIONED_KEY)
        )

    def version(self) -> int:
        """Return the number of committed batches."""
        return self._latest().version

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.version() > 0

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        if isinstance(batch_id, int):
            return batch_id <= self._latest().last_batch_number
        return batch_id in self._latest().batch_names

    def partitions(self) -> set[str]:
        """Return the ``partition_key`` values present in the table."""
        return set(self._latest().folders)

    def properties(self) -> dict[str, int | str]:
        """Return the table properties, which are committed atomically with the data."""
        return dict(self._latest().properties)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data folders, for tools that read Parquet directly."""
        root = str(self._root)
        folders = self._latest().folders
        keys = folders if partitions is None else partitions
        return [f"{root}/{folder}" for key in keys for folder in folders.get(key, [])]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted batch folders. Delete them only when no job is writing."""
        if not self.exists():
            return []
        is_unpartitioned = self.partitions() == {_UNPARTITIONED_KEY}
        pattern = "batch_*" if is_unpartitioned else f"batch_*/{_PARTITION_COLUMN}=*"
        return sorted(set((self._root / pattern).matches()) - set(self.folders()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        schema = self._latest().schema
        if schema is None:
            raise FileNotFoundError(f"no batch has been committed to {self._root}")
        reader = self._spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*self.folders(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition keys of ``df``, at most one per date."""
        if not self._is_divided:
            return {_UNPARTITIONED_KEY}
        return {row[0] for row in df.select(self.partition_key).distinct().collect()}

    def append(
        self, df: DataFrame, batch_id: BatchId = None, rebalance: bool = True
    ) -> None:
        """Append ``df`` to the table."""
        self.replace(df, batch_id, partitions=(), rebalance=rebalance)

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId = None,
        partitions: Collection[str] | None = None,
        properties: Mapping[str, int | str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Rebalancing avoids one small file per task and partition, and splits skewed partitions.
        """
        if self.has_batch(batch_id):
            return
        commit = self._latest().after(batch_id)
        for key in list(commit.folders if partitions is None else partitions):
            commit.folders.pop(key, None)
        for key, folder in self._write(df, rebalance).items():
            commit.folders.setdefault(key, []).append(folder)
        commit.schema = df.schema.jsonValue()
        commit.properties.update(properties or {})
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))
        self._known = commit

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        if self.has_batch(batch_id):
            return
        partitions = self.partitions_of(changes)
        merged = merge_fn(
            self.read(partitions) if self.exists() else changes.limit(0), changes
        )
        self.replace(
            merged, batch_id, partitions, rebalance=len(partitions) > _FEW_PARTITIONS
        )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], batch_id: BatchId = None
    ) -> None:
        """Insert or update rows by ``keys``. ``changes`` must contain one row per key."""

        def merge_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
            condition = all_of(
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            )
            row = F.struct(*source.columns)
            return (
                target.select(row.alias("old"))
                .join(source.select(row.alias("new")), condition, "full")
                .select(F.coalesce("new", "old").alias("kept"))
                .select("kept.*")
            )

        self.merge(changes, merge_by_key, batch_id)

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:010d}.json"

    def _latest(self) -> _Commit:
        """Return the latest commit, listing the commit log only if the cached commit is stale."""
        if self._commit_file(self._known.version + 1).exists():
            latest_file = self._commit_file((self._root / "commits/*.json").count())
            self._known = _Commit(**json.loads(latest_file.read_text()))
        return self._known

    def _write(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        """Write ``df`` to a new batch folder and return each partition's relative path."""
        batch_folder = f"batch_{uuid.uuid4().hex}"
        target = self._root / batch_folder
        if not self._is_divided:
            df.write.parquet(str(target))
            return {_UNPARTITIONED_KEY: batch_folder}
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self.partition_key)
        if rebalance:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        _enable_concurrent_writers(df.sparkSession)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target))
        keys = [
            path.rpartition("=")[2]
            for path in (target / f"{_PARTITION_COLUMN}=*").matches()
        ]
        return {key: f"{batch_folder}/{_PARTITION_COLUMN}={key}" for key in keys}


def list_tables(spark: SparkSession, folder: str) -> list[VersionedTable]:
    """List the tables in a job's folder and its immediate subfolders, for read-only use."""
    root = Location(spark, folder)
    commit_logs = [*(root / "commits").matches(), *(root / "*/commits").matches()]
    return [
        VersionedTable(spark, log_path.removesuffix("/commits"))
        for log_path in commit_logs
    ]
