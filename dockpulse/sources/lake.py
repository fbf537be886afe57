"""Data lake landing zone: exact copies of source files by object name, plus a metadata manifest.

Object data is stored in ``objects/<object name>/<version>/``. Data is written before the manifest
is committed, and replacing an object never modifies its previous version. Even if a run is
interrupted, every manifest entry therefore points to complete data that matches its checksum.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.algorithms.ordering import (
    cumulative_max,
    cumulative_min,
    assign_range_slices,
    with_preceding_aggregates,
)
from dockpulse.algorithms.skew import prefilter_by_keys, with_group_aggregates
from dockpulse.schema import RAW_SCHEMA
from dockpulse.sources import file_tasks, files
from dockpulse.storage.filesystem import Location
from dockpulse.storage.versioned import VersionedTable
from dockpulse.storage.workspace import materialize

MANIFEST_COLUMNS = (
    "object_name",
    "landed_at",
    "source_sha256",
    "row_count",
    "source",
    "folder",
)
OBJECT_VERSION_COLUMNS = ["object_name", "source_sha256"]
SINGLE_FILE_NAME = "data.parquet"


class LandingConflictError(FileExistsError):
    """Raised when an object already exists with different content and overwrite is disabled."""

    def __init__(self, object_name: str, stored_rows: int | None):
        super().__init__(
            f"the lake holds other bytes as {object_name!r}; overwrite replaces them"
        )
        self.stored_rows = stored_rows


class LandingResult(NamedTuple):
    """The result of landing a source, including the action taken and the object's data path."""

    action: str
    source_sha256: str
    row_count: int
    path: str


def _object_folder(version: Column | str = "source_sha256") -> Column:
    """Build an object's relative folder path, sanitizing untrusted names against path traversal."""
    sanitized_name = F.regexp_replace("object_name", r"[\p{Cntrl}\\:*?\[\]{}%]", "_")
    # 63 characters of up to four bytes each fit the usual limit of 255 bytes per file name.
    segmented_path = F.regexp_replace(sanitized_name, "([^/]{63})(?=[^/])", "$1/")
    safe_path = F.regexp_replace(segmented_path, r"(?<![^/])\.{0,2}(?![^/])", "_")
    return F.concat_ws("/", F.lit("objects"), safe_path, version)


def _landing_action(exists: Column, stored_sha256: Column) -> Column:
    """Determine the landing action for a valid file. A null stored checksum never matches."""
    return (
        F.when(~exists, "written")
        .when(stored_sha256 == F.col("source_sha256"), "skipped")
        .when(F.col("allow_overwrite"), "replaced")
        .otherwise("conflict")
    )


def _build_landing_events(incoming_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Union incoming files and existing objects as events, with checksums instead of content."""
    validated_df = files.validate_incoming_files(incoming_df).selectExpr(
        "object_name",
        "file_id",
        "source",
        "offered_at",
        "allow_overwrite",
        "sha2(content, 256) AS source_sha256",
        "CASE WHEN verdict = 'valid' THEN row_count END AS row_count",
        "verdict = 'valid' AS is_valid",
    )
    # An existing object is the first event for its name: its null timestamp and ID sort first.
    existing_df = objects_df.selectExpr(
        "object_name", "source_sha256", "true AS is_valid"
    )
    return validated_df.unionByName(existing_df, allowMissingColumns=True)


def plan_landings(incoming_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Plan the result of applying incoming files to existing objects in timestamp and ID order.

    Returns each file's ``action`` and whether it becomes the current version (``is_current``).
    Sequential replay is unnecessary: a valid file with overwrite enabled always sets the object's
    checksum, and any other valid file sets it only if the object is new. The checksum preceding
    each file therefore comes from a cumulative max or min, computed in range slices to handle
    skewed object names.
    """
    events_df = materialize(_build_landing_events(incoming_df, objects_df))
    order_columns = ("offered_at", "file_id")
    version = F.when(F.col("is_valid"), F.struct(*order_columns, "source_sha256"))
    history_df = with_preceding_aggregates(
        assign_range_slices(events_df, ["object_name", *order_columns]),
        keys=["object_name"],
        order=order_columns,
        first_tag=cumulative_min(version),
        overwriting_tag=cumulative_max(F.when(F.col("allow_overwrite"), version)),
    )
    prior = F.coalesce("overwriting_tag", "first_tag")
    action = F.when(
        F.col("is_valid"), _landing_action(prior.isNotNull(), prior["source_sha256"])
    )
    actions_df = materialize(
        history_df.where("file_id IS NOT NULL")
        .withColumn("action", action.otherwise("rejected"))
        .select(
            *order_columns,
            "object_name",
            "action",
            "source_sha256",
            "row_count",
            "source",
        )
    )

    write_order = F.when(
        F.col("action").isin("written", "replaced"), F.struct(*order_columns)
    )
    aggregates = [F.max(write_order).alias("last_change")]
    return (
        with_group_aggregates(
            actions_df, ["object_name"], aggregates, spread_by="file_id"
        )
        .withColumn("is_current", F.expr("file_id <=> last_change.file_id"))
        .drop("last_change")
    )


class Lake:
    """A data lake whose root folder must be writable by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = str(Location(spark, path))
        self._manifest = VersionedTable(spark, f"{self._root}/manifest")

    def manifest(self) -> DataFrame:
        """Return one row per object, with its metadata and ``folder`` relative to the lake root."""
        if self._manifest.exists():
            return self._manifest.read()
        return self._entry("", "", 0, "").limit(0)

    def adopt(self, objects_df: DataFrame) -> None:
        """Register externally written objects so that landing detects conflicts with them.

        These entries have no folder and may lack metadata. Existing entries are left unchanged.
        """
        entries_df = objects_df.withColumns(
            {
                "row_count": F.col("row_count").try_cast("long"),
                "folder": F.lit(None).cast("string"),
            }
        )
        new_entries_df = entries_df.join(self.manifest(), "object_name", "left_anti")
        self._manifest.append(new_entries_df.select(*MANIFEST_COLUMNS))

    def land_offers(self, incoming_df: DataFrame) -> DataFrame:
        """Land incoming files and report each as written, skipped, replaced, conflict or rejected.

        Only the final version of each object is stored. Rejected or conflicting files leave the
        lake unchanged and do not fail the batch.
        """
        plan_df = materialize(plan_landings(incoming_df, self.manifest()))
        current_df = plan_df.where("is_current").withColumns(
            {"folder": _object_folder(), "landed_at": F.col("offered_at")}
        )
        if self._store(incoming_df, current_df):
            self._manifest.upsert(current_df.select(*MANIFEST_COLUMNS), ["object_name"])
        return plan_df.select(
            "file_id",
            "object_name",
            "action",
            "source_sha256",
            "row_count",
            "is_current",
        )

    def land(
        self,
        source: files.ValidatedSource,
        object_name: str,
        provider: str,
        overwrite: bool = False,
    ) -> LandingResult:
        """Land a validated source as a single object and record its ``provider`` in the manifest.

        Identical content is skipped, even with ``overwrite``. Different content replaces the object
        if ``overwrite`` is set, and otherwise raises ``LandingConflictError`` without any changes.
        """
        existing = self.manifest().where(F.col("object_name") == object_name).first()
        if existing is None:
            return self._land_new(source, object_name, provider)
        checksum = files.compute_source_checksum(
            files.fingerprint_source(self._spark, source.path)
        )
        entry_df = self._entry(object_name, checksum, source.row_count, provider)
        action_expr = _landing_action(F.lit(True), F.lit(existing.source_sha256))
        incoming_df = entry_df.withColumn("allow_overwrite", F.lit(overwrite))
        action, folder = incoming_df.select(action_expr, "folder").first()
        if action == "conflict":
            raise LandingConflictError(object_name, existing.row_count)

        # Entries from adopt() are metadata-only, so their data must be copied before loading.
        if action == "skipped" and existing.folder:
            return LandingResult(
                action, checksum, source.row_count, f"{self._root}/{existing.folder}"
            )
        path = f"{self._root}/{folder}"
        if self._copy(source, path) != checksum:
            raise OSError(f"{source.path} changed while it was being landed")
        self._manifest.upsert(entry_df, ["object_name"])
        return LandingResult(action, checksum, source.row_count, path)

    def read_objects(self, objects_df: DataFrame) -> DataFrame:
        """Read the raw rows for the given manifest entries, with their object name and checksum."""
        folders_df = objects_df.select(
            *OBJECT_VERSION_COLUMNS,
            F.concat_ws("/", F.lit(self._root), "folder").alias("folder"),
        )
        decode = partial(file_tasks.decode_contents, wanted=to_arrow_schema(RAW_SCHEMA))
        return folders_df.repartition(
            self._spark.sparkContext.defaultParallelism
        ).mapInArrow(
            lambda batches: decode(file_tasks.read_folders(batches)),
            StructType([*folders_df.drop("folder").schema, *RAW_SCHEMA]),
        )

    def _land_new(
        self, source: files.ValidatedSource, object_name: str, provider: str
    ) -> LandingResult:
        """Copy and hash a new object in one pass, since there is no checksum to compare against."""
        folder_expr = _object_folder(F.lit(f"first-{source.listing}"))
        [folder] = self._entry(object_name, "", 0, provider).select(folder_expr).first()
        path = f"{self._root}/{folder}"
        checksum = self._copy(source, path)
        entry_df = self._entry(object_name, checksum, source.row_count, provider)
        self._manifest.append(entry_df.withColumn("folder", folder_expr))
        return LandingResult("written", checksum, source.row_count, path)

    def _entry(
        self, object_name: str, checksum: str, row_count: int, provider: str
    ) -> DataFrame:
        metadata_df = self._spark.range(1, numPartitions=1).select(
            F.lit(object_name).alias("object_name"),
            F.current_timestamp().alias("landed_at"),
            F.lit(checksum).alias("source_sha256"),
            F.lit(row_count).cast("long").alias("row_count"),
            F.lit(provider).alias("source"),
        )
        return metadata_df.withColumn("folder", _object_folder())

    def _store(self, incoming_df: DataFrame, current_df: DataFrame) -> int:
        """Write the files in ``current_df`` to their object folders and return the file count."""
        target_path = F.concat_ws(
            "/", F.lit(self._root), "folder", F.lit(SINGLE_FILE_NAME)
        )
        return (
            prefilter_by_keys(
                incoming_df.select("file_id", "content"), current_df, "file_id"
            )
            .join(current_df.select("file_id", target_path.alias("target")), "file_id")
            .mapInArrow(file_tasks.store_contents, "target string")
            .count()
        )

    def _copy(self, source: files.ValidatedSource, folder: str) -> str:
        """Copy the source files in parallel and return the checksum of the copied data."""
        file_name = F.lit(SINGLE_FILE_NAME) if source.file_count == 1 else F.col("name")
        copied_df = (
            files.list_source_files(self._spark, source.path)
            .withColumn("target", F.concat_ws("/", F.lit(folder), file_name))
            .mapInArrow(file_tasks.copy_files, "name string, source_sha256 string")
        )
        return files.compute_source_checksum(copied_df)


def land_raw(
    spark: SparkSession,
    path: str,
    lake_path: str,
    object_name: str,
    provider: str,
    overwrite: bool = False,
) -> LandingResult:
    """Validate the source at ``path`` and land it under ``lake_path``. See ``Lake.land``."""
    return Lake(spark, lake_path).land(
        files.validate_source(spark, path), object_name, provider, overwrite
    )
