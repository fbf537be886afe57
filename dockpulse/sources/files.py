"""Validate, fingerprint, profile and read source files.

Two input forms are supported. A *source* is a file, folder or glob in storage. An *incoming file*
is a table row with a ``file_id`` and the file's bytes in ``content``. In both cases, files are
distributed across executors and each file's schema is checked independently.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dockpulse.algorithms.skew import with_group_aggregates
from dockpulse.functions.columns import sum_or_zero
from dockpulse.schema import RAW_COLUMNS, RAW_SCHEMA
from dockpulse.sources import file_tasks
from dockpulse.storage.filesystem import Location
from dockpulse.storage.workspace import materialize

_FOOTER_TYPE = from_arrow_type(file_tasks.FOOTER_TYPE)


class InvalidSourceError(ValueError):
    """Raised when a source exists but fails validation."""


class ValidatedSource(NamedTuple):
    """A source that passed ``validate_source``. ``listing`` is a hash of file names and sizes."""

    path: str
    file_count: int
    row_count: int
    column_count: int
    listing: str


def _missing_columns(required: Sequence[str]) -> Column:
    return F.array_except(F.lit(sorted(required)), "footer.column_names")


def _shape_columns() -> list[Column]:
    return [
        F.col("footer.row_count").alias("row_count"),
        F.array_size("footer.column_names").cast("long").alias("column_count"),
    ]


def _schema_columns() -> list[Column]:
    return [
        F.array_join("footer.column_names", ",").alias("column_names"),
        F.col("footer.schema_text").alias("schema_text"),
    ]


def _with_footer_from_path(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "footer", F.arrow_udf(file_tasks.footers_of_paths, _FOOTER_TYPE)("path")
    )


def _with_footer_from_content(df: DataFrame) -> DataFrame:
    footer_udf = F.arrow_udf(file_tasks.footers_of_contents, _FOOTER_TYPE)
    return df.withColumn("footer", footer_udf("content"))


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"nothing found at {path}")
    return spark.read.load(str(source), "binaryFile", recursiveFileLookup=True)


def list_source_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files in a source with their ``path``, relative ``name`` and size."""
    files_df = _read_binary_files(spark, path)
    root = re.split(r"/[^/]*[*?\[{]", str(Location(spark, path)))[0]
    return files_df.select(
        "path",
        F.substr("path", F.lit(len(root) + 2)).alias("name"),
        F.col("length").alias("size_bytes"),
    )


def validate_source(
    spark: SparkSession, path: str, required: Sequence[str] = RAW_COLUMNS
) -> ValidatedSource:
    """Check that a source exists and, using Parquet footers, has rows and the required columns.

    Every file must contain every required column, matched by exact name. Extra columns and data
    types are ignored. Raises ``FileNotFoundError`` or ``InvalidSourceError``.
    """
    schema_violation = F.when(F.array_size("lacking") > 0, F.struct("path", "lacking"))
    files_df = list_source_files(spark, path)
    stats = (
        _with_footer_from_path(files_df)
        .select(
            *files_df.columns,
            *_shape_columns(),
            _missing_columns(required).alias("lacking"),
        )
        .agg(
            F.count("*").alias("files"),
            sum_or_zero("row_count").alias("rows"),
            F.max("column_count").alias("columns"),
            F.min(F.when(F.isnull("row_count"), F.col("path"))).alias("unreadable"),
            F.min(schema_violation).alias("partial"),
            F.hex(F.bit_xor(F.xxhash64("name", "size_bytes"))).alias("listing"),
        )
        .first()
    )
    # Spark includes zero-byte files in inputFiles() but returns no rows for them.
    if num_empty := len(files_df._jdf.inputFiles()) - stats.files:
        raise InvalidSourceError(
            f"{path} has {num_empty} empty files, which are not readable Parquet"
        )
    if stats.unreadable:
        raise InvalidSourceError(f"{stats.unreadable} is not readable Parquet")
    if stats.partial:
        raise InvalidSourceError(
            f"{stats.partial.path} lacks {', '.join(stats.partial.lacking)}"
        )
    if not stats.rows:
        raise InvalidSourceError(f"{path} has no rows")
    return ValidatedSource(path, stats.files, stats.rows, stats.columns, stats.listing)


def fingerprint_source(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a source with their SHA-256 hex digests in ``source_sha256``."""
    checksum_udf = F.arrow_udf(file_tasks.checksums_of_paths, StringType())
    return list_source_files(spark, path).withColumn(
        "source_sha256", checksum_udf("path")
    )


def compute_source_checksum(fingerprints_df: DataFrame) -> str:
    """Return the file's checksum for a single-file source, or a combined checksum otherwise.

    Digests of each file's checksum and name are summed in 32-bit chunks, and the sums are hashed.
    Summing is order-independent, so no task has to collect the full file list.
    """
    digests_df = fingerprints_df.withColumn(
        "digest", F.expr("sha2(source_sha256 || name, 256)")
    )
    chunk_sums = [
        F.expr(f"sum(CAST(conv(substr(digest, {start}, 8), 16, 10) AS BIGINT))")
        for start in range(1, 64, 8)
    ]
    combined_checksum = F.sha2(F.concat_ws(",", *chunk_sums), 256)
    single_file_checksum = F.when(F.count("*") == 1, F.max("source_sha256"))
    return digests_df.agg(F.coalesce(single_file_checksum, combined_checksum)).first()[
        0
    ]


def profile_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the size, row count, column count and schema of each file in a source."""
    files_df = _with_footer_from_path(list_source_files(spark, path))
    return files_df.select("path", "size_bytes", *_shape_columns(), *_schema_columns())


def validate_incoming_files(
    df: DataFrame, required: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Add ``verdict``, ``missing_columns``, ``row_count`` and ``column_count`` for each file.

    The verdict is the first of 'absent', 'unreadable', 'missing_columns' and 'no_rows' that
    applies, otherwise 'valid'. Invalid files are reported without failing the batch.
    """
    missing_columns = _missing_columns(required)
    verdict = (
        F.when(F.isnull("content"), "absent")
        .when(F.isnull("footer.row_count"), "unreadable")
        .when(F.array_size(missing_columns) > 0, "missing_columns")
        .when(F.col("footer.row_count") == 0, "no_rows")
        .otherwise("valid")
    )
    return _with_footer_from_content(df).select(
        *df.columns,
        verdict.alias("verdict"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        *_shape_columns(),
    )


def fingerprint_incoming_files(df: DataFrame) -> DataFrame:
    """Return each incoming file's size, SHA-256 and the number of files with identical content."""
    fingerprints_df = df.where("content IS NOT NULL").selectExpr(
        "file_id",
        "object_name",
        "CAST(length(content) AS BIGINT) AS size_bytes",
        "sha2(content, 256) AS source_sha256",
    )
    return with_group_aggregates(
        materialize(fingerprints_df),
        ["source_sha256"],
        [F.count("*").alias("copies"), F.min("file_id").alias("first_file_id")],
        spread_by="file_id",
    )


def profile_incoming_files(df: DataFrame) -> DataFrame:
    """Return each incoming file's size and, for Parquet, its row count, column count and schema."""
    size_bytes = F.length("content").cast("long").alias("size_bytes")
    files_df = _with_footer_from_content(df.where("content IS NOT NULL"))
    return files_df.select("file_id", size_bytes, *_shape_columns(), *_schema_columns())


def summarize_incoming_schemas(df: DataFrame) -> DataFrame:
    """Summarize readable files by provider and schema: counts, arrival times and schema drift."""
    extra_columns = F.array_sort(
        F.array_except("footer.column_names", F.lit(list(RAW_COLUMNS)))
    )
    return (
        _with_footer_from_content(df.where("content IS NOT NULL"))
        .groupBy(
            "source",
            F.col("footer.schema_text").alias("schema_text"),
            F.array_join(_missing_columns(RAW_COLUMNS), ",").alias("missing_columns"),
            F.array_join(extra_columns, ",").alias("extra_columns"),
        )
        .agg(
            F.count("footer.row_count").alias("files"),
            F.sum("footer.row_count").alias("row_count"),
            F.min("offered_at").alias("first_offered_at"),
            F.max("offered_at").alias("last_offered_at"),
        )
        .where("files > 0")
    )


def read_incoming_files(df: DataFrame) -> DataFrame:
    """Decode incoming files into one DataFrame of raw rows, each with its source ``file_id``.

    Columns are matched by name and cast to the ``RAW_SCHEMA`` types. Files that have null content,
    lack a required column or cannot be decoded are skipped.
    """
    decode = partial(file_tasks.decode_contents, wanted=to_arrow_schema(RAW_SCHEMA))
    output_schema = StructType([StructField("file_id", LongType()), *RAW_SCHEMA.fields])
    files_df = df.where("content IS NOT NULL").select("file_id", "content")
    return files_df.mapInArrow(decode, output_schema)
