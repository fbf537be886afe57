"""Read snapshot files, handling schema differences between exporters."""

from collections import defaultdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dockpulse.functions.clock import NANOS_PER_MICRO
from dockpulse.functions.columns import quote_identifier, union_all
from dockpulse.schema import RAW_COLUMNS, RAW_SCHEMA, TIME_COLUMNS
from dockpulse.session import changed_settings
from dockpulse.sources.files import profile_source_files
from dockpulse.storage.filesystem import Location


def _create_reader(spark: SparkSession, source: Location) -> DataFrameReader:
    """Enable partition discovery and pruning for Hive-style layouts, else use recursive lookup."""
    if (
        0 < (source / "[^._]*=*").count() == (source / "[^._]*").count()
        and source.is_folder()
    ):
        return spark.read.option("basePath", str(source))
    return spark.read.option("recursiveFileLookup", True)


def _read_mixed_schemas(spark: SparkSession, source: Location) -> DataFrame:
    """Read files grouped by schema, cast the groups to a common schema and union them."""
    paths = defaultdict(list)
    for profile in profile_source_files(spark, str(source)).toLocalIterator():
        paths[profile.schema_text].append(profile.path)
    dfs = [
        _create_reader(spark, source).parquet(*paths[schema])
        for schema in sorted(paths, key=str)
    ]
    dfs = [df.selectExpr(*build_cast_exprs(df.schema)) for df in dfs]
    dtypes = defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        dtypes[name].add(dtype)
    common = {
        name: types.pop() if len(types) == 1 else "string"
        for name, types in dtypes.items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        cols = {name: F.col(quote_identifier(name)) for name in df.columns}
        return df.select(
            *[
                cols.get(name, F.lit(None)).cast(dtype).alias(name)
                for name, dtype in common.items()
            ]
        )

    return union_all(map(align_schema, dfs))


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, glob or folder, preserving the source column names and types.

    If the file schemas conflict, raw columns are cast to their standard types and any remaining
    conflicts fall back to string. Extra columns missing from a file are filled with nulls.

    Spark does not support nanosecond timestamps and rejects them unless they are read as longs.
    """
    source = Location(spark, path)
    with changed_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        try:
            return _create_reader(spark, source).parquet(path, mergeSchema=True)
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        return _read_mixed_schemas(spark, source)


def _build_cast_expr(field: StructField) -> str:
    name = quote_identifier(field.name)
    dtype = field.dataType
    if field.name in TIME_COLUMNS and isinstance(dtype, TimestampType):
        return f"try_multiply(unix_micros({name}), {NANOS_PER_MICRO}) AS {name}"
    if field.name in TIME_COLUMNS and isinstance(dtype, TimestampNTZType):
        micros = (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {name})"
        )
        return f"try_multiply({micros}, {NANOS_PER_MICRO}) AS {name}"
    if field.name in RAW_COLUMNS and isinstance(dtype, (IntegralType, FloatType)):
        return f"CAST({name} AS {RAW_SCHEMA[field.name].dataType.simpleString()}) AS {name}"
    return name


def build_cast_exprs(schema: StructType) -> list[str]:
    """Build SQL expressions that cast raw columns to standard types and pass the rest through.

    Timestamps are converted to epoch nanoseconds, treating those without a time zone as UTC, and
    narrow numeric types are widened. String station IDs are not cast.
    """
    return [_build_cast_expr(field) for field in schema]


def scan_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read raw snapshots and cast them to the standard types that downstream operators expect."""
    source_df = read_source(spark, path)
    return source_df.selectExpr(*build_cast_exprs(source_df.schema))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` built from file metadata and row index, independent of input splits."""
    row_id = F.struct(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return df.withColumn("row_id", row_id)
