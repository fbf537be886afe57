"""Catalog helpers for databases, tables and views."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockpulse.functions.columns import quote_identifier
from dockpulse.storage.filesystem import Location
from dockpulse.storage.versioned import VersionedTable
from dockpulse.storage.workspace import create_output_folder


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. ``location`` defaults to the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location:
        statement += f" LOCATION {_string_literal(str(Location(spark, location)))}"
    spark.sql(statement)


def create_job_database(spark: SparkSession, job_name: str) -> str:
    """Create an empty database for a job that has none configured, and return its name."""
    location = create_output_folder(spark, job_name)
    name = location.rsplit("/", 1)[-1]
    create_database(spark, name, location)
    return name


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage path for ``[database.]table``, whether or not it is registered."""
    database, _, name = table.rpartition(".")
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{db_uri}/{name.lower()}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a catalog table with the contents of ``df``, and return the table.

    Data is written to a new folder before the table location is updated, so a failed write leaves
    the existing table unchanged.
    """
    spark = df.sparkSession
    versioned_table = VersionedTable(spark, get_table_location(spark, table))
    versioned_table.replace(df)
    [location] = versioned_table.folders()
    if not spark.catalog.tableExists(table):
        return spark.catalog.createTable(table, location, "parquet", df.schema)
    if spark.table(table).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {table}")
        return spark.catalog.createTable(table, location, "parquet", df.schema)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_string_literal(location)}")
    return spark.table(table)


def register_table_if_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists, registering it if it has committed data but no catalog entry.

    This lets a session without a metastore discover tables written by an earlier session.
    """
    if spark.catalog.tableExists(table):
        return True
    location = get_table_location(spark, table)
    data_folders = VersionedTable(spark, location).folders()
    if not data_folders and not Location(spark, f"{location}/_SUCCESS").exists():
        return False
    spark.catalog.createTable(
        table, data_folders[0] if data_folders else location, "parquet"
    )
    return True


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small job report DataFrame from ``rows`` and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
