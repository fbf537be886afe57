"""Helpers for reading corpus tables, and transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.algorithms.skew import prefilter_by_keys
from dockpulse.sources.data_folder import table_path
from dockpulse.storage.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``labels``, from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), null_to_empty("text"))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def filter_shared_keys(df: DataFrame, key: str, owner: str) -> DataFrame:
    """Keep rows whose ``key`` has more than one distinct ``owner``. ``df`` is scanned twice.

    Keys are aggregated map-side before the shuffle, and rows with unshared keys are not shuffled.
    """
    key_flags = df.groupBy(key).agg((F.min(owner) != F.max(owner)).alias("is_shared"))
    shared_keys = materialize(key_flags.filter("is_shared").select(key))
    return prefilter_by_keys(df, shared_keys, key).join(shared_keys, key, "left_semi")
