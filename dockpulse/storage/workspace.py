"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dockpulse.storage.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session that names none works in its warehouse, which executors must share as well.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Location(
        spark, folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/working"
    )


def create_output_folder(spark: SparkSession, job_name: str) -> str:
    """Create an empty output folder for a job that has no explicit destination."""
    return str(get_shared_folder(spark).new_folder(job_name))


def _stored(rows: DataFrame, folder: Location) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary Parquet table that lasts until the application exits.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate
    size statistics, so a join broadcasts the table only if it really is small.
    """
    return _stored(
        rows, get_shared_folder(rows.sparkSession).new_folder("scratch", keep=False)
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit. Use in long-running jobs."""
    with get_shared_folder(rows.sparkSession).temporary_folder() as folder:
        yield _stored(rows, folder)
