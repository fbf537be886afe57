"""The batch pipeline: validate, land, load, stage, build both marts, and run data quality checks.

The pipeline is stateless. It inspects the lake and the database to decide which steps to skip, so
any process can rerun it after an interruption at any point.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.rates import HIGH_SCORE, MEDIUM_SCORE
from dockpulse.operators.checks import run_checks
from dockpulse.operators.network import network_hourly
from dockpulse.operators.staging import create_staging_view
from dockpulse.operators.stations import station_performance
from dockpulse.session import run_concurrently
from dockpulse.sources.files import InvalidSourceError, validate_source
from dockpulse.sources.lake import Lake, LandingConflictError
from dockpulse.sources.raw_table import load_raw_table
from dockpulse.storage.catalog import (
    register_table_if_exists,
    create_database,
    publish_table,
)
from dockpulse.storage.workspace import create_output_folder

RAW_TABLE = "raw_snapshots"
STAGING_VIEW = "staged_snapshots"
STATION_MART = "station_performance"
HOURLY_MART = "network_hourly"
DEFAULT_TAG = "export"


@dataclass(frozen=True)
class Destination:
    """Build output locations. Without ``database_folder``, a new database uses the warehouse."""

    lake: str
    database: str
    database_folder: str | None = None
    object_name: str = "raw/snapshots.parquet"

    @classmethod
    def new(cls, spark: SparkSession) -> "Destination":
        """Create an empty destination in the cluster's shared folder."""
        folder = create_output_folder(spark, "build")
        return cls(f"{folder}/lake", folder.rsplit("/", 1)[-1], f"{folder}/database")

    def table(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"


@dataclass(frozen=True)
class MartConfig:
    """Per-network settings: the local time zone and the priority score thresholds."""

    zone: str = LOCAL_ZONE
    high_score: float = HIGH_SCORE
    medium_score: float = MEDIUM_SCORE


class BuiltRelations(NamedTuple):
    """The staging view and the two mart tables published by a build."""

    staged: DataFrame
    stations: DataFrame
    hourly: DataFrame


class StepResult(NamedTuple):
    """The outcome of a step. For the checks step, ``row_count`` is the number of failed checks."""

    step: str
    action: str
    row_count: int
    problem: str | None = None


class BuildFailedError(RuntimeError):
    """Raised when a step fails. ``report`` lists the executed steps, ending with the failed one."""

    def __init__(self, report: list[StepResult]):
        super().__init__(f"{report[-1].step}: {report[-1].problem}")
        self.report = report


def open_build(spark: SparkSession, database: str) -> BuiltRelations:
    """Load the staging view and marts of an existing build for use in checks and reports."""
    tables = [f"{database}.{name}" for name in (RAW_TABLE, STATION_MART, HOURLY_MART)]
    for table in tables:
        if not register_table_if_exists(spark, table):
            raise FileNotFoundError(f"{table} has not been built")
    raw_table, station_table, hourly_table = tables
    staged = create_staging_view(spark, raw_table, f"{database}.{STAGING_VIEW}")
    return BuiltRelations(staged, spark.table(station_table), spark.table(hourly_table))


def summarize_checks(results: DataFrame) -> StepResult:
    """Collect a check suite's small result set into a ``StepResult`` listing every failed check."""
    failed = sorted(
        f"{check.relation} {check.kind}({check.subject}): {check.failures}"
        for check in results.collect()
        if not check.passed
    )
    return StepResult(
        "checks",
        "failed" if failed else "passed",
        len(failed),
        "; ".join(failed) or None,
    )


def mart_steps(
    staged: DataFrame, destination: Destination, config: MartConfig
) -> Iterator[StepResult]:
    """Rebuild both marts and run the data quality checks, yielding each step's result."""
    scored = station_performance(staged, config.high_score, config.medium_score)
    stations, hourly = run_concurrently(
        staged.sparkSession,
        lambda: publish_table(scored, destination.table(STATION_MART)),
        lambda: publish_table(
            network_hourly(staged, config.zone), destination.table(HOURLY_MART)
        ),
    )
    yield StepResult("station_mart", "built", stations.count())
    yield StepResult("hourly_mart", "built", hourly.count())
    yield summarize_checks(run_checks(staged, stations, hourly))


def run_steps(steps: Iterable[StepResult]) -> list[StepResult]:
    """Run all steps and return their results, or raise ``BuildFailedError`` if the last failed."""
    report = list(steps)
    if report[-1].problem:
        raise BuildFailedError(report)
    return report


def build_steps(
    spark: SparkSession,
    source: str,
    destination: Destination,
    tag: str = DEFAULT_TAG,
    overwrite: bool = False,
    config: MartConfig = MartConfig(),
) -> Iterator[StepResult]:
    """Run the build, yielding each step's result as it completes and stopping at the first failure.

    ``overwrite`` lets a changed source replace the landed object. The raw table is never replaced,
    so downstream steps still process the originally loaded rows.
    """
    try:
        validated_source = validate_source(spark, source)
    except (FileNotFoundError, InvalidSourceError) as error:
        yield StepResult("validate", "failed", 0, str(error))
        return
    yield StepResult("validate", "passed", validated_source.row_count)

    try:
        landing = Lake(spark, destination.lake).land(
            validated_source, destination.object_name, tag, overwrite
        )
    except LandingConflictError as conflict:
        yield StepResult("land", "conflict", conflict.stored_rows, str(conflict))
        return
    yield StepResult("land", landing.action, landing.row_count)

    create_database(spark, destination.database, destination.database_folder)
    load_result = load_raw_table(spark, landing.path, destination.table(RAW_TABLE))
    yield StepResult("load", load_result.action, load_result.row_count)

    staged = create_staging_view(
        spark, load_result.table, destination.table(STAGING_VIEW)
    )
    yield StepResult("stage", "published", load_result.row_count)
    yield from mart_steps(staged, destination, config)


def run_pipeline(
    spark: SparkSession,
    source: str,
    destination: Destination,
    tag: str = DEFAULT_TAG,
    overwrite: bool = False,
    config: MartConfig = MartConfig(),
) -> list[StepResult]:
    """Run the full build and return its report, or raise ``BuildFailedError``.

    Failed checks fail the run but leave the marts in place for debugging.
    """
    return run_steps(build_steps(spark, source, destination, tag, overwrite, config))
