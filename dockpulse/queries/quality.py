"""Queries that profile, audit, check and clean the snapshots."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import audit, checks, cleaning, directory, feed, profiling
from dockpulse.operators.network import network_hourly
from dockpulse.operators.stations import station_performance
from dockpulse.plans import screening
from dockpulse.queries._inputs import staged_history
from dockpulse.session import run_concurrently
from dockpulse.sources.data_folder import (
    SNAPSHOT_TABLES,
    read_feed,
    read_history,
    table_path,
)
from dockpulse.sources.snapshots import scan_snapshots
from dockpulse.storage.catalog import create_job_database
from dockpulse.storage.workspace import materialize, create_output_folder


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history's shape, coverage, statuses, missing values, duplicates and invalid counts."""
    return profiling.profile_source(read_history(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range, bins and stations that the history covers."""
    return profiling.profile_coverage(read_history(spark, data_dir))


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of status values."""
    return profiling.profile_distribution(read_history(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per column."""
    return profiling.profile_missing(read_history(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows whose (station, bin) key is duplicated."""
    return profiling.profile_duplicates(read_history(spark, data_dir))


def profile_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid or unverifiable counts."""
    return profiling.profile_validity(read_history(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality report for the history."""
    return audit.raw_quality_report(read_history(spark, data_dir))


def audit_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, stations and bins in the history."""
    return audit.audit_cardinality(read_history(spark, data_dir))


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing key, and rows with any other missing value."""
    return audit.audit_missing(read_history(spark, data_dir))


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows that violate each count validation rule."""
    return audit.audit_counts(read_history(spark, data_dir))


def audit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a closed status, and rows with an unexpected status."""
    return audit.audit_status(read_history(spark, data_dir))


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows beyond the first for each station and bin."""
    return audit.audit_duplicates(read_history(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot table by day to show when data quality changed."""
    sources = {
        name: scan_snapshots(spark, table_path(data_dir, name))
        for name in SNAPSHOT_TABLES
    }
    return audit.daily_quality_trend(sources)


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 29 data quality checks on staging and both marts, and report failures per check."""
    staged_df = staged_history(spark, data_dir)
    stations_df, hourly_df = run_concurrently(
        spark,
        lambda: materialize(station_performance(staged_df)),
        lambda: materialize(network_hourly(staged_df)),
    )
    return checks.run_checks(staged_df, stations_df, hourly_df)


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail the not-null checks."""
    return checks.null_violations(staged_history(spark, data_dir))


def status_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses outside the accepted values, with their row and station counts."""
    return checks.status_violations(staged_history(spark, data_dir))


def repeated_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (station, bin) keys."""
    return checks.repeated_keys(staged_history(spark, data_dir))


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the history deduplicated by station and bin."""
    database = create_job_database(spark, "cleaning")
    return screening.dedupe_snapshots(read_history(spark, data_dir), database)


def quarantine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into trusted and quarantine tables, and return the quarantined rows."""
    database = create_job_database(spark, "cleaning")
    return screening.quarantine_snapshots(read_history(spark, data_dir), database)


def gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or hold each feed delivery, and return the validation results."""
    router = screening.DeliveryRouter(spark, create_output_folder(spark, "gate"))
    return router.admit(read_feed(spark, data_dir))


def priority_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stations whose priority level is affected by duplicate or invalid rows."""
    return cleaning.priority_after_cleaning(read_history(spark, data_dir))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier delivery under a new id."""
    return feed.resent_deliveries(read_feed(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed readings per date that are new, unchanged or corrected relative to the history."""
    return feed.feed_revisions(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )


def canonical_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's canonical current name and name count, ignoring spelling variants."""
    return directory.canonical_station_names(read_history(spark, data_dir))
