"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions.columns import union_all
from dockpulse.operators import reports
from dockpulse.operators.audit import raw_quality_report
from dockpulse.operators.checks import run_checks
from dockpulse.operators.profiling import profile_source
from dockpulse.plans import backfill, build, incremental, screening, sync
from dockpulse.queries import all_queries
from dockpulse.schema import RAW_COLUMNS
from dockpulse.session import build_session
from dockpulse.sources import files, lake
from dockpulse.sources.raw_table import load_raw_table
from dockpulse.sources.snapshots import scan_snapshots
from dockpulse.storage import catalog
from dockpulse.storage.versioned import list_tables
from dockpulse.streaming import aggregates, alerts, rows

Command = Callable[[SparkSession, argparse.Namespace], None]
AddCommand = Callable[..., argparse.ArgumentParser]

MAX_SHOWN_ROWS = 200
STATION_REPORTS = {
    "network_kpis": reports.network_kpis,
    "top_problem_stations": reports.top_problem_stations,
    "rebalancing_list": reports.rebalancing_list,
    "closure_summary": reports.closure_summary,
}
HOURLY_REPORTS = {
    "hour_of_day_profile": reports.hour_of_day_profile,
    "daily_trend": reports.daily_trend,
    "weather_relationship": reports.weather_relationship,
}
REFRESHED_TABLES = {
    "readings": incremental.CurrentReadings,
    "station_mart": incremental.StationMart,
    "hourly_mart": incremental.HourlyMart,
}
STREAM_JOBS = {
    "stage_snapshots": rows.StageSnapshots,
    "drop_repeats": rows.DeduplicateSnapshots,
    "baseline_deviation": rows.BaselineDeviation,
    "network_bins": aggregates.NetworkBins,
    "network_hourly": aggregates.NetworkHourly,
    "station_priority": aggregates.StationPriority,
    "current_state": aggregates.CurrentState,
    "sliding_issue_rate": aggregates.SlidingIssueRate,
    "outage_alerts": alerts.OutageAlerts,
    "silent_stations": alerts.SilentStations,
}
EXPECTED_FAILURES = (
    FileNotFoundError,
    files.InvalidSourceError,
    lake.LandingConflictError,
    build.BuildFailedError,
)


def _print_steps(steps: Iterable[build.StepResult]) -> None:
    for step in steps:
        print(f"{step.step:<14}{step.action:<11}{step.row_count}")


def _show_or_write(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, land, load and stage a source, build both marts, and check them."""
    destination = build.Destination(
        args.lake, args.database, args.database_folder, args.object_name
    )
    config = build.MartConfig(args.zone, args.high_score, args.medium_score)
    try:
        _print_steps(
            build.run_pipeline(
                spark, args.source, destination, args.tag, args.overwrite, config
            )
        )
    except build.BuildFailedError as error:
        _print_steps(error.report)
        raise


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a source before loading it: largest files, coverage and data quality issues."""
    source_files = files.profile_source_files(spark, args.source)
    source_files.orderBy("size_bytes", ascending=False).show(
        truncate=False, vertical=True
    )
    profile = profile_source(scan_snapshots(spark, args.source))
    profile.orderBy("section", "item").show(MAX_SHOWN_ROWS, truncate=False)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count a source's missing values, invalid counts, statuses and duplicates."""
    raw_quality_report(scan_snapshots(spark, args.source)).show(vertical=True)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a source and land it in the lake."""
    result = lake.land_raw(
        spark, args.source, args.lake, args.object_name, args.tag, args.overwrite
    )
    print(f"{result.action}: {result.row_count} rows in {result.path}")


def _land_offers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a table of incoming files in the lake."""
    report = lake.Lake(spark, args.lake).land_offers(spark.read.parquet(args.source))
    report.groupBy("action").count().orderBy("action").show()


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a table of incoming files, and sync the raw table and marts with the lake."""
    destination = build.Destination(args.lake, args.database, args.database_folder)
    report = list(sync.sync_steps(spark.read.parquet(args.source), destination))
    _print_steps(report)
    build.run_steps(report)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a source into a raw table, unless the table already exists."""
    catalog.create_database(spark, args.database, args.database_folder)
    result = load_raw_table(spark, args.source, f"{args.database}.{args.table}")
    print(f"{result.action}: {result.table} has {result.row_count} rows")


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all data quality checks on a previously built database."""
    catalog.create_database(spark, args.database, args.database_folder)
    summary = build.summarize_checks(
        run_checks(*build.open_build(spark, args.database))
    )
    _print_steps([summary])
    if summary.problem:
        raise build.BuildFailedError([summary])


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a dashboard report on the marts of a previously built database."""
    catalog.create_database(spark, args.database, args.database_folder)
    tables = build.open_build(spark, args.database)
    if args.name in STATION_REPORTS:
        _show_or_write(STATION_REPORTS[args.name](tables.stations), args)
    else:
        _show_or_write(HOURLY_REPORTS[args.name](tables.hourly), args)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a source into a trusted table and a quarantine table."""
    catalog.create_database(spark, args.database, args.database_folder)
    quarantine = screening.quarantine_snapshots(
        scan_snapshots(spark, args.source), args.database
    )
    quarantine.groupBy("reasons").count().orderBy("reasons").show(
        MAX_SHOWN_ROWS, truncate=False
    )


def _quality_gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate to publish or hold each delivery in a source."""
    decisions = screening.DeliveryRouter(spark, args.folder).admit(
        scan_snapshots(spark, args.source)
    )
    decisions.groupBy("action").count().orderBy("action").show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table with one batch of snapshots."""
    target = REFRESHED_TABLES[args.table](spark, args.folder)
    fingerprints = files.fingerprint_source(spark, args.source)
    batch_id = args.batch_id or files.compute_source_checksum(fingerprints)
    target.apply(scan_snapshots(spark, args.source), batch_id)
    print(f"{target.table.version()} batches applied")


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a job's tables no longer need."""
    for table in list_tables(spark, args.folder):
        for folder in table.unused_folders():
            print(folder)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the daily station table, or backfill the dates affected by late-arriving rows."""
    raw = scan_snapshots(spark, args.source).select(*RAW_COLUMNS)
    if args.arrived:
        new_rows = scan_snapshots(spark, args.arrived).select(*RAW_COLUMNS)
        station_days = backfill.backfill_station_days(
            union_all([raw, new_rows]), new_rows, args.folder
        )
    else:
        station_days = backfill.build_station_days(raw, args.folder)
    print(f"{station_days.count()} station days")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the feed files in an inbox folder."""
    job = STREAM_JOBS[args.job](spark, args.folder, args.state_partitions)
    if args.history and isinstance(job, rows.BaselineDeviation):
        job.learn(scan_snapshots(spark, args.history))
    if args.every:
        job.start(args.inbox, args.every, args.files_per_batch)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.inbox, args.files_per_batch)


def _list_queries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:<30}{query.__doc__}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder, and show or write its result."""
    _show_or_write(all_queries()[args.name](spark, args.data), args)


# Options shared by several subcommands.
_SHARED_OPTIONS = {
    "--source": {"required": True, "help": "a Parquet file, folder or glob"},
    "--folder": {"required": True, "help": "where the job keeps its tables"},
    "--lake": {"required": True, "help": "the lake's folder"},
    "--object-name": {
        "default": build.Destination.object_name,
        "help": "its name in the lake",
    },
    "--tag": {"default": build.DEFAULT_TAG, "help": "who provided the source"},
    "--overwrite": {
        "action": "store_true",
        "help": "replace a landed object that differs",
    },
    "--database": {"required": True},
    "--database-folder": {
        "help": "where a new database goes; by default in the warehouse"
    },
    "--output": {"help": "a new folder to store the result in as Parquet"},
    "--rows": {"type": int, "default": 30, "help": "how many rows to show"},
}
_LANDING_OPTIONS = ("--source", "--lake", "--object-name", "--tag", "--overwrite")
_DATABASE_OPTIONS = ("--database", "--database-folder")
_RESULT_OPTIONS = ("--output", "--rows")


def _add_batch_commands(add_command: AddCommand) -> None:
    build_parser = add_command("build", _build, *_LANDING_OPTIONS, *_DATABASE_OPTIONS)
    build_parser.add_argument(
        "--zone", default=build.MartConfig.zone, help="the network's time zone"
    )
    build_parser.add_argument(
        "--high-score", type=float, default=build.MartConfig.high_score
    )
    build_parser.add_argument(
        "--medium-score", type=float, default=build.MartConfig.medium_score
    )

    report_parser = add_command("report", _report, *_DATABASE_OPTIONS, *_RESULT_OPTIONS)
    report_parser.add_argument("name", choices=[*STATION_REPORTS, *HOURLY_REPORTS])

    add_command("profile", _profile, "--source")
    add_command("audit", _audit, "--source")
    add_command("land", _land, *_LANDING_OPTIONS)
    add_command("land-offers", _land_offers, "--source", "--lake")
    add_command("sync", _sync, "--source", "--lake", *_DATABASE_OPTIONS)
    add_command("load", _load, "--source", *_DATABASE_OPTIONS).add_argument(
        "--table", default=build.RAW_TABLE
    )
    add_command("check", _check, *_DATABASE_OPTIONS)
    add_command("quarantine", _quarantine, "--source", *_DATABASE_OPTIONS)


def _add_feed_commands(add_command: AddCommand) -> None:
    add_command("gate", _quality_gate, "--source", "--folder")
    add_command("unused", _list_unused_folders, "--folder")

    refresh_parser = add_command("refresh", _refresh, "--source", "--folder")
    refresh_parser.add_argument("table", choices=REFRESHED_TABLES)
    refresh_parser.add_argument(
        "--batch-id", help="a batch counts once per id; default: its checksum"
    )

    backfill_parser = add_command("backfill", _backfill, "--source", "--folder")
    backfill_parser.add_argument(
        "--arrived", help="the late or new rows; --source must hold all the others"
    )

    stream_parser = add_command("stream", _stream, "--folder")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder that feed files arrive in"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such steps"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed when the job first starts"
    )
    stream_parser.add_argument(
        "--history", help="the snapshots that baseline_deviation learns from"
    )


def _add_query_commands(add_command: AddCommand) -> None:
    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query, *_RESULT_OPTIONS)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see: queries"
    )
    query_parser.add_argument("--data", required=True, help="the data folder")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    _add_batch_commands(add_command)
    _add_feed_commands(add_command)
    _add_query_commands(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except EXPECTED_FAILURES as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0
