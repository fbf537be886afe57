"""Tests for the CLI: console output, written data and exit codes."""

import uuid

import pytest

from dockpulse.cli import main
from dockpulse.plans.incremental import StationMart
from dockpulse.streaming.aggregates import CurrentState
from tests.edge_cases import EDGE_ROWS
from tests.rows import (
    FEED_ARROW_SCHEMA,
    delivered,
    collect_records,
    snapshot,
    make_valid_rows,
    table,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that takes options as keywords and returns (exit code, output)."""

    def run_command(*command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        exit_code = main([*command, *flags])
        return exit_code, "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def source(tmp_path):
    return write_parquet(tmp_path / "source.parquet", table(make_valid_rows()))


def new_catalog_entry(tmp_path):
    """Return CLI options that pair the test's database directory with a unique database name."""
    return {
        "database": f"test_{uuid.uuid4().hex}",
        "database_folder": tmp_path / "database",
    }


@pytest.mark.parametrize("rows, status", [(make_valid_rows(), 0), (EDGE_ROWS, 1)])
def test_build_and_check_exit_codes_reflect_check_results(run, tmp_path, rows, status):
    source = write_parquet(tmp_path / "source.parquet", table(rows))
    build_result = run(
        "build", source=source, lake=tmp_path / "lake", **new_catalog_entry(tmp_path)
    )
    check_result = run("check", **new_catalog_entry(tmp_path))
    assert (build_result[0], check_result[0]) == (status, status)
    assert "hourly_mart" in build_result[1]
    assert ("staging unique_key" in check_result[1]) == bool(status)


def test_reports_read_marts_built_with_custom_network_config(
    run, spark, source, tmp_path
):
    database_options = new_catalog_entry(tmp_path)
    network_options = {"zone": "Asia/Tokyo", "high_score": 50}
    run(
        "build",
        source=source,
        lake=tmp_path / "lake",
        **network_options,
        **database_options,
    )

    def run_report(name, *columns):
        run("report", name, output=tmp_path / name, **database_options)
        return collect_records(spark.read.parquet(str(tmp_path / name)), *columns)

    assert run_report("network_kpis", "stations", "high_priority_stations") == [(3, 0)]
    assert run_report("hour_of_day_profile", "observation_hour") == [(7,), (8,), (9,)]


def test_check_fails_without_prior_build(run, tmp_path):
    exit_code, output = run("check", **new_catalog_entry(tmp_path))
    assert exit_code == 1 and "has not been built" in output


def test_landing_changed_content_requires_overwrite(run, source, tmp_path):
    lake_dir = tmp_path / "lake"
    changed_source = write_parquet(tmp_path / "other.parquet", table(EDGE_ROWS))
    assert run("land", source=source, lake=lake_dir)[1].startswith("written")
    assert run("land", source=changed_source, lake=lake_dir)[0] == 1
    assert run("land", "--overwrite", source=changed_source, lake=lake_dir)[
        1
    ].startswith("replaced")
    assert run("land", source=tmp_path / "absent.parquet", lake=lake_dir)[0] == 1


def test_second_load_is_skipped(run, source, tmp_path):
    reports = [
        run("load", source=source, **new_catalog_entry(tmp_path))[1] for _ in range(2)
    ]
    assert [report.split(":")[0] for report in reports] == ["created", "skipped"]


def test_refresh_is_idempotent_for_same_source(run, spark, source, tmp_path):
    for _ in range(2):
        run("refresh", "station_mart", source=source, folder=tmp_path / "mart")
    mart_df = StationMart(spark, str(tmp_path / "mart")).read()
    assert collect_records(mart_df, "total_observations") == [(30,)] * 3

    run(
        "refresh",
        "station_mart",
        source=source,
        folder=tmp_path / "mart",
        batch_id="other",
    )
    [superseded_dir] = run("unused", folder=tmp_path / "mart")[1].splitlines()
    assert all(
        superseded_dir.rpartition("/")[2] in file for file in mart_df.inputFiles()
    )


def test_changed_content_at_same_path_is_new_batch(run, spark, tmp_path):
    for minute in (0, 5):
        source = write_parquet(
            tmp_path / "latest.parquet", table([snapshot(minute=minute)])
        )
        run("refresh", "station_mart", source=source, folder=tmp_path / "mart")
    mart_df = StationMart(spark, str(tmp_path / "mart")).read()
    assert collect_records(mart_df, "total_observations") == [(2,)]


def test_stream_processes_available_files_and_exits(run, spark, tmp_path):
    for minute in (15, 30):
        rows = delivered({minute: [snapshot(minute=minute - 5, bikes=minute // 15)]})
        write_parquet(
            tmp_path / f"inbox/{minute}.parquet", table(rows, FEED_ARROW_SCHEMA)
        )
    path_options = {"inbox": tmp_path / "inbox", "folder": tmp_path / "job"}
    assert run("stream", "current_state", files_per_batch=1, **path_options)[0] == 0
    assert collect_records(
        CurrentState(spark, str(tmp_path / "job")).read(), "bikes"
    ) == [(2,)]
    assert len(list(tmp_path.glob("job/table/commits/*.json"))) == 2


def test_unused_lists_only_superseded_partitions_of_each_table(run, source, tmp_path):
    late_source = write_parquet(tmp_path / "late.parquet", table([snapshot()]))
    for batch_path in (source, late_source):
        run("refresh", "hourly_mart", source=batch_path, folder=tmp_path / "job")
    unused_dirs = run("unused", folder=tmp_path / "job")[1].splitlines()
    assert [folder.split("/")[-3] for folder in unused_dirs] == ["mart", "summaries"]
    assert all(folder.endswith("=2025-12-02") for folder in unused_dirs)


def test_screening_and_backfill_print_summaries(run, source, tmp_path):
    rows = delivered({15: [snapshot(7)], 30: [snapshot(8, status="MAINT")]})
    feed_path = write_parquet(tmp_path / "feed.parquet", table(rows, FEED_ARROW_SCHEMA))
    assert "held" in run("gate", source=feed_path, folder=tmp_path / "gate")[1]
    assert (
        "unexpected_status"
        in run("quarantine", source=feed_path, **new_catalog_entry(tmp_path))[1]
    )
    backfill_options = {"source": source, "folder": tmp_path / "days"}
    assert run("backfill", **backfill_options) == (0, "6 station days\n")
    assert run("backfill", arrived=feed_path, **backfill_options) == (
        0,
        "8 station days\n",
    )


def test_profile_and_audit_print_quality_metrics(run, source):
    assert "inconsistent_total" in run("profile", source=source)[1]
    assert "duplicate_rows" in run("audit", source=source)[1]


def test_query_can_be_listed_printed_or_saved(run, spark, tiny_dir, tmp_path):
    assert "network_kpis" in run("queries")[1]
    assert "high_priority_stations" in run("query", "network_kpis", data=tiny_dir)[1]
    run("query", "network_kpis", data=tiny_dir, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
