"""Tests for the batch build: initial runs, reruns, recovery, conflicts and failed checks."""

import uuid

import pytest

from dockpulse.plans.build import (
    HOURLY_MART,
    RAW_TABLE,
    STAGING_VIEW,
    STATION_MART,
    BuildFailedError,
    Destination,
    run_pipeline,
)
from dockpulse.sources.raw_table import load_raw_table
from dockpulse.sources.snapshots import scan_snapshots
from dockpulse.storage.catalog import publish_table
from tests.compare import assert_same_rows
from tests.edge_cases import EDGE_ROWS
from tests.rows import (
    as_district_export,
    at,
    get_file_mtimes,
    create_df,
    collect_records,
    make_valid_rows,
    table,
    write_parquet,
)
from tests.stops import stop_at_commit

VALID_TABLE = table(make_valid_rows())
FIRST_RUN_STEPS = [
    ("validate", "passed", 90),
    ("land", "written", 90),
    ("load", "created", 90),
    ("stage", "published", 90),
    ("station_mart", "built", 3),
    ("hourly_mart", "built", 3),
    ("checks", "passed", 0),
]


@pytest.fixture
def source(tmp_path):
    return write_parquet(tmp_path / "source.parquet", VALID_TABLE)


def destination(tmp_path):
    """Return a destination with fixed paths and a unique database name to mimic a new process."""
    output_dir = tmp_path / "out"
    return Destination(
        str(output_dir / "lake"),
        f"test_{uuid.uuid4().hex}",
        str(output_dir / "database"),
    )


def summarize_steps(report):
    return [step[:3] for step in report]


def test_rerun_in_new_process_skips_land_and_load(spark, source, tmp_path):
    assert (
        summarize_steps(run_pipeline(spark, source, destination(tmp_path)))
        == FIRST_RUN_STEPS
    )
    raw_dirs = [tmp_path / "out/lake", tmp_path / "out/database" / RAW_TABLE]
    mtimes_before = [get_file_mtimes(folder) for folder in raw_dirs]

    rerun_dest = destination(tmp_path)
    report = summarize_steps(run_pipeline(spark, source, rerun_dest))
    skipped_steps = [("land", "skipped", 90), ("load", "skipped", 90)]
    assert report == [FIRST_RUN_STEPS[0], *skipped_steps, *FIRST_RUN_STEPS[3:]]
    assert [get_file_mtimes(folder) for folder in raw_dirs] == mtimes_before
    assert_same_rows(spark.table(rerun_dest.table(RAW_TABLE)), VALID_TABLE)
    assert spark.catalog.getTable(rerun_dest.table(STAGING_VIEW)).tableType == "VIEW"


@pytest.mark.parametrize("commit, landing", [(1, "written"), (2, "skipped")])
def test_rerun_retries_interrupted_step(spark, source, tmp_path, commit, landing):
    with stop_at_commit(commit):
        run_pipeline(spark, source, destination(tmp_path))
    report = summarize_steps(run_pipeline(spark, source, destination(tmp_path)))
    assert report == [FIRST_RUN_STEPS[0], ("land", landing, 90), *FIRST_RUN_STEPS[2:]]


def test_changed_source_requires_overwrite_and_preserves_raw_table(
    spark, source, tmp_path
):
    dest = destination(tmp_path)
    run_pipeline(spark, source, dest)
    changed_source = write_parquet(tmp_path / "changed.parquet", table(EDGE_ROWS))
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(BuildFailedError) as exc_info:
        run_pipeline(spark, changed_source, dest)
    assert summarize_steps(exc_info.value.report) == [
        ("validate", "passed", 13),
        ("land", "conflict", 90),
    ]
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    report = summarize_steps(run_pipeline(spark, changed_source, dest, overwrite=True))
    assert report[1:] == [
        ("land", "replaced", 13),
        ("load", "skipped", 90),
        *FIRST_RUN_STEPS[3:],
    ]


def test_failed_checks_fail_build_but_keep_marts(spark, tmp_path):
    dest = destination(tmp_path)
    source = write_parquet(
        tmp_path / "dirty.parquet", as_district_export(table(EDGE_ROWS))
    )
    with pytest.raises(
        BuildFailedError, match=r"staging unique_key\(\*\): 1"
    ) as exc_info:
        run_pipeline(spark, source, dest)
    assert summarize_steps(exc_info.value.report)[-1] == ("checks", "failed", 6)
    assert [
        spark.table(dest.table(mart)).count() for mart in (STATION_MART, HOURLY_MART)
    ] == [6, 3]


def test_invalid_source_writes_nothing(spark, tmp_path):
    source = write_parquet(tmp_path / "empty.parquet", VALID_TABLE.slice(0, 0))
    with pytest.raises(BuildFailedError) as exc_info:
        run_pipeline(spark, source, destination(tmp_path))
    assert summarize_steps(exc_info.value.report) == [("validate", "failed", 0)]
    assert not (tmp_path / "out").exists()


def test_build_reads_source_files_recursively(spark, tmp_path):
    for index, name in enumerate(
        ("a.parquet", "more/b.parquet", "more/still/c.parquet")
    ):
        write_parquet(tmp_path / "source" / name, VALID_TABLE.slice(30 * index, 30))
    report = run_pipeline(spark, str(tmp_path / "source"), destination(tmp_path))
    assert summarize_steps(report) == FIRST_RUN_STEPS


def test_raw_table_preserves_source_types(spark, database, tmp_path):
    export = as_district_export(table(EDGE_ROWS))
    load_result = load_raw_table(
        spark, write_parquet(tmp_path / "x.parquet", export), f"{database}.raw"
    )
    assert load_result[1:] == ("created", 13, 15)
    assert_same_rows(spark.table(load_result.table), export)


def test_load_skips_existing_empty_table(spark, database, source):
    publish_table(create_df(spark, []), f"{database}.raw")
    assert load_raw_table(spark, source, f"{database}.raw")[1:] == ("skipped", 0, 14)


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_build_handles_mixed_schemas_in_one_directory(spark, tmp_path, names):
    for name, rows in zip(
        names, (VALID_TABLE[:40], as_district_export(VALID_TABLE[40:]))
    ):
        write_parquet(tmp_path / f"source/{name}.parquet", rows)
    dest = destination(tmp_path)
    assert (
        summarize_steps(run_pipeline(spark, str(tmp_path / "source"), dest))
        == FIRST_RUN_STEPS
    )
    assert_same_rows(
        spark.table(dest.table(RAW_TABLE)).select(*VALID_TABLE.column_names),
        VALID_TABLE,
    )
    assert collect_records(spark.table(dest.table(HOURLY_MART)), "hour_start_utc")[
        0
    ] == (at(0),)


def test_scan_preserves_partition_column(spark, tmp_path):
    write_parquet(tmp_path / "city=north/a.parquet", VALID_TABLE[:40])
    write_parquet(
        tmp_path / "city=south/a.parquet", as_district_export(VALID_TABLE[40:])
    )
    city_counts_df = scan_snapshots(spark, str(tmp_path)).groupBy("city").count()
    assert collect_records(city_counts_df, "city", "count") == [
        ("north", 40),
        ("south", 50),
    ]


def test_failed_rebuild_preserves_existing_table(spark, database):
    table_name = f"{database}.mart"
    publish_table(spark.range(3), table_name)
    with pytest.raises(Exception, match="made to fail"):
        publish_table(
            spark.range(5).filter("assert_true(id < 4, 'made to fail') IS NULL"),
            table_name,
        )
    assert spark.table(table_name).count() == 3
    assert (
        publish_table(spark.table(table_name).filter("id > 0"), table_name).count() == 2
    )
    assert publish_table(spark.range(7).toDF("other"), table_name).count() == 7
