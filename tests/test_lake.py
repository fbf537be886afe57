"""Tests for landing files in the lake, checked against a sequential reference implementation."""

import hashlib
from pathlib import Path

import pytest

from dockpulse.queries import ingestion
from dockpulse.sources import data_folder
from dockpulse.sources.lake import (
    SINGLE_FILE_NAME,
    Lake,
    LandingConflictError,
    land_raw,
)
from tests.rows import (
    INCOMING_FILES_ARROW_SCHEMA,
    get_file_mtimes,
    create_df,
    make_incoming_file,
    parquet_bytes,
    collect_records,
    make_valid_rows,
    stored_rows,
    table,
    write_parquet,
)
from tests.stops import stop_at_commit
from tests.test_files import expected_verdict

ONE = table(make_valid_rows(1))
OTHER = table(make_valid_rows(2))


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def simulate_sequential_landings(incoming_files, lake_objects):
    """Return the expected report rows and the last file written under each object name."""
    checksums = {entry["object_name"]: entry["source_sha256"] for entry in lake_objects}
    report, current_files = [], {}
    for entry in sorted(
        incoming_files, key=lambda entry: (entry["offered_at"], entry["file_id"])
    ):
        name = entry["object_name"]
        checksum = sha256(entry["content"])
        verdict, _, row_count, _ = expected_verdict(entry["content"])
        if verdict != "valid":
            action, row_count = "rejected", None
        elif name not in checksums:
            action = "written"
        elif checksums[name] == checksum:
            action = "skipped"
        else:
            action = "replaced" if entry["allow_overwrite"] else "conflict"
        if action in ("written", "replaced"):
            checksums[name], current_files[name] = checksum, entry
        report.append((entry["file_id"], name, action, checksum, row_count))
    current_ids = {entry["file_id"] for entry in current_files.values()}
    return sorted((*row, row[0] in current_ids) for row in report), current_files


def expected_landings(data_dir):
    return simulate_sequential_landings(
        stored_rows(data_dir, data_folder.SOURCE_FILES),
        stored_rows(data_dir, data_folder.LAKE_OBJECTS),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_landing_matches_sequential_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report_df = ingestion.land_source_files(spark, data_dir)
    assert (
        collect_records(report_df, *report_df.columns) == expected_landings(data_dir)[0]
    )


def test_skewed_and_unusual_object_names_land_inside_lake(
    spark, awkward_dir, tmp_path, as_if_large
):
    expected, current_files = expected_landings(awkward_dir)
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.adopt(data_folder.read_lake_objects(spark, awkward_dir))
    report_df = lake.land_offers(data_folder.read_source_files(spark, awkward_dir))
    assert collect_records(report_df, *report_df.columns) == expected

    manifest = {
        entry["object_name"]: entry for entry in collect_records(lake.manifest())
    }
    assert manifest.keys() == current_files.keys() | {
        "a",
        "a/X.parquet",
        "never offered",
    }
    for name, current_file in current_files.items():
        landed_path = (
            tmp_path / "lake" / manifest[name]["folder"] / SINGLE_FILE_NAME
        ).resolve()
        assert landed_path.is_relative_to(tmp_path / "lake/objects")
        assert landed_path.read_bytes() == current_file["content"]
        assert manifest[name]["source_sha256"] == sha256(current_file["content"])
        assert manifest[name]["row_count"] == 40


def test_interrupted_landing_keeps_manifest_on_previous_content(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    old_content = parquet_bytes(ONE)
    new_content = parquet_bytes(OTHER)
    lake.land_offers(
        create_df(
            spark,
            [make_incoming_file(1, "x", old_content)],
            INCOMING_FILES_ARROW_SCHEMA,
        )
    )
    replacement_df = create_df(
        spark,
        [make_incoming_file(2, "x", new_content, allow_overwrite=True)],
        INCOMING_FILES_ARROW_SCHEMA,
    )

    def read_current_content():
        return (
            tmp_path / lake.manifest().first().folder / SINGLE_FILE_NAME
        ).read_bytes()

    with stop_at_commit(1):
        lake.land_offers(replacement_df)
    assert read_current_content() == old_content
    assert lake.land_offers(replacement_df).first().action == "replaced"
    assert read_current_content() == new_content


def test_land_raw_handles_write_skip_conflict_and_replace(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    original_source = write_parquet(tmp_path / "one", ONE)
    changed_source = write_parquet(tmp_path / "other", OTHER)

    def land(source, overwrite):
        return land_raw(
            spark, source, str(lake_dir), "raw/x.parquet", "operator", overwrite
        )

    first_result = land(original_source, overwrite=False)
    assert first_result[:3] == (
        "written",
        sha256(Path(original_source).read_bytes()),
        len(ONE),
    )
    mtimes_before = get_file_mtimes(lake_dir)
    assert land(original_source, overwrite=True).action == "skipped"
    with pytest.raises(LandingConflictError):
        land(changed_source, overwrite=False)
    assert get_file_mtimes(lake_dir) == mtimes_before

    assert land(changed_source, overwrite=True).action == "replaced"
    [entry] = collect_records(Lake(spark, str(lake_dir)).manifest())
    assert (entry["row_count"], entry["source"]) == (len(OTHER), "operator")
    assert (lake_dir / entry["folder"] / SINGLE_FILE_NAME).read_bytes() == Path(
        changed_source
    ).read_bytes()


def test_directory_lands_as_one_object_and_conflicts_on_file_change(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake_dir = str(tmp_path / "lake")
    for name in ("a.parquet", "more/b.parquet"):
        write_parquet(source_dir / name, ONE)
    landed_dir = Path(
        land_raw(spark, str(source_dir), lake_dir, "x", "operator").path.removeprefix(
            "file:"
        )
    )
    assert (landed_dir / "more/b.parquet").read_bytes() == (
        source_dir / "more/b.parquet"
    ).read_bytes()
    assert (
        land_raw(spark, str(source_dir), lake_dir, "x", "operator").action == "skipped"
    )
    write_parquet(source_dir / "more/b.parquet", OTHER)
    with pytest.raises(LandingConflictError):
        land_raw(spark, str(source_dir), lake_dir, "x", "operator")


def test_snapshot_tables_land_with_checksums(spark, tiny_dir):
    assert collect_records(
        ingestion.land_raw(spark, tiny_dir), "source", "source_sha256"
    ) == sorted(
        (name, sha256(Path(data_folder.table_path(tiny_dir, name)).read_bytes()))
        for name in data_folder.SNAPSHOT_TABLES
    )
