"""Tests for file validation, profiling and scanning against a per-file PyArrow reference."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockpulse.queries import ingestion
from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources import data_folder, files
from tests.compare import assert_same_rows
from tests.rows import (
    INCOMING_FILES_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    create_df,
    make_incoming_file,
    parquet_bytes,
    collect_records,
    make_valid_rows,
    stored_rows,
    table,
    write_parquet,
)

FOLDERS = ["sample_dir", "awkward_dir", "empty_dir"]


def try_read_parquet(content):
    try:
        return pq.read_table(pa.BufferReader(content))
    except (pa.ArrowInvalid, OSError):
        return None


def expected_verdict(content):
    if content is None:
        return "absent", None, None, None
    if (arrow_table := try_read_parquet(content)) is None:
        return "unreadable", None, None, None
    missing_columns = ",".join(sorted(set(RAW_COLUMNS) - set(arrow_table.column_names)))
    verdict = (
        "missing_columns"
        if missing_columns
        else "valid" if len(arrow_table) else "no_rows"
    )
    return verdict, missing_columns, len(arrow_table), arrow_table.num_columns


@pytest.mark.parametrize("folder", FOLDERS)
def test_validates_every_incoming_file(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = ingestion.validate_source_files(spark, data_dir)
    assert collect_records(result_df, *result_df.columns) == sorted(
        (incoming_file["file_id"], *expected_verdict(incoming_file["content"]))
        for incoming_file in stored_rows(data_dir, data_folder.SOURCE_FILES)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_report_file_shape_and_unique_string_per_schema(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    incoming_files = stored_rows(data_dir, data_folder.SOURCE_FILES)
    contents = {
        row["file_id"]: row["content"]
        for row in incoming_files
        if row["content"] is not None
    }
    profiles = collect_records(ingestion.profile_files(spark, data_dir))
    assert sorted(profile["file_id"] for profile in profiles) == sorted(contents)
    schema_strings = {}
    for profile in profiles:
        file_id, size, *shape, schema_string = profile.values()
        assert size == len(contents[file_id])
        if (arrow_table := try_read_parquet(contents[file_id])) is None:
            assert [*shape, schema_string] == [None] * 4
        else:
            assert shape == [
                len(arrow_table),
                arrow_table.num_columns,
                ",".join(arrow_table.column_names),
            ]
            assert (
                schema_strings.setdefault(
                    arrow_table.schema.remove_metadata(), schema_string
                )
                == schema_string
            )
    assert len(set(schema_strings.values())) == len(schema_strings)


@pytest.mark.parametrize("folder", FOLDERS)
def test_layouts_count_readable_files_by_source_and_schema(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    row_counts_by_layout = defaultdict(list)
    for incoming_file in stored_rows(data_dir, data_folder.SOURCE_FILES):
        if (
            incoming_file["content"] is not None
            and (arrow_table := try_read_parquet(incoming_file["content"])) is not None
        ):
            row_counts_by_layout[
                incoming_file["source"], arrow_table.schema.remove_metadata()
            ].append(len(arrow_table))
    expected = Counter(
        (
            source,
            ",".join(sorted(set(RAW_COLUMNS) - set(schema.names))),
            ",".join(sorted(set(schema.names) - set(RAW_COLUMNS))),
            len(row_counts),
            sum(row_counts),
        )
        for (source, schema), row_counts in row_counts_by_layout.items()
    )
    columns = ("source", "missing_columns", "extra_columns", "files", "row_count")
    assert (
        Counter(collect_records(ingestion.source_layouts(spark, data_dir), *columns))
        == expected
    )


def cast_to_standard_type(column, target_type):
    if pa.types.is_timestamp(column.type):
        nanos_per_unit = {"ms": 10**6, "us": 10**3, "ns": 1}[column.type.unit]
        return pa.array(
            [ts.value * nanos_per_unit if ts.is_valid else None for ts in column],
            target_type,
        )
    return pa.array(column.to_pylist(), target_type)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_returns_all_rows_from_valid_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    schema = RAW_ARROW_SCHEMA.insert(0, pa.field("file_id", pa.int64()))
    expected = [schema.empty_table()]
    for incoming_file in stored_rows(data_dir, data_folder.SOURCE_FILES):
        if expected_verdict(incoming_file["content"])[0] == "valid":
            arrow_table = try_read_parquet(incoming_file["content"])
            columns = [
                cast_to_standard_type(arrow_table[field.name], field.type)
                for field in RAW_ARROW_SCHEMA
            ]
            expected.append(
                pa.table(
                    [[incoming_file["file_id"]] * len(arrow_table), *columns],
                    schema=schema,
                )
            )
    assert_same_rows(
        ingestion.scan_source_files(spark, data_dir), pa.concat_tables(expected)
    )


def test_corrupt_file_is_read_fully_or_skipped_without_affecting_others(spark):
    # Simulate corruption by overwriting one byte of a valid file at each offset in turn.
    valid_bytes = parquet_bytes(table(make_valid_rows(bins=2)))
    corrupt_files = [
        make_incoming_file(
            offset, "a", valid_bytes[:offset] + b"\xff" + valid_bytes[offset + 1 :]
        )
        for offset in range(len(valid_bytes))
    ]
    incoming_df = create_df(
        spark,
        [*corrupt_files, make_incoming_file(-1, "a", valid_bytes)],
        INCOMING_FILES_ARROW_SCHEMA,
    )
    rows_per_file = Counter(
        row["file_id"]
        for row in collect_records(files.read_incoming_files(incoming_df))
    )
    assert -1 in rows_per_file and set(rows_per_file.values()) == {6}
    assert (
        len(collect_records(files.validate_incoming_files(incoming_df), "verdict"))
        == len(corrupt_files) + 1
    )


def test_source_validation_checks_existence_then_columns_then_rows(spark, tmp_path):
    valid_table = table(make_valid_rows())
    with pytest.raises(FileNotFoundError):
        files.validate_source(spark, str(tmp_path / "absent.parquet"))
    bad_schema_table = (
        valid_table.slice(0, 0).drop_columns("lon").rename_columns({"temp_C": "temp_c"})
    )
    with pytest.raises(ValueError, match="lacks lon, temp_C"):
        files.validate_source(
            spark, write_parquet(tmp_path / "misspelled.parquet", bad_schema_table)
        )
    with pytest.raises(ValueError, match="has no rows"):
        files.validate_source(
            spark, write_parquet(tmp_path / "empty.parquet", valid_table.slice(0, 0))
        )
    extra_column_path = write_parquet(
        tmp_path / "extra.parquet", valid_table.append_column("x", valid_table["name"])
    )
    result = files.validate_source(spark, extra_column_path)
    assert (result.file_count, result.row_count, result.column_count) == (
        1,
        len(valid_table),
        15,
    )


def test_every_source_file_must_be_valid(spark, tmp_path):
    valid_table = table(make_valid_rows())
    for name in ("a.parquet", "day=2/b.parquet"):
        write_parquet(tmp_path / name, valid_table)
    assert files.validate_source(spark, str(tmp_path)).row_count == 2 * len(valid_table)
    # Write CSV content to a file with a .parquet extension.
    (tmp_path / "z.parquet").write_text("station_id,bikes")
    with pytest.raises(ValueError, match="z.parquet is not readable"):
        files.validate_source(spark, str(tmp_path))
    assert files.validate_source(spark, f"{tmp_path}/a*.parquet").row_count == len(
        valid_table
    )
    profiles_df = files.profile_source_files(spark, str(tmp_path))
    assert collect_records(profiles_df, "row_count") == [
        (None,),
        (len(valid_table),),
        (len(valid_table),),
    ]


def test_source_files_are_fingerprinted_by_content(spark, tmp_path):
    contents = {"a b.parquet": b"one", "deep/é.parquet": b"two"}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert collect_records(
        files.fingerprint_source(spark, str(tmp_path)), "name", "source_sha256"
    ) == [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]


def test_validates_snapshot_tables(spark, tiny_dir, empty_dir):
    footers = {
        name: pq.read_metadata(data_folder.table_path(tiny_dir, name))
        for name in data_folder.SNAPSHOT_TABLES
    }
    result_df = ingestion.validate_source(spark, tiny_dir)
    assert collect_records(result_df, *result_df.columns) == sorted(
        (name, True, footer.num_rows, footer.num_columns)
        for name, footer in footers.items()
    )
    assert (
        collect_records(ingestion.validate_source(spark, empty_dir), "is_valid")
        == [(False,)] * 3
    )


def test_nanosecond_timestamp_overflow_yields_null_and_keeps_row(spark):
    timestamps = pa.array(
        [datetime(1970, 1, 1, 0, 0, 1), datetime(9999, 1, 1), datetime(1970, 1, 1)]
    )
    content = parquet_bytes(
        table(make_valid_rows(bins=1)).set_column(0, "ts_utc", timestamps)
    )
    scanned_df = files.read_incoming_files(
        create_df(
            spark, [make_incoming_file(1, "a", content)], INCOMING_FILES_ARROW_SCHEMA
        )
    )
    assert collect_records(scanned_df, "station_id", "ts_utc") == [
        (0, 10**9),
        (1, None),
        (2, 0),
    ]


def test_zero_byte_file_fails_directory_validation(spark, tmp_path):
    write_parquet(tmp_path / "a.parquet", table(make_valid_rows()))
    (tmp_path / "b.parquet").touch()
    with pytest.raises(ValueError, match="has 1 empty file"):
        files.validate_source(spark, str(tmp_path))
