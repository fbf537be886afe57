"""Tests for workspace materialization, session config restoration and commit safety."""

import pytest

from dockpulse.session import changed_settings
from dockpulse.storage.filesystem import Location
from dockpulse.storage.versioned import VersionedTable
from dockpulse.storage.workspace import SHARED_FOLDER_SETTING, materialize, materialized
from tests.rows import collect_records


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_temporary_materialization_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(10))
    with materialized(source_df) as temp_df:
        files = temp_df.inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert source_df.count() == 10


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.caseSensitive": "true",
    }
    with pytest.raises(InterruptedError), changed_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_append_is_idempotent_across_table_instances(spark, tmp_path):
    table_a = VersionedTable(spark, str(tmp_path))
    table_b = VersionedTable(spark, str(tmp_path))
    for table, batch_id in (
        (table_a, 0),
        (table_b, 1),
        (table_b, 2),
        (table_a, 1),
        (table_a, 3),
    ):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_records(table_b.read(), "id") == [(0,), (1,), (2,), (3,)]


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    commit_file = Location(spark, str(tmp_path / "commit.json"))
    commit_file.create_text("first")
    with pytest.raises(FileExistsError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first"
