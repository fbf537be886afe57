"""Test the restart and changed-source scenarios against an initial build computed in SQL."""

import pyarrow.parquet as pq
import pytest

from dockpulse.queries import all_queries, sql_definition
from dockpulse.sources.data_folder import FEED, table_path
from tests.compare import run_sql
from tests.rows import write_data_folder
from tests.together import run_concurrently

RERUN_SCENARIOS = ("batch_build_restart", "batch_build_changed_source")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_concurrently(
        lambda name: all_queries()[name](spark, data_dir).toArrow(), RERUN_SCENARIOS
    )


@pytest.fixture(scope="module")
def district_build(data_dir, tmp_path_factory):
    """Use SQL to compute each step's action and row count for an initial build of the district."""
    district_rows = run_sql(sql_definition("scan_snapshots"), data_dir).to_pylist()
    district_dir = write_data_folder(
        tmp_path_factory.mktemp("district"), history=district_rows
    )
    steps = run_sql(sql_definition("batch_build"), district_dir).to_pylist()
    return {step["step"]: (step["action"], step["row_count"]) for step in steps}


def group_by_run(report):
    runs = {}
    for row in report.to_pylist():
        runs.setdefault(row["run"], {})[row["step"]] = row["action"], row["row_count"]
    assert sum(map(len, runs.values())) == len(report)
    return runs


def test_restart_skips_completed_steps(results, district_build):
    runs = group_by_run(results["batch_build_restart"].result())
    if not (row_count := district_build["validate"][1]):
        assert runs == dict.fromkeys((1, 2, 3), district_build)
        return
    skipped = ("skipped", row_count)
    assert runs == {
        1: {step: district_build[step] for step in ("validate", "land")},
        2: {**district_build, "land": skipped},
        3: {**district_build, "land": skipped, "load": skipped},
    }


def test_changed_source_conflicts_then_replaces_landed_data(
    results, district_build, data_dir
):
    runs = group_by_run(results["batch_build_changed_source"].result())
    if not (row_count := district_build["validate"][1]):
        assert runs == {1: district_build}
        return
    feed_row_count = pq.read_metadata(table_path(data_dir, FEED)).num_rows
    validated = {"validate": ("passed", feed_row_count)}
    replaced = {"land": ("replaced", feed_row_count), "load": ("skipped", row_count)}
    assert runs == {
        1: district_build,
        2: {**validated, "land": ("conflict", row_count)},
        3: {**district_build, **validated, **replaced},
    }
