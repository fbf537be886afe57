"""Physical plan tests, with queries planned as if the data were too large to broadcast."""

import io
import re
from contextlib import redirect_stdout

import pytest

from dockpulse.operators import (
    cleaning,
    coverage,
    flows,
    outages,
    patterns,
    reports,
    sketches,
)
from dockpulse.operators.audit import raw_quality_report
from dockpulse.operators.checks import run_checks
from dockpulse.operators.network import network_hourly
from dockpulse.operators.profiling import profile_source
from dockpulse.operators.readings import latest_readings
from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import station_performance
from dockpulse.queries import all_queries
from dockpulse.sources.data_folder import read_history
from dockpulse.sources.snapshots import with_row_id
from dockpulse.storage.workspace import materialize


@pytest.fixture
def raw(spark, tiny_dir, as_if_large):
    return read_history(spark, tiny_dir)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_staging_is_projection_only(raw):
    assert set(get_plan_operators(stage_snapshots(raw))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_marts_and_audit_aggregate_before_shuffle_without_joins_or_udfs(raw):
    staged = stage_snapshots(raw)
    for result in (
        station_performance(staged),
        network_hourly(staged),
        raw_quality_report(raw),
    ):
        operators = get_plan_operators(result)
        assert operators[operators.index("Exchange") - 1] == "HashAggregate"
        assert not re.search("Join|Cartesian|Python|Window", " ".join(operators))


def test_report_uses_column_pruning_and_predicate_pushdown(raw):
    plan = get_query_plan(reports.bike_type_availability(stage_snapshots(raw)))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    read_cols = {field.split(":")[0] for field in read_schema.split(",")}
    assert read_cols == {
        "station_id",
        "bikes",
        "capacity",
        "mechanical",
        "ebike",
        "status",
    }
    assert "PushedFilters: [IsNotNull(station_id)]" in plan


@pytest.mark.parametrize(
    "job, shuffles", [(cleaning.dedupe_snapshots, 1), (flows.station_hourly_flows, 2)]
)
def test_readings_are_aggregated_before_first_shuffle(raw, job, shuffles):
    operators = get_plan_operators(job(raw))
    # The duplicate-key filter needs one scan and two shuffles, and appears twice (once per use).
    assert (operators.count("Scan"), operators.count("Exchange")) == (4, shuffles + 4)
    shuffle_inputs = [
        operators[i - 1] for i, op in enumerate(operators) if op == "Exchange"
    ]
    assert shuffle_inputs[:5] == [
        *["HashAggregate"] * 2,
        "SortAggregate",
        *["HashAggregate"] * 2,
    ]


def count_history_scans(df):
    return len(
        re.findall(r"^Location:.*station_snapshots", get_query_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    "name, scans",
    [
        ("hour_of_day_profile", 1),
        ("daily_trend", 1),
        ("weather_relationship", 1),
        ("hourly_rates", 1),
        ("profile_source", 2),
    ],
)
def test_reports_avoid_redundant_scans(spark, tiny_dir, name, scans):
    assert count_history_scans(all_queries()[name](spark, tiny_dir)) == scans


def test_profiler_avoids_materialized_tables_and_joins(raw):
    operators = get_plan_operators(profile_source(raw))
    assert operators.count("Scan") == 2
    assert not re.search("Join|Broadcast", " ".join(operators))


def test_checks_scan_three_times_and_filter_before_counting_keys(raw):
    staged = stage_snapshots(raw)
    marts = materialize(station_performance(staged)), materialize(
        network_hourly(staged)
    )
    results = run_checks(staged, *marts)
    operators = get_plan_operators(results)
    assert count_history_scans(results) == 3
    assert operators[operators.index("BroadcastHashJoin") + 2 :][:2] == [
        "HashAggregate",
        "Exchange",
    ]


def test_feed_revisions_push_down_time_filter_to_history_scan(spark, tiny_dir):
    revisions = all_queries()["feed_revisions"](spark, tiny_dir)
    assert "GreaterThanOrEqual(tbin_utc," in get_query_plan(revisions)


def test_time_series_operators_avoid_single_partition(raw):
    rolling = patterns.rolling_issue_rate(latest_readings(raw))
    for result in (
        outages.outage_episodes(raw),
        coverage.fill_short_gaps(raw),
        rolling,
    ):
        assert "SinglePartition" not in get_query_plan(result)


def test_sampling_applies_group_limit_before_shuffle(raw):
    operators = get_plan_operators(sketches.sample_per_station(with_row_id(raw)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
