"""Tests that incremental tables are unaffected by batch splits, order, replays and restarts."""

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import cleaning
from dockpulse.plans import backfill, screening
from dockpulse.plans.incremental import CurrentReadings, HourlyMart, StationMart
from dockpulse.queries import sql_definition
from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources.data_folder import read_feed, read_history
from dockpulse.sources.deliveries import delivery_batches
from dockpulse.storage.versioned import VersionedTable
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    FEED_ARROW_SCHEMA,
    delivered,
    get_file_mtimes,
    create_df,
    collect_records,
    snapshot,
)
from tests.stops import stop_at_commit

DAY_MINUTES = 24 * 60
THREE_DAYS = [snapshot(minute=day * DAY_MINUTES) for day in range(3)]
LATE_ROW = snapshot(minute=DAY_MINUTES, bikes=0, second=20)


@pytest.mark.parametrize(
    "kind, query",
    [
        (CurrentReadings, "upsert_feed"),
        (StationMart, "refresh_station_performance"),
        (HourlyMart, "refresh_network_hourly"),
    ],
)
def test_handles_split_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, kind, query
):
    feed_df = read_feed(spark, awkward_dir)
    batches = {
        "odd": feed_df.filter("record_id % 2 = 1"),
        "history": read_history(spark, awkward_dir),
        "even": feed_df.filter("record_id % 2 = 0"),
    }
    for batch_id in (*batches, *batches):
        kind(spark, str(tmp_path)).apply(batches[batch_id], batch_id)
    assert_same_rows(
        kind(spark, str(tmp_path)).read(), run_sql(sql_definition(query), awkward_dir)
    )


@pytest.mark.parametrize(
    "kind, commit, column, expected",
    [
        (CurrentReadings, 1, "bikes", [0, 5, 5]),
        (StationMart, 1, "total_observations", [4]),
        (HourlyMart, 1, "avg_operational_stations", [1, 1, 2]),
        (HourlyMart, 2, "avg_operational_stations", [1, 1, 2]),
    ],
)
def test_interrupted_batch_is_not_visible_and_applies_once_on_retry(
    spark, tmp_path, kind, commit, column, expected
):
    target = kind(spark, str(tmp_path))
    target.apply(create_df(spark, THREE_DAYS), "history")
    rows_before = target.read().toArrow()
    with stop_at_commit(commit):
        target.apply(create_df(spark, [LATE_ROW]), "late")
    assert_same_rows(target.read(), rows_before)

    kind(spark, str(tmp_path)).apply(create_df(spark, [LATE_ROW]), "late")
    assert [value for (value,) in collect_records(target.read(), column)] == expected


@pytest.mark.parametrize("kind", [CurrentReadings, HourlyMart])
def test_batch_rewrites_only_affected_partitions(spark, tmp_path, kind):
    target = kind(spark, str(tmp_path))
    target.apply(create_df(spark, THREE_DAYS), "history")
    files_before = set(target.read().inputFiles())
    target.apply(create_df(spark, [LATE_ROW]), "late")
    [superseded_file] = files_before - set(target.read().inputFiles())
    assert "2025-12-03" in superseded_file


def test_upsert_matches_null_keys_and_lists_superseded_folders_as_unused(
    spark, tmp_path
):
    target = VersionedTable(spark, str(tmp_path), F.col("station_id") % 2)
    target.upsert(
        create_df(spark, [snapshot(key) for key in (None, 1, 2, 3)]),
        ["station_id"],
        "a",
    )
    target.upsert(
        create_df(spark, [snapshot(key, bikes=0) for key in (None, 3)]),
        ["station_id"],
        "b",
    )
    assert collect_records(target.read(), "station_id", "bikes") == [
        (None, 0),
        (1, 5),
        (2, 5),
        (3, 0),
    ]
    assert len(target.unused_folders()) == 2
    assert not set(target.unused_folders()) & set(target.folders())


def test_delivery_batches_cover_feed_exactly_once_in_arrival_order(spark, awkward_dir):
    feed_df = read_feed(spark, awkward_dir)
    batches = [
        collect_records(batch_df, "delivered_at", "record_id")
        for _, batch_df in delivery_batches(feed_df)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == collect_records(feed_df, "delivered_at", "record_id")


def test_backfill_is_idempotent_and_preserves_unaffected_partitions(spark, tmp_path):
    backfill.build_station_days(create_df(spark, THREE_DAYS), str(tmp_path))
    unaffected_dirs = [tmp_path / f"local_date=2025-12-0{day}" for day in (2, 4)]
    mtimes_before = [get_file_mtimes(folder) for folder in unaffected_dirs]
    full_df = create_df(spark, [*THREE_DAYS, LATE_ROW])
    late_df = create_df(spark, [LATE_ROW])
    for _ in range(2):
        station_days_df = backfill.backfill_station_days(
            full_df, late_df, str(tmp_path)
        )
        actual = collect_records(
            station_days_df,
            "local_date",
            "total_observations",
            "issue_rate",
            "rewritten",
        )
        assert [row[1:] for row in actual] == [
            (1, 0, False),
            (2, 0.5, True),
            (1, 0, False),
        ]
    assert (
        all(mtimes_before)
        and [get_file_mtimes(folder) for folder in unaffected_dirs] == mtimes_before
    )


def test_deduplication_is_idempotent(spark, awkward_dir, database):
    first_pass_df = screening.dedupe_snapshots(
        read_history(spark, awkward_dir), database
    )
    second_pass_df = cleaning.dedupe_snapshots(first_pass_df.select(*RAW_COLUMNS))
    assert_same_rows(
        second_pass_df, first_pass_df.withColumn("rows_merged", F.lit(1).cast("long"))
    )


def test_trusted_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, awkward_dir, database
):
    raw_df = read_history(spark, awkward_dir)
    for _ in range(2):
        quarantined_df = screening.quarantine_snapshots(raw_df, database)
    trusted_df = spark.table(f"{database}.{screening.TRUSTED_TABLE}")
    assert not trusted_df.isEmpty() and not quarantined_df.isEmpty()
    assert_same_rows(trusted_df.unionByName(quarantined_df.drop("reasons")), raw_df)


def test_router_writes_each_full_delivery_exactly_once(spark, tmp_path):
    rows = delivered(
        {
            15: [snapshot(1), snapshot(2, bikes=-1)],
            30: [snapshot(1, 15), snapshot(2, 15, status=None)],
            45: [snapshot(1, 30), snapshot(1, 30)],
            60: [snapshot(1)],
        }
    )
    for batch_rows in (rows[:4], rows, rows):
        router = screening.DeliveryRouter(spark, str(tmp_path))
        router.admit(create_df(spark, batch_rows, FEED_ARROW_SCHEMA))
    assert_same_rows(
        router.published.read(),
        create_df(spark, [*rows[:2], rows[6]], FEED_ARROW_SCHEMA),
    )
    assert_same_rows(
        router.holding.read(), create_df(spark, rows[2:6], FEED_ARROW_SCHEMA)
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_delivery_split_across_batches_is_routed_to_one_table(
    spark, tmp_path, is_stopped
):
    rows = delivered(
        {15: [*map(snapshot, (1, 2, 3))], 30: [snapshot(1, 15), snapshot(1, 15)]}
    )
    router = screening.DeliveryRouter(spark, str(tmp_path))
    router.admit(create_df(spark, rows[::3], FEED_ARROW_SCHEMA))
    remaining_df = create_df(spark, [rows[1], rows[2], rows[4]], FEED_ARROW_SCHEMA)
    if is_stopped:
        with stop_at_commit(1, after=True):
            router.admit(remaining_df)
    assert collect_records(router.admit(remaining_df), "row_count", "action") == [
        (2, "held"),
        (3, "accepted"),
    ]
    assert_same_rows(
        router.published.read(), create_df(spark, rows[:3], FEED_ARROW_SCHEMA)
    )
    assert_same_rows(
        router.holding.read(), create_df(spark, rows[3:], FEED_ARROW_SCHEMA)
    )
