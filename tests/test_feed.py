"""Example-based tests for resent delivery detection and feed revisions to historical data."""

from dockpulse.operators import feed
from dockpulse.plans.incremental import CurrentReadings
from tests.rows import (
    FEED_ARROW_SCHEMA,
    delivered,
    create_df,
    collect_records,
    snapshot,
)


def test_delivery_is_flagged_as_resent_when_quarter_of_rows_already_seen(spark):
    row_1 = snapshot(1, mechanical=None, ebike=5)
    row_2 = snapshot(2)
    deliveries = {
        15: [row_1, row_2],
        30: [row_2, row_1],
        45: [{**row_1, "mechanical": 5, "ebike": None}],
        60: [row_1, *map(snapshot, (3, 4, 5))],
        75: [row_1, *map(snapshot, (6, 7, 8, 9))],
    }
    resent_df = feed.resent_deliveries(
        create_df(spark, delivered(deliveries), FEED_ARROW_SCHEMA)
    )
    assert collect_records(resent_df, "delivery_id", "row_count", "resent_rows") == [
        (1, 2, 2),
        (3, 4, 1),
    ]


def test_each_feed_bin_has_one_revision_outcome(spark):
    history_rows = [snapshot(station_id) for station_id in range(1, 7)]
    feed_rows = [
        snapshot(0),
        snapshot(1, second=20),
        snapshot(2, bikes=0, second=5),
        snapshot(3, bikes=0, ts_utc=None),
        snapshot(4, bikes=4),
        snapshot(5, bikes=0, second=20),
    ]
    revisions_df = feed.feed_revisions(
        create_df(spark, history_rows),
        create_df(spark, delivered({15: feed_rows}), FEED_ARROW_SCHEMA),
    )
    assert collect_records(revisions_df, *revisions_df.columns[1:]) == [(1, 1, 2, 2, 1)]


def test_duplicates_within_first_delivery_are_not_flagged_as_resent(spark):
    rows = delivered(
        {15: [snapshot(1), snapshot(1), snapshot(2)], 30: [snapshot(1)] * 2}
    )
    resent_df = feed.resent_deliveries(create_df(spark, rows, FEED_ARROW_SCHEMA))
    assert collect_records(resent_df, "delivery_id", "resent_rows") == [(1, 2)]


def test_revision_counts_match_upsert_changes(spark, tmp_path):
    history_df = create_df(spark, [snapshot(1), snapshot(2)])
    same_timestamp_rows = [
        snapshot(key, 0, bikes)
        for key, bikes in ((1, 5), (1, 0), (2, 9), (2, 5), (3, 5))
    ]
    feed_df = create_df(spark, delivered({15: same_timestamp_rows}), FEED_ARROW_SCHEMA)
    target = CurrentReadings(spark, str(tmp_path))
    target.apply(history_df, "history")
    target.apply(feed_df, "feed")
    assert collect_records(target.read(), "station_id", "bikes") == [
        (1, 0),
        (2, 5),
        (3, 5),
    ]
    columns = ("new_bins", "confirmed_bins", "corrected_bins", "state_changes")
    assert collect_records(feed.feed_revisions(history_df, feed_df), *columns) == [
        (1, 1, 1, 1)
    ]
