"""Performance tests for shuffle volume, rows per task and result size sent to the driver."""

import uuid

import pytest
from pyspark.sql import functions as F

from dockpulse.functions.clock import BIN, NANOS_PER_MICRO
from dockpulse.plans import screening
from dockpulse.queries import all_queries
from dockpulse.schema import RAW_SCHEMA
from dockpulse.sources.data_folder import HISTORY, read_history, table_path
from dockpulse.sources.raw_table import load_raw_table
from tests.rows import (
    delivered,
    collect_records,
    snapshot,
    make_valid_rows,
    write_data_folder,
)

STATIONS, BINS = 20, 1920
READINGS = STATIONS * BINS


def counter(spark, name):
    """Return the current value of a cumulative executor metric."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    return (
        metrics.getSourcesByName("executor")
        .head()
        .metricRegistry()
        .counter(name)
        .getCount()
    )


def run_with_shuffle_count(spark, query_name, data_dir):
    baseline = counter(spark, "shuffleRecordsWritten")
    rows = collect_records(all_queries()[query_name](spark, data_dir))
    return rows, counter(spark, "shuffleRecordsWritten") - baseline


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory):
    """Write synthetic data with one correction adding rain per station every four hours."""
    rows = make_valid_rows(STATIONS, BINS)
    corrections = [
        {**row, "ts_utc": row["ts_utc"] + 1, "precip_mm": 1.0} for row in rows[::48]
    ]
    feed_rows = delivered(
        {
            5 * BINS + offset: [snapshot(1, 5 * offset, second=30)]
            for offset in (1, 2, 3)
        }
    )
    return write_data_folder(
        tmp_path_factory.mktemp("corrected"), rows + corrections, feed_rows
    )


def test_upsert_shuffles_only_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(spark, "upsert_feed", corrected_dir)
    assert len(rows) == READINGS
    assert sum(row["precip_mm"] for row in rows) == READINGS / 48
    assert sum(row["record_id"] is not None for row in rows) == 3
    assert shuffle_records < READINGS / 5


def test_weather_model_shuffles_only_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(
        spark, "weather_effect_model", corrected_dir
    )
    assert [row["readings"] for row in rows] == [READINGS] * 3
    assert shuffle_records < READINGS / 5


def test_deduplication_shuffles_only_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(
        spark, "dedupe_snapshots", corrected_dir
    )
    assert len(rows) == READINGS
    assert {(row["rows_merged"], row["precip_mm"]) for row in rows} == {
        (1, 0.0),
        (2, 1.0),
    }
    assert shuffle_records < READINGS / 5


def test_build_counts_only_candidate_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(spark, "batch_build", corrected_dir)
    assert rows[-1] == {"step": "checks", "action": "failed", "row_count": 1}
    assert shuffle_records < READINGS / 2


def make_panel_df(spark, num_stations, num_bins, step=1):
    """Generate snapshots of empty, widely spaced stations every ``step`` bins, in 8 partitions."""
    offset_nanos = F.expr(f"id div {num_stations}") * (step * BIN * NANOS_PER_MICRO)
    overrides = {
        "station_id": F.col("id") % num_stations,
        "lon": F.col("id") % num_stations / 10,
        **{
            time_col: F.col(time_col) + offset_nanos
            for time_col in ("ts_utc", "tbin_utc")
        },
    }
    ids_df = spark.range(num_stations * num_bins, numPartitions=8)
    template_row = snapshot(bikes=0)
    defaults = {
        field.name: F.lit(template_row[field.name]).cast(field.dataType)
        for field in RAW_SCHEMA
    }
    return ids_df.withColumns(defaults).withColumns(overrides).drop("id")


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory):
    """Write four million rows that compress into small files."""
    data_dir = str(tmp_path_factory.mktemp("long"))
    make_panel_df(spark, 200, 20_000).write.parquet(table_path(data_dir, HISTORY))
    return data_dir


def test_load_limits_rows_sorted_per_task(spark, long_dir, database):
    conf_before = spark.conf.getAll
    load_result = load_raw_table(
        spark, table_path(long_dir, HISTORY), f"{database}.raw"
    )
    rows_per_file_df = (
        spark.table(load_result.table).groupBy("_metadata.file_name").count()
    )
    assert load_result.row_count == 4_000_000
    assert max(collect_records(rows_per_file_df, "count")) <= (1_000_000,)
    assert spark.conf.getAll == conf_before


@pytest.fixture(scope="module")
def growing_dirs(spark, tmp_path_factory):
    """Return synthetic data directories keyed by station count, each with 16 time-ordered bins."""
    high_entropy_columns = {
        "station_id": F.xxhash64("station_id"),
        "lat": F.sin("station_id"),
        "lon": F.cos("station_id"),
        "name": F.hex(F.xxhash64("station_id")),
    }
    data_dirs = {
        num_stations: str(tmp_path_factory.mktemp("growing"))
        for num_stations in (2500, 25_000)
    }
    for num_stations, data_dir in data_dirs.items():
        df = make_panel_df(spark, num_stations, 16).withColumn(
            "bikes", F.expr("mechanical + ebike")
        )
        df.withColumns(high_entropy_columns).coalesce(1).write.parquet(
            table_path(data_dir, HISTORY)
        )
    return data_dirs


@pytest.mark.parametrize(
    "job, table",
    [
        (screening.dedupe_snapshots, screening.DEDUPED_TABLE),
        (screening.quarantine_snapshots, screening.TRUSTED_TABLE),
    ],
)
def test_screened_table_size_scales_linearly_with_stations(
    spark, growing_dirs, database, job, table
):
    sizes = []
    for num_stations, data_dir in growing_dirs.items():
        job(read_history(spark, data_dir), database)
        stored_df = spark.table(f"{database}.{table}")
        assert stored_df.count() == num_stations * 16
        files_df = stored_df.select(
            "_metadata.file_name", "_metadata.file_size"
        ).distinct()
        sizes.append(files_df.agg(F.sum("file_size")).first()[0])
    assert sizes[1] < 11 * sizes[0]


def test_deduplication_limits_rows_sorted_per_task(spark, long_dir, database):
    conf_before = spark.conf.getAll
    deduped_df = screening.dedupe_snapshots(read_history(spark, long_dir), database)
    rows_per_file_df = deduped_df.groupBy("_metadata.file_name").count()
    assert deduped_df.count() == 4_000_000
    assert max(collect_records(rows_per_file_df, "count")) <= (1_000_000,)
    assert spark.conf.getAll == conf_before


def test_weather_bands_shuffle_only_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(
        spark, "weather_bands", corrected_dir
    )
    wet_count = READINGS / 48
    assert {row["rain"]: row["readings"] for row in rows} == {
        "light": wet_count,
        "dry": READINGS - wet_count,
    }
    assert shuffle_records < READINGS / 5


def test_rain_effect_shuffles_only_duplicate_keys(spark, corrected_dir):
    rows, shuffle_records = run_with_shuffle_count(
        spark, "station_rain_effect", corrected_dir
    )
    assert [row["wet_readings"] for row in rows] == [BINS / 48] * STATIONS
    assert shuffle_records < READINGS / 5


def test_sampling_uses_at_least_one_task_per_million_rows(spark, long_dir):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rates_df = all_queries()["sampled_issue_rates"](spark, long_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 4
    assert (
        collect_records(rates_df, "operational_observations", "sampled_rows")
        == [(20_000, 1000)] * 200
    )


def test_outages_are_linked_without_collecting_to_driver(spark, tmp_path):
    make_panel_df(spark, 100, 600, step=12).write.parquet(
        table_path(str(tmp_path), HISTORY)
    )
    baseline = counter(spark, "resultSize")
    assert all_queries()["outage_spread_events"](spark, str(tmp_path)).count() == 60_000
    assert counter(spark, "resultSize") - baseline < 1_000_000
