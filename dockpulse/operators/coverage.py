"""Gap detection, completeness metrics and forward filling for station snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import total, with_preceding_aggregates
from dockpulse.algorithms.presence import build_presence_bitmaps, explode_bitmaps
from dockpulse.algorithms.series import (
    SLICE_KEYS,
    assign_time_slices,
    with_next_row,
    within_slice,
)
from dockpulse.functions import clock
from dockpulse.functions.clock import BIN, BIN_MINUTES, HOUR, MINUTE
from dockpulse.functions.columns import floor_div, sum_aggregates
from dockpulse.operators.readings import (
    STATE_PRECEDENCE,
    latest_readings,
    filter_keyed_rows,
)
from dockpulse.storage.workspace import materialize

_FORWARD_FILL_COLUMNS = ("status", "bikes", "capacity")


def _find_bitmap_gaps(bitmaps: DataFrame) -> DataFrame:
    """Find gaps in each station's presence bitmaps using only the boundaries of its runs of bins.

    Runs not aligned to the five-minute grid can overlap, so a gap starts only where no run is open.
    """
    has_previous = "shiftleft(seen, 1)"
    has_next = "shiftright(seen, 1)"
    boundaries = assign_time_slices(
        explode_bitmaps(bitmaps, f"seen & ~({has_previous} & {has_next})")
    )
    run_delta = F.expr(f"bit_get({has_next}, slot) - bit_get({has_previous}, slot)")
    run_counts = boundaries.withColumn(
        "open_runs", F.sum(run_delta).over(within_slice())
    )
    time_to_next = clock.elapsed("time_bin", "following.time_bin")
    return with_next_row(
        run_counts, "time_bin", where=F.expr("open_runs = 0") & (time_to_next > BIN)
    ).select(
        "station_id",
        F.col("time_bin").alias("last_bin"),
        F.col("following.time_bin").alias("next_bin"),
        (floor_div(time_to_next, MINUTE) - BIN_MINUTES).alias("silent_minutes"),
    )


def reporting_gaps(raw: DataFrame) -> DataFrame:
    """Return each gap between a station's bins, with the number of network bins during the gap.

    ``network_bins`` is 0 when no station reported. It is derived from the global ordinals of the
    two bounding bins, which takes two lookups instead of a range join.
    """
    binned = raw.filter("tbin_utc IS NOT NULL").withColumn("time_bin", clock.time_bin())
    bitmaps = materialize(build_presence_bitmaps(binned))

    network_bins = explode_bitmaps(
        bitmaps.groupBy("block_start").agg(F.bit_or("seen").alias("seen"))
    )
    numbered = with_preceding_aggregates(
        assign_time_slices(network_bins), [], ["time_bin"], ordinal=total(F.lit(1))
    )
    ordinals = materialize(numbered.select("time_bin", "ordinal"))

    gaps = _find_bitmap_gaps(bitmaps.filter("station_id IS NOT NULL"))
    return (
        gaps.join(ordinals.toDF("last_bin", "last_ordinal"), "last_bin", "left")
        .join(ordinals.toDF("next_bin", "next_ordinal"), "next_bin", "left")
        .select(
            *gaps.columns, F.expr("next_ordinal - last_ordinal - 1 AS network_bins")
        )
    )


def bin_completeness(raw: DataFrame) -> DataFrame:
    """Compute the fraction of active stations that reported in each five-minute bin.

    A station is active from its first bin to its last. The active count is a running sum of
    openings and retirements, which avoids a cross join of stations and bins.
    """
    station_bins = explode_bitmaps(build_presence_bitmaps(filter_keyed_rows(raw)))
    report_counts = station_bins.groupBy(
        clock.next_period_number("time_bin", BIN).alias("step")
    ).agg(
        F.count_if(F.col("time_bin") == clock.floor_to("time_bin", BIN)).alias(
            "reporting"
        )
    )
    active_periods = station_bins.groupBy("station_id").agg(
        clock.next_period_number(F.min("time_bin"), BIN).alias("opens"),
        (clock.period_number(F.max("time_bin"), BIN) + 1).alias("retires"),
    )
    active_deltas = active_periods.selectExpr(
        "stack(2, opens, 1, retires, -1) AS (step, change)"
    )
    step_totals = materialize(
        report_counts.unionByName(active_deltas, allowMissingColumns=True)
        .groupBy("step")
        .agg(*sum_aggregates(["reporting", "change"]))
    )

    start, end = step_totals.agg(F.min("step"), F.max("step")).first()
    time_spine = (
        raw.sparkSession.range(start or 0, end or 0)
        .toDF("step")
        .join(step_totals, "step", "left")
        .fillna(0)
        .withColumn("time_bin", clock.period_start("step", BIN))
    )
    return with_preceding_aggregates(
        assign_time_slices(time_spine), [], ["step"], earlier=total("change")
    ).selectExpr(
        "time_bin",
        "earlier + change AS expected_stations",
        "reporting AS reporting_stations",
        "try_divide(reporting, earlier + change) AS completeness",
    )


def fill_short_gaps(raw: DataFrame, max_bins: int = 6) -> DataFrame:
    """Forward-fill each reading into at most ``max_bins`` missing bins.

    The rest of a longer gap stays unfilled, and no rows are added after a station's last reading.
    """
    # The readings are already partitioned by the join keys, so the join does not shuffle them.
    slice_window = Window.partitionBy("station_id").orderBy("slice")
    next_slice_starts = (
        assign_time_slices(filter_keyed_rows(raw))
        .groupBy(*SLICE_KEYS)
        .agg(F.lead(F.min("time_bin")).over(slice_window).alias("resumes_at"))
    )
    readings = latest_readings(raw).join(next_slice_starts, list(SLICE_KEYS), "left")
    next_bin = F.coalesce(F.lead("time_bin").over(within_slice()), "resumes_at")
    missing_bins = F.zeroifnull(floor_div(clock.elapsed("time_bin", next_bin) - 1, BIN))
    return (
        readings.withColumn("fills", F.least(missing_bins, F.lit(max_bins)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "fills")))
        .select(
            "station_id",
            clock.add_duration("time_bin", F.col("age") * BIN).alias("time_bin"),
            F.col("time_bin").alias("source_bin"),
            *_FORWARD_FILL_COLUMNS,
            F.expr("age > 0 AS is_filled"),
        )
    )


def network_state_as_of(raw: DataFrame, stale_after: int = 30 * MINUTE) -> DataFrame:
    """Return each station's last known state at every hour boundary, regardless of its age.

    Equivalent to an as-of join on observation time (bins are ignored), but without a join. An
    aggregate selects each station's latest observation as of each hour, which is then repeated
    hourly until the next observation or the end of the data.
    """
    observations = raw.filter("station_id IS NOT NULL AND ts_utc IS NOT NULL")
    max_hour = observations.agg(
        clock.period_number(F.max(clock.observed_at()), HOUR)
    ).scalar()
    effective_from = clock.period_start(
        clock.next_period_number(clock.observed_at(), HOUR), HOUR
    )
    latest_per_hour = (
        observations.groupBy(effective_from.alias("known_from"), "station_id")
        .agg(F.max(F.struct(*STATE_PRECEDENCE)).alias("newest"))
        .select("station_id", "known_from", "newest.*")
    )
    intervals = with_next_row(
        assign_time_slices(latest_per_hour, "known_from"), "known_from"
    ).withColumns(
        {
            "first": clock.period_number("known_from", HOUR),
            "last": F.coalesce(
                clock.period_number("following.known_from", HOUR) - 1, max_hour
            ),
        }
    )
    as_of = clock.period_start("hour", HOUR)
    return (
        intervals.filter("first <= last")
        .withColumn("hour", F.explode(F.sequence("first", "last")))
        .select(
            "station_id",
            as_of.alias("as_of"),
            clock.observed_at().alias("observed_at"),
            *_FORWARD_FILL_COLUMNS,
            (clock.elapsed(clock.observed_at(), as_of) > stale_after).alias("is_stale"),
        )
    )
