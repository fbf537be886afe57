"""Hourly, weekly and day-over-day patterns in each station's availability issues.

The input is first aggregated to one row per station and hour or date. This bounds the size of each
station's window partition by the time range, regardless of how many snapshots the station sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.series import (
    SLICE_KEYS,
    in_own_slice,
    assign_overlapping_slices,
)
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.functions.conditions import ISSUE_STATES, occupancy
from dockpulse.functions.rates import (
    issue_rate,
    issue_rates_by_kind,
    level_of,
    percent,
    state_counts,
)
from dockpulse.operators.readings import filter_keyed_rows

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5
# Lower bound on the MAD. Without it, any change at a constant-rate station would be an outlier.
MIN_SPREAD = 0.01


def station_days(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute state counts and issue rate per local date and station from readings or keyed raw rows."""
    local_date = clock.date_of("time_bin", zone).alias("local_date")
    daily_counts = df.groupBy(local_date, "station_id").agg(
        *state_counts("_observations")
    )
    return daily_counts.withColumn("issue_rate", issue_rate("_observations"))


def rolling_issue_rate(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute each station's issue rate over the trailing ``window_hours``, per reported hour."""
    hour_start = clock.floor_to("time_bin", HOUR).alias("hour_start_utc")
    hourly_counts = readings.groupBy(*SLICE_KEYS, hour_start).agg(*state_counts())
    lookback = (window_hours - 1) * HOUR
    rolling_window = (
        Window.partitionBy(*SLICE_KEYS)
        .orderBy(F.unix_micros("hour_start_utc"))
        .rangeBetween(-lookback, 0)
    )
    # Slices ten times the window length limit the rows duplicated by the overlap to 10%.
    slice_width = 10 * window_hours * HOUR
    return (
        assign_overlapping_slices(
            hourly_counts, "hour_start_utc", back=lookback, ahead=0, width=slice_width
        )
        .select(
            *SLICE_KEYS,
            "hour_start_utc",
            F.count("*").over(rolling_window).alias("hours_present"),
            F.sum("operational").over(rolling_window).alias("operational_readings"),
            F.sum(F.col("empty") + F.col("full"))
            .over(rolling_window)
            .alias("issue_readings"),
        )
        .filter(in_own_slice("hour_start_utc", slice_width))
        .drop("slice")
        .withColumn(
            "issue_rate", F.try_divide("issue_readings", "operational_readings")
        )
    )


def station_week_profile(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute each station's issue rates and mean occupancy by local weekday and hour."""
    time_keys = {
        "weekday_name": clock.weekday_name(clock.date_of("time_bin", zone)),
        "local_hour": clock.hour_of("time_bin", zone),
    }
    return (
        readings.withColumns(time_keys)
        .groupBy("station_id", *time_keys)
        .agg(*state_counts("_readings"), F.avg(occupancy()).alias("avg_occupancy"))
        .select(
            "station_id",
            *time_keys,
            "operational_readings",
            *issue_rates_by_kind("_readings"),
            "avg_occupancy",
        )
    )


def station_hours(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute state counts per station and local hour of day, across all dates."""
    local_hour = clock.hour_of("time_bin", zone).alias("local_hour")
    return readings.groupBy("station_id", local_hour).agg(*state_counts())


def station_peak_hours(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Find the local hours when each station's empty and full rates peak; ties use the earliest."""
    rank_window = Window.partitionBy("station_id", "kind").orderBy(
        F.desc("peak_rate"), "peak_hour"
    )
    return (
        station_hours(readings, zone)
        .unpivot(
            ["station_id", "local_hour", "operational"],
            list(ISSUE_STATES),
            "kind",
            "issues",
        )
        .filter("issues > 0")
        .selectExpr(
            "station_id",
            "kind",
            "local_hour AS peak_hour",
            "operational AS operational_readings",
            "issues / operational AS peak_rate",
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .drop("place")
    )


def priority_level_changes(raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the dates when a station's priority level changed from its previous observed date."""
    daily_levels = (
        station_days(filter_keyed_rows(raw), zone)
        .withColumn("score", percent("issue_rate"))
        .withColumn("level", level_of("score"))
    )
    station_window = Window.partitionBy("station_id").orderBy("local_date")
    return daily_levels.select(
        "station_id",
        "local_date",
        F.lag("local_date").over(station_window).alias("previous_date"),
        F.lag("level").over(station_window).alias("previous_level"),
        "level",
        F.lag("score").over(station_window).alias("previous_score"),
        "score",
    ).filter("level != previous_level")


def unusual_station_days(
    readings: DataFrame, min_readings: int = 144, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return daily issue rates per station, flagging outliers relative to the station's median.

    Days with fewer than ``min_readings`` operational readings (half a day by default) are excluded.
    Spread is measured by the median absolute deviation (MAD), which is robust to outliers.
    """
    daily_rates = station_days(readings, zone).filter(
        F.col("operational_observations") >= min_readings
    )
    station_window = Window.partitionBy("station_id")
    deviation = F.abs(F.col("issue_rate") - F.col("usual_rate"))
    return (
        daily_rates.select("station_id", "local_date", "issue_rate")
        .withColumn("usual_rate", F.median("issue_rate").over(station_window))
        .withColumn(
            "spread",
            F.greatest(F.median(deviation).over(station_window), F.lit(MIN_SPREAD)),
        )
        .withColumn(
            "is_unusual", deviation * MAD_SCALE > F.col("spread") * OUTLIER_SCORE
        )
    )
