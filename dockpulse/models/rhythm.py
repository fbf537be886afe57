"""Seasonal baselines per station, local hour and day type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE

# Level -> (grouping keys, prior weight), from coarsest to finest. The previous level's estimate
# counts as that many readings, so sparse groups shrink toward the coarser mean.
_LEVELS = {
    "station": (("station_id",), 0),
    "hour": (("station_id", "local_hour"), 2),
    "day_type": (("station_id", "local_hour", "is_weekend"), 24),
}


def evidence(measures: Sequence[str], is_training: Column) -> list[Column]:
    """Build the hourly sums and counts over training rows that ``add_seasonal_baselines`` needs."""
    training_values = {
        name: F.when(is_training, F.col(name).cast("double")) for name in measures
    }
    return [
        agg_func(value).alias(f"{name}_{stat}")
        for name, value in training_values.items()
        for stat, agg_func in (("sum", F.sum), ("count", F.count))
    ]


def add_seasonal_baselines(
    hourly_stats: DataFrame, measures: Sequence[str], zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add ``usual_<measure>`` to ``evidence`` aggregates per ``station_id`` and ``hour_start_utc``.

    The baseline is the station's smoothed mean for that local hour and day type, or null without
    data. Each hour's own readings are excluded to prevent target leakage, so a model sees the same
    kind of estimate in training as at prediction time and does not overweight it.
    """
    stat_cols = [f"{name}_{stat}" for name in measures for stat in ("sum", "count")]
    hourly_stats = hourly_stats.fillna(0, stat_cols).withColumns(
        {
            "local_hour": clock.hour_of("hour_start_utc", zone),
            "is_weekend": clock.is_weekend("hour_start_utc", zone),
        }
    )
    finest_keys, _ = _LEVELS["day_type"]
    totals = hourly_stats.groupBy(*finest_keys).agg(
        *[
            F.sum(F.sum(stat_col))
            .over(Window.partitionBy(*keys))
            .alias(f"{level}_{stat_col}")
            for level, (keys, _) in _LEVELS.items()
            for stat_col in stat_cols
        ]
    )

    def estimate_baseline(name: str) -> Column:
        estimate = F.lit(0.0)
        for level, (_, weight) in _LEVELS.items():
            others_sum = F.expr(f"{level}_{name}_sum - {name}_sum")
            others_count = F.expr(f"{level}_{name}_count - {name}_count")
            estimate = F.try_divide(
                others_sum + estimate * weight, others_count + weight
            )
        return estimate.alias(f"usual_{name}")

    return hourly_stats.join(totals, list(finest_keys)).select(
        *hourly_stats.columns, *map(estimate_baseline, measures)
    )
