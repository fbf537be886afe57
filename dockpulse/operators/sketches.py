"""Low-cost approximate aggregates over a long history, using sketches and samples.

Sketches are built per task and then merged, so even a large group is never collected in one task.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.quantiles import histograms, quantile
from dockpulse.algorithms.skew import NUM_SALTS
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, SECOND
from dockpulse.functions.columns import sum_or_zero
from dockpulse.functions.conditions import is_issue, is_operational, occupancy
from dockpulse.operators.readings import filter_keyed_rows

# 2 ** 14 registers give a standard error of 0.8% in 8 KB.
HLL_REGISTER_BITS = 14
# A frequent-items sketch of this size has an error below 0.1% of the total row count.
TRACKED_STATIONS = 4096

_DISTINCT_COUNTS = {
    "stations": ("station_id",),
    "bins": ("time_bin",),
    "station_bins": ("station_id", "time_bin"),
}


def coverage_sketches(raw: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of stations, bins and their pairs by UTC date."""
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_REGISTER_BITS).alias(name)
        for name, columns in _DISTINCT_COUNTS.items()
    ]
    by_date = filter_keyed_rows(raw).groupBy(
        clock.date_of("time_bin").alias("observation_date")
    )
    return by_date.agg(F.count("*").alias("total_rows"), *sketches)


def _distinct_estimate(sketch_col: str) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def _coverage_estimates() -> list[Column]:
    estimates = [
        _distinct_estimate(name).alias(f"approx_{name}") for name in _DISTINCT_COUNTS
    ]
    return [sum_or_zero("total_rows").alias("total_rows"), *estimates]


def coverage_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate coverage for an inclusive date range using only ``coverage_sketches`` output."""
    in_range = sketches.filter(F.col("observation_date").between(start_date, end_date))
    return in_range.agg(*_coverage_estimates())


def coverage_by_date(sketches: DataFrame) -> DataFrame:
    """Estimate coverage per date, and add a grand total row with a null date."""
    daily = sketches.groupBy("observation_date").agg(*_coverage_estimates())
    return daily.unionByName(
        sketches.agg(*_coverage_estimates()), allowMissingColumns=True
    )


def occupancy_quantiles(raw: DataFrame) -> DataFrame:
    """Compute each station's p10, p50 and p90 occupancy over its valid rows.

    A station has about as many distinct occupancy values as docks, so an exact histogram is a
    better fit than a sketch.
    """
    occupancies = raw.select("station_id", occupancy().alias("occupancy")).dropna()
    return histograms(occupancies, ["station_id"], "occupancy").agg(
        F.sum("frequency").alias("observations"),
        *[
            quantile("occupancy", percent).alias(f"p{percent}")
            for percent in (10, 50, 90)
        ],
    )


def approx_feed_delay(feed: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate hourly percentiles of delivery delay, in seconds, to help choose a watermark."""
    delays = feed.filter("ts_utc IS NOT NULL").select(
        clock.floor_to("delivered_at", HOUR).alias("delivery_hour"),
        (clock.elapsed(clock.observed_at(), "delivered_at") / SECOND).alias("delay"),
    )
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percent / 100 for percent in percents], accuracy
    )
    return delays.groupBy("delivery_hour").agg(
        F.count("*").alias("row_count"),
        *[
            quantiles[index].alias(f"p{percent}_delay")
            for index, percent in enumerate(percents)
        ],
        F.max("delay").alias("max_delay"),
    )


def approx_chatty_stations(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: stations that account for more than ``min_share`` of all rows.

    Runs in one pass with no shuffle by key. The cutoff is 75% of ``min_share``, so sketch error can
    neither exclude a heavy hitter nor include a station below half of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = max(TRACKED_STATIONS, 16 * top_k)
    counts = raw.filter("station_id IS NOT NULL").selectExpr(
        "count(*) AS total_rows",
        f"approx_top_k(station_id, {top_k}, {max_tracked}) AS busiest",
    )
    return counts.selectExpr(
        "inline(busiest) AS (station_id, approx_rows)", "total_rows"
    ).filter(F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share))


def _population(raw: DataFrame) -> DataFrame:
    return raw.filter(F.isnotnull("station_id") & is_operational())


def sample_per_station(raw: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` operational rows per station, without replacement.

    ``raw`` needs a ``row_id`` that distinguishes duplicates; see ``snapshots.with_row_id``. Rows
    with the lowest hashes of seed and ID are selected, so sampling is uniform and deterministic
    across task retries. Spark applies the limit per task before the shuffle, but only for small
    limits, so large samples are first taken per salted station key.

    Every task sorts its rows, so write the sample of a large table in ``session.bounded_tasks``.
    """

    def limit_per_group(df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("ticket"))
        return df.withColumn("place", row_number).filter(F.col("place") <= size)

    candidates = _population(raw).withColumn(
        "ticket", F.xxhash64(F.lit(seed), "row_id")
    )
    if size > int(
        raw.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates = limit_per_group(
            candidates, "station_id", F.col("ticket") % NUM_SALTS
        )
    return limit_per_group(candidates, "station_id").drop("row_id", "ticket", "place")


def sampled_issue_rates(raw: DataFrame, sample: DataFrame) -> DataFrame:
    """Estimate each station's issue rate from ``sample``, with sample and population sizes."""
    by_station = _population(raw).groupBy("station_id")
    population_sizes = by_station.agg(F.count("*").alias("operational_observations"))
    estimates = sample.groupBy("station_id").agg(
        F.count("*").alias("sampled_rows"),
        (F.count_if(is_issue()) / F.count("*")).alias("approx_issue_rate"),
    )
    return population_sizes.join(estimates, "station_id")
