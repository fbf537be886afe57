"""Hourly mart of network-wide availability, inventory and weather.

Rows are summed into five-minute bins and bins are averaged into hours, so each bin has equal weight
regardless of its row count. Duplicate rows are counted, except in ``observed_stations``. Rows with
a null bin are grouped into a single null bin and null hour.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import build_presence_bitmaps, explode_bitmaps
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.functions.columns import sum_aggregates
from dockpulse.functions.rates import percent
from dockpulse.operators.staging import HAS_USABLE_STOCK, STATE_CONDITIONS

_STATE_COLUMNS = tuple(f"{state}_stations" for state in STATE_CONDITIONS)
_STOCK_COLUMNS = ("network_available_bikes", "network_available_docks")
_WEATHER_COLUMNS = ("temperature_c", "precipitation_mm", "wind_speed_mps")
_WEATHER_PARTIAL_AGGS = {
    f"{name}_{agg_func}": f"{agg_func}({name})"
    for name in _WEATHER_COLUMNS
    for agg_func in ("sum", "count")
}
BIN_COUNTS = ("observed_stations", *_STATE_COLUMNS, *_STOCK_COLUMNS)

# Numerator of each hourly rate. The denominator is always the operational station count.
_RATE_NUMERATORS = {
    "empty_station_rate": "empty_stations",
    "full_station_rate": "full_stations",
    "availability_issue_rate": "empty_stations + full_stations",
}
HOURLY_RATES = tuple(_RATE_NUMERATORS)


def row_contributions() -> dict[str, str]:
    """Return SQL expressions for a staged row's contribution to the state and inventory totals."""
    state_exprs = [
        f"if({condition}, 1L, 0L)" for condition in STATE_CONDITIONS.values()
    ]
    stock_exprs = [
        f"if({HAS_USABLE_STOCK}, {name.removeprefix('network_')}, 0L)"
        for name in _STOCK_COLUMNS
    ]
    return dict(zip((*_STATE_COLUMNS, *_STOCK_COLUMNS), (*state_exprs, *stock_exprs)))


def bin_totals(staged: DataFrame) -> DataFrame:
    """Compute the per-bin aggregates that are additive across batches."""
    sum_exprs = {name: f"sum({sql})" for name, sql in row_contributions().items()}
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {**sum_exprs, **_WEATHER_PARTIAL_AGGS}.items()
    ]
    return staged.groupBy("time_bin").agg(*aggregates)


def _weather_means() -> list[Column]:
    return [
        F.expr(f"try_divide({name}_sum, {name}_count) AS {name}")
        for name in _WEATHER_COLUMNS
    ]


def bin_summaries(staged: DataFrame) -> DataFrame:
    """Return a batch's partial aggregates: the union of its ``bin_totals`` and presence bitmaps."""
    return bin_totals(staged).unionByName(
        build_presence_bitmaps(staged), allowMissingColumns=True
    )


def merge_bin_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries from multiple batches, deduplicating station presence within each bin."""
    return summaries.groupBy("time_bin", "station_id", "block_start").agg(
        *sum_aggregates([*_STATE_COLUMNS, *_STOCK_COLUMNS, *_WEATHER_PARTIAL_AGGS]),
        F.bit_or("seen").alias("seen"),
    )


def _bins(totals: DataFrame, bitmaps: DataFrame) -> DataFrame:
    station_count = F.count("station_id").alias("observed_stations")
    stations_per_bin = explode_bitmaps(bitmaps).groupBy("time_bin").agg(station_count)
    return (
        totals.unionByName(stations_per_bin, allowMissingColumns=True)
        .groupBy("time_bin")
        .agg(*sum_aggregates([*BIN_COUNTS, *_WEATHER_PARTIAL_AGGS]))
        .select("time_bin", *BIN_COUNTS, *_weather_means())
    )


def bins_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute the same result as ``network_bins`` from merged ``bin_summaries``."""
    totals = summaries.filter("operational_stations IS NOT NULL")
    return _bins(totals, summaries.filter("seen IS NOT NULL"))


def network_bins(staged: DataFrame) -> DataFrame:
    """Aggregate network-wide state counts, inventory and weather for each bin that has rows."""
    return _bins(bin_totals(staged), build_presence_bitmaps(staged))


def bin_station_counts(staged: DataFrame) -> DataFrame:
    """Count distinct stations and operational, closed, empty and full rows per bin."""
    return network_bins(staged).select("time_bin", "observed_stations", *_STATE_COLUMNS)


def bin_inventory(staged: DataFrame) -> DataFrame:
    """Sum available bikes and docks over each bin's valid rows, returning 0 if there are none."""
    return bin_totals(staged).select("time_bin", *_STOCK_COLUMNS)


def bin_weather(staged: DataFrame) -> DataFrame:
    """Average the weather columns per bin, including closed and invalid rows."""
    return bin_totals(staged).select("time_bin", *_weather_means())


def _local_fields(zone: str) -> dict[str, Column]:
    local_date = clock.date_of("hour_start_utc", zone)
    return {
        "hour_start_local": clock.to_local_timestamp("hour_start_utc", zone),
        "observation_date": local_date,
        "observation_hour": clock.hour_of("hour_start_utc", zone),
        "weekday_name": clock.weekday_name(local_date),
    }


def _by_hour(bins: DataFrame) -> GroupedData:
    return bins.groupBy(clock.floor_to("time_bin", HOUR).alias("hour_start_utc"))


def _means(columns: tuple[str, ...]) -> list[Column]:
    return [F.expr(f"avg({name}) AS avg_{name}") for name in columns]


def _count_means() -> list[Column]:
    return [F.expr("count(*) AS time_bins_observed"), *_means(BIN_COUNTS)]


def _rates() -> list[Column]:
    return [
        F.expr(f"try_divide(sum({numerator}), sum(operational_stations)) AS {name}")
        for name, numerator in _RATE_NUMERATORS.items()
    ]


def _with_percentages(hourly: DataFrame) -> DataFrame:
    return hourly.withColumns({f"{name}_pct": percent(name) for name in HOURLY_RATES})


def local_calendar(bins: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add each bin's UTC hour and that hour's local timestamp, date, hour and weekday."""
    bins_with_hour = bins.withColumn("hour_start_utc", clock.floor_to("time_bin", HOUR))
    return bins_with_hour.withColumns(_local_fields(zone))


def hourly_averages(bins: DataFrame) -> DataFrame:
    """Count the observed bins per hour and average each count column over them."""
    return _by_hour(bins).agg(*_count_means())


def hourly_rates(bins: DataFrame) -> DataFrame:
    """Compute the ``HOURLY_RATES`` as ratios of hourly sums, with matching percentage columns."""
    return _with_percentages(_by_hour(bins).agg(*_rates()))


def hourly_weather(bins: DataFrame) -> DataFrame:
    """Average the per-bin weather by hour. Precipitation is averaged, not summed."""
    return _by_hour(bins).agg(*_means(_WEATHER_COLUMNS))


def _with_local_calendar(hourly: DataFrame, zone: str) -> DataFrame:
    key, *measures = hourly.columns
    calendar_columns = [
        column.alias(name) for name, column in _local_fields(zone).items()
    ]
    return hourly.select(key, *calendar_columns, *measures)


def hourly_conditions(staged: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the hourly mart's calendar, rates and weather without counting distinct stations."""
    bins = bin_totals(staged).select("*", *_weather_means())
    return _with_local_calendar(
        _by_hour(bins).agg(*_rates(), *_means(_WEATHER_COLUMNS)), zone
    )


def mart_from_bins(bins: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build the hourly mart from the output of ``network_bins``.

    The mart is keyed by UTC hour, so the local hour that repeats when DST ends produces two rows.
    """
    hourly = _by_hour(bins).agg(*_count_means(), *_rates(), *_means(_WEATHER_COLUMNS))
    return _with_percentages(_with_local_calendar(hourly, zone))


def network_hourly(staged: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build the hourly mart from staged rows, with one row per UTC hour that has data."""
    return mart_from_bins(network_bins(staged), zone)
