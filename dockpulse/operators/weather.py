"""Availability by weather condition, using the measurements recorded with each reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.columns import is_finite
from dockpulse.functions.conditions import is_issue, is_operational
from dockpulse.functions.rates import issue_rates_by_kind, state_counts

BAND_DEGREES = 5
HEAVY_RAIN_MM = 2.5


def weather_bands(readings: DataFrame) -> DataFrame:
    """Compute empty and full rates of operational readings by temperature and rain intensity."""
    temperature = F.col("temp_C")
    precipitation = F.col("precip_mm")
    temperature_band = F.try_multiply(
        F.floor(temperature / BAND_DEGREES), F.lit(BAND_DEGREES)
    )
    rain_intensity = (
        F.when(precipitation == 0, "dry")
        .when((precipitation > 0) & (precipitation < HEAVY_RAIN_MM), "light")
        .when((precipitation > 0) & is_finite(precipitation), "heavy")
        .otherwise("unknown")
    )
    bands = {
        "temperature_from": F.when(is_finite(temperature), temperature_band),
        "rain": rain_intensity,
    }
    return (
        readings.filter(is_operational())
        .withColumns(bands)
        .groupBy(*bands)
        .agg(*state_counts())
        .select(*bands, F.col("operational").alias("readings"), *issue_rates_by_kind())
    )


def station_rain_effect(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compare each station's issue rates in wet and dry weather, matched by hour of day.

    Hourly dry rates are weighted by the number of wet readings to control for time of day, so that
    a wet rush hour is not compared with a dry night.
    """
    precipitation = F.col("precip_mm")
    is_wet = precipitation > 0
    is_dry = precipitation == 0
    hourly_counts = (
        readings.filter(is_operational() & is_finite(precipitation))
        .groupBy("station_id", clock.hour_of("time_bin", zone))
        .agg(
            F.count_if(is_wet).alias("wet"),
            F.count_if(is_wet & is_issue()).alias("wet_issues"),
            F.count_if(is_dry).alias("dry"),
            F.count_if(is_dry & is_issue()).alias("dry_issues"),
        )
    )
    return (
        hourly_counts.filter("wet > 0 AND dry > 0")
        .groupBy("station_id")
        .agg(
            F.expr("count(*) AS matched_hours"),
            F.expr("sum(wet) AS wet_readings"),
            F.expr("sum(wet_issues) / sum(wet) AS wet_issue_rate"),
            F.expr("sum(dry_issues / dry * wet) / sum(wet) AS dry_issue_rate"),
        )
    )
