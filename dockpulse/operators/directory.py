"""Station directory: current locations, attribute history and canonical names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import total, with_preceding_aggregates
from dockpulse.algorithms.series import SLICE_KEYS, with_next_row, within_slice
from dockpulse.functions.columns import all_of, sum_aggregates
from dockpulse.functions.geo import has_coordinates, to_cartesian
from dockpulse.functions.rates import (
    STATE_COUNTS,
    issue_rate,
    level_of,
    percent,
    state_counts,
)
from dockpulse.operators.readings import NAME_PRECEDENCE, latest_readings
from dockpulse.operators.staging import standardize_columns
from dockpulse.storage.workspace import materialize

_ATTRIBUTE_COLUMNS = ("station_name", "latitude", "longitude", "capacity")


def locate_stations(raw: DataFrame) -> DataFrame:
    """Materialize each station's latest valid coordinates, dropping stations that have none.

    Returns ``lat``, ``lon`` and ``spot``. The same scan computes the state counts and priority
    ``level`` over all of the station's rows, matching the station mart.
    """
    location_counts = (
        raw.filter("station_id IS NOT NULL")
        .groupBy("station_id", "lat", "lon")
        .agg(F.max("ts_utc").alias("ts_utc"), *state_counts())
    )
    latest_position = F.max(F.when(has_coordinates(), F.struct("ts_utc", "lat", "lon")))
    return materialize(
        location_counts.groupBy("station_id")
        .agg(latest_position.alias("position"), *sum_aggregates(STATE_COUNTS))
        .filter("position IS NOT NULL")
        .select(
            "station_id",
            "position.lat",
            "position.lon",
            to_cartesian("position.lat", "position.lon").alias("spot"),
            *STATE_COUNTS,
            level_of(percent(issue_rate())).alias("level"),
        )
    )


def _find_attribute_runs(attributes: DataFrame) -> DataFrame:
    """Return the first row and ``readings`` count of each run of equal ``description`` per slice."""
    window = within_slice()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "place": F.row_number().over(window),
        "end_place": F.count("*").over(unbounded_window) + 1,
        "before": F.lag("description").over(window),
    }
    next_run_start = F.coalesce(F.lead("place").over(window), "end_place")
    return (
        attributes.withColumns(window_columns)
        .filter("description IS DISTINCT FROM before")
        .withColumn("readings", next_run_start - F.col("place"))
    )


def station_attribute_history(raw: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each station's name, coordinates and capacity.

    Readings with a null attribute are ignored. A gap does not start a new version, but reverting to
    earlier values does. ``valid_to`` is the start of the next version, or null for the current one.
    """
    readings = standardize_columns(latest_readings(raw, NAME_PRECEDENCE))
    attributes = readings.filter(
        all_of(F.isnotnull(name) for name in _ATTRIBUTE_COLUMNS)
    ).select(
        *SLICE_KEYS, "time_bin", F.struct(*_ATTRIBUTE_COLUMNS).alias("description")
    )
    runs = materialize(
        with_next_row(
            _find_attribute_runs(attributes), "time_bin", "description"
        ).selectExpr(
            *SLICE_KEYS,
            "time_bin",
            "description",
            "readings",
            "if(description != following.description, following.time_bin, NULL) AS valid_to",
        )
    )
    closed_version_count = total(F.isnotnull("valid_to").cast("long"))
    return (
        with_preceding_aggregates(
            runs, ["station_id"], ["time_bin"], ended=closed_version_count
        )
        .groupBy("station_id", F.expr("ended + 1 AS version"), "description")
        .agg(
            F.min("time_bin").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("readings").alias("readings"),
        )
        .select(
            "station_id",
            "version",
            "description.*",
            "valid_from",
            "valid_to",
            "readings",
        )
    )


def canonical_station_names(raw: DataFrame) -> DataFrame:
    """Return each named station's latest name in its most frequent spelling.

    Terminals report names with varying case, padding and Unicode form. ``spellings`` counts all
    variants, while ``names`` counts distinct names after normalization. Blank names are excluded,
    and ties resolve to the lexicographically greatest value.
    """
    spellings = (
        raw.filter("station_id IS NOT NULL AND trim(name) != ''")
        .groupBy("station_id", "name")
        .agg(F.count("*").alias("uses"), F.max("ts_utc").alias("last_used"))
    )
    names = spellings.groupBy(
        "station_id", F.collate(F.trim("name"), "UNICODE_CI")
    ).agg(
        F.max(F.struct("last_used", "name")).alias("recency"),
        F.trim(F.max(F.struct("uses", "name"))["name"]).alias("usual_spelling"),
        F.count("*").alias("spellings"),
    )
    return names.groupBy("station_id").agg(
        F.max_by("usual_spelling", "recency").alias("station_name"),
        F.count("*").alias("names"),
        F.sum("spellings").alias("spellings"),
    )
