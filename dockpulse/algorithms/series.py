"""Window operations on a station's time series that avoid moving the whole series into one task.

Windows are partitioned by station and ``slice``, one UTC day by default. Bounded lookbacks and
lookaheads replicate the few rows near a slice boundary into the adjacent slice. Unbounded ones
pass only each slice's first and last row through a second window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import BIN, DAY
from dockpulse.functions.columns import floor_div

SLICE_KEYS = ("station_id", "slice")


def within_slice(time_col: str = "time_bin", *tiebreakers: str) -> WindowSpec:
    """Return a window partitioned by station and slice, ordered by time."""
    return Window.partitionBy(*SLICE_KEYS).orderBy(time_col, *tiebreakers)


def assign_time_slices(
    df: DataFrame, time_col: str = "time_bin", width: int = DAY
) -> DataFrame:
    """Add the ``slice`` that contains each row's timestamp."""
    return df.withColumn("slice", clock.period_number(time_col, width))


def assign_overlapping_slices(
    df: DataFrame,
    time_col: str = "time_bin",
    back: int = BIN,
    ahead: int = BIN,
    width: int = DAY,
) -> DataFrame:
    """Assign slices that overlap to cover each row's lookback ``back`` and lookahead ``ahead``.

    Rows near a boundary are replicated. Drop the copies with ``in_own_slice`` after the window.
    """
    micros = F.unix_micros(time_col)
    slices = F.sequence(
        floor_div(micros - ahead, width), floor_div(micros + back, width)
    )
    return df.withColumn("slice", F.explode(slices))


def in_own_slice(time_col: str = "time_bin", width: int = DAY) -> Column:
    """Return a predicate that excludes the copies made by ``assign_overlapping_slices``."""
    return F.col("slice") == clock.period_number(time_col, width)


def with_adjacent_values(series: DataFrame, column: str) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, then drop the replicated rows.

    ``series`` must come from ``assign_overlapping_slices``. The new columns hold the values of the
    station's adjacent readings if those are *consecutive* (exactly five minutes away), else null.
    """
    window = within_slice()
    previous_is_consecutive = (
        clock.elapsed(F.lag("time_bin").over(window), "time_bin") == BIN
    )
    next_is_consecutive = (
        clock.elapsed("time_bin", F.lead("time_bin").over(window)) == BIN
    )
    adjacent_values = {
        f"previous_{column}": F.when(
            previous_is_consecutive, F.lag(column).over(window)
        ),
        f"next_{column}": F.when(next_is_consecutive, F.lead(column).over(window)),
    }
    return series.withColumns(adjacent_values).filter(in_own_slice())


def with_next_row(
    df: DataFrame, time_col: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Add ``following``, the time and ``columns`` of the station's next row, regardless of gaps.

    ``df`` must have a ``slice`` and one row per station and time. ``where`` filters the result and
    may reference ``following``; non-boundary rows are filtered before the second shuffle.
    """
    where = F.lit(True) if where is None else where
    next_row = F.lead(F.struct(time_col, *columns))
    window = within_slice(time_col)
    windowed = df.withColumns(
        {
            "following": next_row.over(window),
            "is_first": F.row_number().over(window) == 1,
        }
    )
    is_boundary = F.expr("is_first OR following IS NULL")
    # A station's boundary rows share one partition; the other rows stay partitioned by slice.
    cross_slice_window = Window.partitionBy(
        "station_id", F.when(~is_boundary, F.col("slice"))
    ).orderBy(time_col)
    return (
        windowed.filter(is_boundary | where)
        .withColumn(
            "following", F.coalesce("following", next_row.over(cross_slice_window))
        )
        .filter(where)
        .drop("is_first")
    )


def find_runs(series: DataFrame, label: str, wanted: Column) -> DataFrame:
    """Find maximal runs of consecutive readings that share a label matching ``wanted``.

    ``series`` must come from ``assign_overlapping_slices``. Returns ``station_id``, ``first_bin``,
    ``last_bin``, the label, the number of ``readings``, and ``next_<label>``: the label of the
    consecutive reading after the run, if any. Only the first and last row of each run are kept
    after the first window.
    """
    next_label = f"next_{label}"
    is_run_start = F.expr(f"{label} IS DISTINCT FROM previous_{label}")
    is_run_end = F.expr(f"{label} IS DISTINCT FROM {next_label}")
    boundaries = with_adjacent_values(series, label).filter(
        wanted & (is_run_start | is_run_end)
    )
    runs = with_next_row(
        boundaries, "time_bin", next_label, where=is_run_start
    ).withColumn(
        "last",
        F.when(is_run_end, F.struct("time_bin", next_label)).otherwise(
            F.col("following")
        ),
    )
    return runs.select(
        "station_id",
        F.col("time_bin").alias("first_bin"),
        F.col("last.time_bin").alias("last_bin"),
        label,
        (floor_div(clock.elapsed("time_bin", "last.time_bin"), BIN) + 1).alias(
            "readings"
        ),
        f"last.{next_label}",
    )
