"""Effect of weather on issue probability, controlling for each station's daily seasonality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.columns import all_of, is_finite, sum_or_zero
from dockpulse.functions.conditions import ISSUE, is_operational
from dockpulse.functions.statistics import RELATIVE_TOLERANCE
from dockpulse.models.least_squares import column_pairs, symmetric_matrix
from dockpulse.schema import WEATHER_COLUMNS
from dockpulse.storage.catalog import create_report_df

FACTORS = ("temperature", "precipitation", "wind")

# Factors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


def _solve_slopes(moments: np.ndarray, magnitudes: np.ndarray) -> list[float | None]:
    """Solve the normal equations, returning all nulls if any factor is constant or collinear."""
    xtx, xty = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.abs(np.diag(xtx)))
    if (scale > RELATIVE_TOLERANCE * magnitudes).all():
        correlations = xtx / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlations)[0] > _COLLINEARITY_TOLERANCE:
            return (np.linalg.solve(correlations, xty / scale) / scale).tolist()
    return [None] * len(xty)


def weather_effect_model(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Fit a least-squares slope for each factor, with fixed effects per station and local hour.

    The fixed effects are never estimated. Centring within each station and hour removes them
    (Frisch-Waugh-Lovell), so the groups' co-moments sum to a single 3x3 system.
    """
    columns = (*WEATHER_COLUMNS, "issue")
    pairs = {f"{a}_by_{b}": (a, b) for a, b in column_pairs(columns)}
    groups = (
        readings.filter(
            is_operational() & all_of(is_finite(name) for name in WEATHER_COLUMNS)
        )
        .withColumn("issue", F.expr(f"if({ISSUE}, 1D, 0D)"))
        .groupBy("station_id", clock.hour_of("time_bin", zone))
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(name).alias(name) for name in WEATHER_COLUMNS],
            *[F.covar_pop(a, b).alias(pair) for pair, (a, b) in pairs.items()],
        )
    )
    reading_count, upper_triangle, sums_of_squares = groups.agg(
        sum_or_zero("readings"),
        F.array(*[F.expr(f"sum(readings * {pair})") for pair in pairs]),
        F.array(
            *[
                sum_or_zero(F.expr(f"readings * {name} * {name}"))
                for name in WEATHER_COLUMNS
            ]
        ),
    ).first()
    slopes = _solve_slopes(
        symmetric_matrix(upper_triangle, len(columns)), np.sqrt(sums_of_squares)
    )
    return create_report_df(
        readings.sparkSession,
        [(factor, reading_count, slope) for factor, slope in zip(FACTORS, slopes)],
        "factor string, readings bigint, coefficient double",
    )
