"""Station state counts and the rates, scores and priority levels derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName, as_column
from dockpulse.functions.conditions import EMPTY, FULL, ISSUE_STATES, OPERATIONAL

# Rebalancing priority levels, and the minimum scores for HIGH and MEDIUM.
HIGH, MEDIUM, LOW, NO_DATA = LEVELS = ("HIGH", "MEDIUM", "LOW", "NO_OPERATIONAL_DATA")
HIGH_SCORE = 10
MEDIUM_SCORE = 5

STATE_COUNTS = ("total", "operational", "empty", "full")


def state_counts(suffix: str = "") -> list[Column]:
    """Build the ``STATE_COUNTS`` aggregates for raw rows or readings, aliased with ``suffix``."""
    count_exprs = (
        "count(*)",
        f"count_if({OPERATIONAL})",
        f"count_if({EMPTY})",
        f"count_if({FULL})",
    )
    return [
        F.expr(f"{expr} AS {name}{suffix}")
        for name, expr in zip(STATE_COUNTS, count_exprs)
    ]


def issue_rate(suffix: str = "") -> Column:
    """Compute (empty + full) / operational from ``state_counts``; null if operational is 0."""
    return F.expr(f"try_divide(empty{suffix} + full{suffix}, operational{suffix})")


def issue_rates_by_kind(suffix: str = "") -> list[Column]:
    """Return ``empty_rate`` and ``full_rate``, the two components of ``issue_rate``."""
    return [
        F.expr(f"try_divide({state}{suffix}, operational{suffix}) AS {state}_rate")
        for state in ISSUE_STATES
    ]


def percent(rate: ColumnOrName) -> Column:
    """Convert a rate to a percentage rounded to two decimal places.

    Spark's ``round(x, 2)`` rounds the decimal representation of ``x``. Scaling first rounds its
    binary value, as SQL warehouses do. The difference can change the priority level at a threshold.
    """
    return F.round(as_column(rate) * 100 * 100) / 100


def level_of(
    score: ColumnOrName, high: float = HIGH_SCORE, medium: float = MEDIUM_SCORE
) -> Column:
    """Map a score to a priority level. A null score means the station was never operational."""
    score = as_column(score)
    return (
        F.when(score.isNull(), NO_DATA)
        .when(score >= high, HIGH)
        .when(score >= medium, MEDIUM)
        .otherwise(LOW)
    )
