"""Station state predicates and data quality rules for raw rows.

Each rule is defined once as a SQL string, shared by the catalog's staging view and the DataFrame
operators. All rules use three-valued logic: a null operand yields null unless the other operands
already determine the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.schema import (
    COUNT_COLUMNS,
    KEY_COLUMNS,
    STATUS_CLOSED,
    STATUS_OK,
    STATUSES,
    VALUE_COLUMNS,
)


def _any_column_sql(columns: tuple[str, ...], predicate: str) -> str:
    return "(" + " OR ".join(f"{name} {predicate}" for name in columns) + ")"


OPERATIONAL = f"(status = '{STATUS_OK}')"
CLOSED = f"(status = '{STATUS_CLOSED}')"
EMPTY = f"({OPERATIONAL} AND bikes = 0)"
FULL = f"({OPERATIONAL} AND capacity > 0 AND bikes >= capacity)"
ISSUE = f"({EMPTY} OR {FULL})"

MISSING_KEY = _any_column_sql(KEY_COLUMNS, "IS NULL")
MISSING_VALUE = _any_column_sql(VALUE_COLUMNS, "IS NULL")
UNEXPECTED_STATUS = f"(status NOT IN {STATUSES})"
NEGATIVE_COUNT = _any_column_sql(COUNT_COLUMNS, "< 0")
OVER_CAPACITY = "(bikes > capacity)"
INCONSISTENT_TOTAL = "(try_add(mechanical, ebike) != bikes)"
VALID = f"({OPERATIONAL} AND NOT {NEGATIVE_COUNT} AND NOT {OVER_CAPACITY})"

# Row-level data quality rules, in reporting order.
FAULT_RULES = {
    "missing_key": MISSING_KEY,
    "missing_value": MISSING_VALUE,
    "unexpected_status": UNEXPECTED_STATUS,
    "negative_count": NEGATIVE_COUNT,
    "over_capacity": OVER_CAPACITY,
    "inconsistent_total": INCONSISTENT_TOTAL,
}

# The first matching rule determines a row's state; the default is 'unknown'.
STATE_RULES = {"closed": CLOSED, "empty": EMPTY, "full": FULL, "normal": VALID}
STATES = (*STATE_RULES, "unknown")
ISSUE_STATES = ("empty", "full")


def is_operational() -> Column:
    """Check whether the station's terminal reports it as operational."""
    return F.expr(OPERATIONAL)


def is_empty() -> Column:
    """Check whether the station is operational and has no bikes available."""
    return F.expr(EMPTY)


def is_full() -> Column:
    """Check whether the station is operational with positive capacity and no free docks."""
    return F.expr(FULL)


def is_issue() -> Column:
    """Check whether the station is empty or full. The two states are mutually exclusive."""
    return F.expr(ISSUE)


def is_valid() -> Column:
    """Check for an operational station with in-range counts, ignoring bike type sum mismatches."""
    return F.expr(VALID)


def station_state() -> Column:
    """Classify a row as one of ``STATES``. The result is never null."""
    cases = " ".join(
        f"WHEN {rule} THEN '{state}'" for state, rule in STATE_RULES.items()
    )
    return F.expr(f"CASE {cases} ELSE 'unknown' END")


def occupancy() -> Column:
    """Return the fraction of docks occupied; null unless the row is valid with capacity above 0."""
    return F.expr(f"CASE WHEN {VALID} THEN try_divide(bikes, capacity) END")
