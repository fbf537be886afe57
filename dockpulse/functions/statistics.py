"""Aggregates that handle inputs on which Spark's built-ins raise or return floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName

# Means of identical doubles can differ in their last digits depending on summation order.
RELATIVE_TOLERANCE = 1e-12


def _has_variation(column: ColumnOrName) -> Column:
    max_value = F.max(column)
    min_value = F.min(column)
    return max_value - min_value > RELATIVE_TOLERANCE * F.abs(max_value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of two columns, or null if either is constant.

    The columns must be null on the same rows. Spark's ``corr`` raises in ANSI mode on a constant
    series, such as rainfall over two dry weeks.
    """
    stddev_product = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(
        _has_variation(x) & _has_variation(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
