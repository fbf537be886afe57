"""Exact quantiles of low-cardinality values, such as durations in bins or fractions of docks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def histograms(df: DataFrame, keys: Sequence[str], value_col: str) -> GroupedData:
    """Return the ``frequency`` of each distinct value, grouped by ``keys`` for aggregation.

    Counts are partially aggregated in each task, so only distinct values are shuffled and sorted.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "rows_up_to": F.sum("frequency").over(cumulative_window),
        "rows_in_group": F.sum("frequency").over(group_window),
    }
    return counts.withColumns(totals).groupBy(*keys)


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate over ``histograms`` for the nearest-rank percentile ``percent`` (0-100)."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE rows_up_to * 100 >= rows_in_group * {percent})"
    )
