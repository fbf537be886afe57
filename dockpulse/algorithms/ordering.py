"""Ranks and cumulative aggregates over sequences too large for a single task.

Rows are range-partitioned into ordered slices. A window runs within each slice, and its result is
combined with an offset computed from one summary row per preceding slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName
from dockpulse.storage.workspace import materialize


class CumulativeAggregate(NamedTuple):
    """An aggregate of ``value`` and a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> CumulativeAggregate:
    """Return a cumulative sum that is 0 when there are no rows."""
    return CumulativeAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def cumulative_max(value: ColumnOrName) -> CumulativeAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return CumulativeAggregate(value, F.max, F.greatest)


def cumulative_min(value: ColumnOrName) -> CumulativeAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return CumulativeAggregate(value, F.min, F.least)


def assign_range_slices(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition id as ``slice``.

    Spark samples the data to pick the boundaries, so the result is materialized to keep them fixed.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: CumulativeAggregate
) -> DataFrame:
    """Add each aggregate, computed over all preceding rows in ``order`` with the same ``keys``.

    ``rows`` must have non-null keys and a ``slice`` column that is non-decreasing in ``order``. It
    is read twice, so it should be materialized or cheap to recompute.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(*frame)
    )
    preceding_slices = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*frame)

    summaries = rows.groupBy(*keys, "slice").agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()]
    )
    slice_offsets = summaries.withColumns(
        {
            name: spec.aggregate(name).over(preceding_slices)
            for name, spec in aggregates.items()
        }
    )
    return rows.join(slice_offsets, [*keys, "slice"], "left").withColumns(
        {
            name: spec.combine(
                F.col(name), spec.aggregate(spec.value).over(preceding_rows)
            )
            for name, spec in aggregates.items()
        }
    )


def with_global_rank(
    rows: DataFrame, order: Sequence[ColumnOrName], **aggregates: CumulativeAggregate
) -> DataFrame:
    """Add a 1-based ``rank`` and any aggregates over preceding rows. ``order`` must have no ties."""
    ranked = with_preceding_aggregates(
        assign_range_slices(rows, order), [], order, rank=total(F.lit(1)), **aggregates
    )
    return ranked.withColumn("rank", F.col("rank") + 1).drop("slice")
