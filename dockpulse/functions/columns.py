"""Helpers for composing column expressions and DataFrames."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using three-valued logic."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, using three-valued logic."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def sum_aggregates(names: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division. ``/`` would cast to double and lose precision."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column) < float("inf")


def hash_bucket(column: ColumnOrName, buckets: int) -> Column:
    """Return a deterministic, uniformly distributed bucket id from 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def unpivot_columns(
    label_col: str, value_col: str, columns: Mapping[str, ColumnOrName]
) -> Column:
    """Unpivot each row into one (``label_col``, ``value_col``) row per entry of ``columns``."""
    entries = [
        F.struct(F.lit(name).alias(label_col), as_column(column).alias(value_col))
        for name, column in columns.items()
    ]
    return F.inline(F.array(*entries))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
