"""Helpers for comparing DataFrames with DuckDB reference results from the same files."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockpulse.queries import with_shared_definitions
from dockpulse.sources.data_folder import TABLES, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables of a data folder registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    """Run a query that uses the shared SQL definitions and return its rows as tuples."""
    result = run_sql(with_shared_definitions(query), data_dir)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sort rows deterministically and convert timestamps to timezone-naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    non_floats = [column for column in columns if not pa.types.is_floating(column.type)]
    floats = [
        column.cast(pa.float32())
        for column in columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): key for index, key in enumerate(non_floats + floats)}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and tiny floating-point errors."""
    actual, expected = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            equal = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-12, equal_nan=True
            )
        else:
            equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first: {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
