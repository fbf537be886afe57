"""Named queries over a data folder. Each is a function of ``(spark, data_dir)``.

A query reads the folder's tables and delegates processing to operators and jobs. Queries that
write tables use a new destination under ``spark.checkpoint.dir``; to choose the destination, call
the job directly.

Where a result can be specified exactly, ``sql/<query>.sql`` provides DuckDB reference SQL, using
the shared definitions in ``sql/shared_terms.sql``. The tests compare the query's output against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = Path(__file__).parent / "sql"


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all public modules in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.name.startswith("_"):
            queries |= get_module_queries(
                importlib.import_module(f"{__name__}.{module_info.name}")
            )
    return queries


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to a DuckDB statement."""
    return f"{(_SQL_FOLDER / 'shared_terms.sql').read_text()}\nSELECT * FROM (\n{statement}\n)"


def sql_definition(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None. The SQL reads views named after the tables."""
    sql_path = _SQL_FOLDER / f"{name}.sql"
    return with_shared_definitions(sql_path.read_text()) if sql_path.exists() else None
