"""Discovery of dataset queries and their reference SQL.

A dataset query is a public function ``(spark, data_dir)`` in a package's ``queries`` module.
If it can be expressed in plain SQL, the package's ``sql`` folder contains a file with the
same name. The SQL is written for DuckDB and serves as an independent check.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "jobs",
    "sources",
    "functions",
    "operators",
    "plans",
    "analytics",
    "streaming",
    "models",
)


def dataset_queries() -> dict[str, Query]:
    """Return all dataset queries, keyed by name."""
    modules = [import_module(f"lexitally.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement over the dataset tables, or None if it has none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_views_file = resources.files("lexitally") / "shared_views.sql"
    return f"{shared_views_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
