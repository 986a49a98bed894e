"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new directory under
``spark.checkpoint.dir``; the functions in :mod:`spanmill.jobs` and :mod:`spanmill.streaming` do the same work with
caller-supplied paths. The ``*_sql`` modules provide equivalent queries in DuckDB SQL.
"""

import importlib
import inspect
from collections.abc import Callable

AREAS = (
    "cleaning",
    "concepts",
    "datasets",
    "evaluation",
    "dictionary",
    "feed",
    "models",
)


def get_all_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query(name: str) -> Callable:
    """Look up a query function by name, raising ``ValueError`` if it does not exist."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the queries are {', '.join(queries)}"
        )
    return queries[name]
