"""Predefined queries over a directory of exported Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is never modified.
Queries that write output do so under ``out``, which defaults to a new directory in
``spark.checkpoint.dir``, and build their result from that output.

``sql/`` contains DuckDB reference implementations of many queries, which the tests compare against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

_SQL_DIR = files(__name__) / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_public = function.__module__ == module.name and not name.startswith("_")
            has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                is_public
                and has_query_params
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL for each query that has one, keyed by query name."""
    sql_files = (entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(sql_files, key=lambda entry: entry.name)
    }
