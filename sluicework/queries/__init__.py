"""Standard reports and jobs that run on a folder of Parquet tables.

Every public function in the submodules takes ``(spark, data_dir)`` and returns a DataFrame. All writes go to scratch
space, so the input folder is never modified. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by qualified name such as ``sales.conversion_rates``."""
    module_names = (
        module.name
        for module in iter_modules(__path__)
        if not module.name.endswith("_sql")
    )
    return {
        f"{module_name}.{name}": query
        for module_name in module_names
        for name, query in inspect.getmembers(
            import_module(f"{__name__}.{module_name}"), inspect.isfunction
        )
        if query.__module__ == f"{__name__}.{module_name}" and not name.startswith("_")
    }
