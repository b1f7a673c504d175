"""Entry points for all jobs and reports.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a
DataFrame. Queries that write data also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB reference implementations of
most queries, and the tests compare their results with Spark's.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the named query has a SQL reference implementation."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a statement from ``sql``, recursively expanding each ``{{other}}`` into a subquery."""
    template = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
