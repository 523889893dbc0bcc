"""Query discovery and lookup by name.

A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module.
If it can be expressed in SQL, the package's ``sql`` directory has a DuckDB statement of the same
name. The SQL defines the expected result, not the implementation, and tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "audits",
    "reports",
    "billing",
    "analytics",
    "matching",
    "models",
    "streaming",
)

# In a SQL file, {{name}} expands to the statement in name.sql as a subquery.
INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"cardmart.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return expanded SQL statements by name. They read views named after the input tables."""
    sql_dirs = [resources.files(f"cardmart.{package}") / "sql" for package in PACKAGES]
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }

    def expand_includes(name: str) -> str:
        return INCLUDE.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
