"""Registry of the named queries in all packages and the reference SQL that specifies their results.

A package's ``queries`` module defines its named queries: public functions that take a session and a data directory.
Its ``sql`` directory specifies the results independently, in DuckDB SQL, over views named after the input tables. A
statement may start with ``-- uses: a, b`` to declare dependencies on the results of ``a.sql`` and ``b.sql``.
"""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("trips", "weather", "demand", "fleet", "models", "plans", "streaming")
_USES_DIRECTIVE = "-- uses:"


def named_queries() -> dict[str, Query]:
    """Return all named queries, grouped by package and in definition order."""
    modules = [import_module(f"rainfare.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_specifications() -> dict[str, str]:
    """Return self-contained SQL for each named query that has a SQL specification."""
    return {
        name: build_sql_statement(name)
        for name in named_queries()
        if name in _load_sql_files()
    }


def build_sql_statement(name: str) -> str:
    """Build a statement from ``<name>.sql``, including its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        *(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        if (sql_dir := resources.files(f"rainfare.{package}") / "sql").is_dir()
        for file in sql_dir.iterdir()
    }
