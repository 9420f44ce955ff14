"""Registry of named queries, with reference SQL for most of them.

The SQL targets DuckDB and favors clarity over scalability. It documents each query's expected result, and the tests
validate the Spark output against it. A statement declares its shared CTEs on the first line as ``-- uses: a, b``; the
body of each CTE is stored in ``sql/steps``.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import (
    analysis,
    curation,
    dashboard,
    intake,
    itemized,
    predictions,
    reports,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    intake,
    curation,
    store,
    reports,
    dashboard,
    analysis,
    itemized,
    streams,
    predictions,
)

_SQL = resources.files(__package__) / "sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load each available reference statement with its CTEs. The SQL expects views named after the input tables."""
    files = {name: _SQL / f"{name}.sql" for name in discover_queries()}
    return {
        name: _prepend_ctes(file.read_text(encoding="utf-8"))
        for name, file in files.items()
        if file.is_file()
    }


def _prepend_ctes(statement: str) -> str:
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        uses_match = re.match(r"-- uses: (.+)", sql)
        for name in uses_match[1].split(", ") if uses_match else []:
            cte_sql = (_SQL / "steps" / f"{name}.sql").read_text(encoding="utf-8")
            resolve_dependencies(cte_sql)
            ctes.setdefault(name, cte_sql)

    resolve_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
