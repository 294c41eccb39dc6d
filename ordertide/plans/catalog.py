"""Discover the named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans import (
    analytics,
    audits,
    dashboard,
    layers,
    learning,
    live,
    maintenance,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__package__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            dashboard,
            maintenance,
            audits,
            live,
            analytics,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Load DuckDB SQL over the data directory's tables for each query that has an exact expected result."""
    sql_files = (entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql"))
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), _expand_sql_parts(entry.read_text()))
            for entry in sql_files
        )
    )


def _expand_sql_parts(statement: str) -> str:
    """Recursively replace each `${name}` with the shared CTEs in `sql/parts/name.sql`."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_parts(
            (_SQL_DIR / "parts" / f"{match[1]}.sql").read_text().strip()
        ),
        statement,
    )
