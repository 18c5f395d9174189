"""Catalog of the named queries in all packages, with reference SQL for many of them."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that have a `queries` module, in data flow order.
PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "quality",
    "history",
    "trends",
    "networks",
    "briefs",
    "learning",
)

_ROOT = Path(__file__).parent


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module`, in definition order, excluding imports."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def list_sql_names() -> list[str]:
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that computes a query's expected result from the input tables, for tests.

    Each `{{other}}` placeholder is expanded to the statement of that name, as a subquery.
    """
    [path] = _ROOT.glob(f"*/sql/{name}.sql")
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", statement
    )
