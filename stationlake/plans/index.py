"""Discover the named queries and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from stationlake import plans

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    subpackages = (
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if module.ispkg
    )
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def _with_shared_parts(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the text of ``shared_sql/<name>.sql``."""

    def expand_placeholder(match: re.Match) -> str:
        return _with_shared_parts(
            (files(plans) / "shared_sql" / f"{match[1]}.sql").read_text()
        )

    return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, sql).strip()


def plain_sql(query: Query) -> str | None:
    """Return the DuckDB reference statement over views named after the tables, or ``None`` if absent."""
    path = files(query.__module__) / f"{query.__name__}.sql"
    return _with_shared_parts(path.read_text()) if path.is_file() else None
