"""Catalog of the named queries over the stored tables and their equivalent SQL.

A query is a function ``query_<name>(spark, data_dir)``. If it can be expressed in plain SQL,
``sql/<name>.sql`` next to its module holds the equivalent statement in DuckDB's dialect.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import hitmill

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"
_PACKAGE_DIR = Path(hitmill.__file__).parent
_QUERY_PACKAGES = ("sources", "reports", "loads", "analytics", "models")

# Shared CTEs that any SQL file can reference by name, in addition to the stored tables.
_SHARED_RELATIONS = {
    "parsed_log": _PACKAGE_DIR / "sources" / "sql" / "parsed_log.sql",
    "page_views": _PACKAGE_DIR / "analytics" / "sql" / "page_views.sql",
}


def discover_queries() -> dict[str, Query]:
    """Return all queries over a site's logs, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"hitmill.{package}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                n.removeprefix(_PREFIX): f for n, f in members if n.startswith(_PREFIX)
            }
    return dict(sorted(queries.items()))


def get_equivalent_sql(query: Query) -> str | None:
    """Return a self-contained SQL statement equivalent to ``query``, or None if there is none."""
    name = query.__name__.removeprefix(_PREFIX)
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = [
        f"{relation} AS (\n{sql_path.read_text(encoding='utf-8')})"
        for relation, sql_path in _SHARED_RELATIONS.items()
        if re.search(rf"\b{relation}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
