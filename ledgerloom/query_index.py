"""Index of the built-in queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. If its
result can be expressed in plain SQL, the package's ``sql`` folder holds the equivalent statement in
DuckDB's dialect. The tests compare each query against its reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

type Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "coverage",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name and ordered by package."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"ledgerloom.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def load_query_sql(query: Query, suffix: str = "") -> str | None:
    """Load the query's reference SQL, or return None if it has none.

    A ``$name`` placeholder expands to ``name.sql`` from the same folder or the shared ``sql`` folder.
    For queries that assign arbitrary ids, the ``_without_ids`` suffix covers the remaining columns.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}{suffix}.sql"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(name: str) -> str:
        sibling = path.with_stem(name)
        return f"({_render_sql_template(sibling if sibling.exists() else _SHARED_SQL_DIR / sibling.name)})"

    template = Template(path.read_text())
    return template.substitute(
        {name: render_subquery(name) for name in template.get_identifiers()}
    )
