"""Look up queries by name, along with the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    dimensions,
    estimates,
    expressions,
    inventory,
    loads,
    maintenance,
    quality,
    recovery,
    relational,
    reports,
    sales_facts,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

SQL_FOLDER = Path(__file__).parent / "sql"

_MODULES = (
    loads,
    recovery,
    dimensions,
    sales_facts,
    inventory,
    reports,
    quality,
    maintenance,
    streams,
    estimates,
    tables,
    relational,
    expressions,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "source_dir"]
    }


def expected_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The SQL runs on the source tables. Any `sql/shared` relations it uses are prepended as CTEs.
    """
    sql_path = sql_dir / f"{name}.sql"
    if not sql_path.exists():
        return None
    statement = sql_path.read_text()
    shared_relations = _resolve_shared_relations(statement)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in shared_relations.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if shared_relations else statement
    )


def _resolve_shared_relations(statement: str) -> dict[str, str]:
    """Recursively resolve the shared relations a statement uses, in dependency order."""
    dependencies = {}
    tokens = set(re.findall(r"\w+", statement))
    for sql_path in sorted((SQL_FOLDER / "shared").glob("*.sql")):
        if sql_path.stem in tokens:
            sql = sql_path.read_text()
            dependencies |= _resolve_shared_relations(sql) | {sql_path.stem: sql}
    return dependencies
