"""Reference implementations of the queries in plain DuckDB SQL, over views named after the input tables.

The SQL favors obvious correctness over speed and shares no logic with the Spark code.
A `$name` placeholder expands to the contents of `shared/name.sql`.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def get_query_sql(name: str) -> str:
    """Return a query's SQL with all shared fragments expanded."""
    return expand_sql_fragments(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )


def expand_sql_fragments(sql: str) -> str:
    """Replace each `$name` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: get_query_sql(f"shared/{match[1]}"), sql
    )
