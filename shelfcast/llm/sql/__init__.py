"""DuckDB statements of what some corpus queries return, worked out the plain way. The tests compare the two."""

from importlib.resources import files


def get_query_sql(query: str) -> str:
    """The SQL of the query with this name."""
    return (files(__name__) / f"{query}.sql").read_text()
