"""Aliases, series identifiers and null defaults for output columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, split


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def series_id() -> Column:
    """Build the series identifier, `<item>_<store>`."""
    return concat_ws("_", "item_nbr", "store_nbr")


def series_key_columns() -> dict[str, Column]:
    """Parse `item_nbr` and `store_nbr` from `series_id`."""
    parts = split("series_id", "_")
    return {"item_nbr": parts[0].cast("bigint"), "store_nbr": parts[1].cast("bigint")}


def null_to_false(flag: Column | str) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(flag, lit(False))


def null_to_unknown(label: Column | str) -> Column:
    """Replace null with 'unknown', the group for missing labels in reports."""
    return coalesce(label, lit("unknown"))


def null_to_all(label: Column | str) -> Column:
    """Replace null with 'all' to label the subtotal rows of a rollup or cube."""
    return coalesce(label, lit("all"))
