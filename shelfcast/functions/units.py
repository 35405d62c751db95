"""Unit sales expressions: cleaning, the log transform of the target, and rounding for export."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    greatest,
    isnan,
    lit,
    log1p,
    rint,
    when,
)

MAX_BIGINT = 2**63 - 1


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(units: Column | str = "unit_sales") -> Column:
    """Replace NaN with null."""
    return when(~isnan(units), as_column(units))


def net_units(units: Column | str = "unit_sales") -> Column:
    """Replace null and NaN with 0. Net returns stay negative."""
    return coalesce(nan_to_null(units), lit(0).cast("float"))


def sold_units(units: Column | str = "unit_sales") -> Column:
    """Return demand in units, replacing null, NaN and negative values (net returns) with 0."""
    return greatest(nan_to_null(units), lit(0).cast("float"))


def returned_units(units: Column | str = "unit_sales") -> Column:
    """Return the absolute value of negative units (net returns), otherwise 0."""
    return sold_units(-as_column(units))


def log_target(units: Column | str = "unit_sales") -> Column:
    """Return ln(1 + units) for positive units, otherwise 0."""
    return log1p(sold_units(units))


def invert_log_target(log_units: Column | str) -> Column:
    """Convert log-scale values back to units, without clipping."""
    return expm1(log_units)


def to_order_quantity(forecast: Column | str) -> Column:
    """Convert a forecast to an order quantity: rounded half to even, clipped at 0, and 0 if missing."""
    rounded = rint(sold_units(as_column(forecast).cast("double")))
    return coalesce(rounded.try_cast("bigint"), lit(MAX_BIGINT))
