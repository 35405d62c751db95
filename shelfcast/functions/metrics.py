"""Forecast error: the normalised weighted root mean squared logarithmic error (NWRMSLE)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, try_divide, when

from shelfcast.functions.units import as_column, nan_to_null, log_target

# Errors on perishable items are weighted 25% higher.
PERISHABLE_WEIGHT = 1.25


def perishable_weight(perishable: Column | str = "perishable") -> Column:
    """Return a row's metric weight: `PERISHABLE_WEIGHT` for perishable items, otherwise 1."""
    return when(as_column(perishable), PERISHABLE_WEIGHT).otherwise(1.0)


def squared_log_error(forecast: Column | str, actual: Column | str) -> Column:
    """Return the squared log error with both inputs clipped at 0, or null if either is null or NaN."""
    log_error = log_target(forecast) - log_target(actual)
    return when(
        nan_to_null(forecast).isNotNull() & nan_to_null(actual).isNotNull(),
        F.pow(log_error, 2),
    )


def weighted_rmse(squared_error: Column, weight: Column | str) -> Column:
    """Aggregate squared errors into a weighted RMSE.

    Returns null if any error is null, so that missing values cannot improve a model's score.
    """
    weighted_mse = try_divide(F.sum(as_column(weight) * squared_error), F.sum(weight))
    return when(count(squared_error) == count("*"), sqrt(weighted_mse))


def nwrmsle(
    forecast: Column | str, actual: Column | str, weight: Column | str
) -> Column:
    """Aggregate forecasts and actuals, both in units, into their NWRMSLE."""
    return weighted_rmse(squared_log_error(forecast, actual), weight)
