"""Time series forecasts computed directly from sales history, without the feature table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DAYS_PER_WEEK
from shelfcast.models.smoothing import (
    auto_ets,
    auto_theta,
    forecast_with_backtest,
    forecast_weekday_smoothing,
)
from shelfcast.operators import baselines
from shelfcast.operators.series import build_demand_history, build_net_history
from shelfcast.operators.submission import join_predictions_to_requests
from shelfcast.session import new_workspace_path
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.sinks import write_submission


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series by repeating its last daily value."""
    return baselines.forecast_naive(
        build_net_history(Inputs(spark, data_dir).sales, days=1)
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series by repeating its last week of values."""
    return baselines.seasonal_naive(
        build_net_history(Inputs(spark, data_dir).sales, days=DAYS_PER_WEEK)
    )


def auto_ets_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with an exponential smoothing (ETS) model selected per series, and run one backtest."""
    return forecast_with_backtest(
        build_net_history(Inputs(spark, data_dir).sales), auto_ets
    )


def auto_theta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with the Theta method tuned per series, and run one backtest."""
    return forecast_with_backtest(
        build_net_history(Inputs(spark, data_dir).sales), auto_theta
    )


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with level and day-of-week smoothing, tuned per series by grid search."""
    return forecast_weekday_smoothing(
        build_demand_history(Inputs(spark, data_dir).sales)
    )


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a daily demand rate using Croston's method for intermittent demand."""
    return baselines.forecast_croston(
        build_demand_history(Inputs(spark, data_dir).sales)
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use similar series to forecast requests that have no sales history."""
    inputs = Inputs(spark, data_dir)
    return baselines.forecast_cold_start(
        inputs.requests,
        build_demand_history(inputs.sales, baselines.BASELINE_WINDOW_DAYS),
        inputs.products,
    )


def top_down_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each item's chain-level forecast into store forecasts that sum to it."""
    return baselines.top_down(
        build_demand_history(
            Inputs(spark, data_dir).sales, baselines.BASELINE_WINDOW_DAYS
        )
    )


def horizon_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower, middle and upper quantiles of each series' demand over one forecast horizon."""
    return baselines.compute_demand_quantiles(
        build_demand_history(Inputs(spark, data_dir).sales)
    )


def baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a seasonal naive submission, as a fallback when no model is available."""
    predictions = join_predictions_to_requests(
        Inputs(spark, data_dir).requests, seasonal_naive_forecast(spark, data_dir)
    )
    return write_submission(predictions, new_workspace_path(spark, "submission"))
