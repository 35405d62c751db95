"""Backtests of the naive baselines used to benchmark models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import backtests
from shelfcast.operators.backtests import HOLDOUT_DAYS, HOLDOUT_HISTORY_DAYS
from shelfcast.operators.baselines import BASELINE_WINDOW_DAYS
from shelfcast.operators.lookups import with_family_and_weight
from shelfcast.operators.series import build_demand_history
from shelfcast.sources.inputs import Inputs


def _load_weighted_history(inputs: Inputs, days: int | None = None) -> DataFrame:
    return with_family_and_weight(
        build_demand_history(inputs.sales, days), inputs.products
    )


def baseline_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's error on the holdout set."""
    return backtests.compute_holdout_scores(
        _load_weighted_history(Inputs(spark, data_dir), HOLDOUT_HISTORY_DAYS)
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the baselines over rolling origins to check whether a single holdout is representative."""
    return backtests.compute_rolling_origin_scores(
        _load_weighted_history(Inputs(spark, data_dir))
    )


def error_by_days_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline error by number of days ahead of the forecast origin."""
    return backtests.score_baselines_by_days_ahead(
        _load_weighted_history(Inputs(spark, data_dir))
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error by product family and store type."""
    inputs = Inputs(spark, data_dir)
    return backtests.score_holdout_by_segment(
        _load_weighted_history(inputs, HOLDOUT_HISTORY_DAYS), inputs.stores
    )


def best_baseline_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline with the lowest holdout error for each series."""
    return backtests.select_best_baselines(
        build_demand_history(
            Inputs(spark, data_dir).sales, HOLDOUT_DAYS + BASELINE_WINDOW_DAYS
        )
    )


def worst_series_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series in each family that contribute most to the holdout error."""
    inputs = Inputs(spark, data_dir)
    return backtests.find_worst_series(
        build_demand_history(inputs.sales, HOLDOUT_HISTORY_DAYS), inputs.products
    )
