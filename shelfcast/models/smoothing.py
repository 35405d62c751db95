"""Exponential smoothing per series: a fixed-grid weekday model, automatic ETS, and the Theta method.

Spark cleans, densifies and packs the series and distributes them across tasks. The recursion cannot be
written as a column expression, so each task runs it in NumPy, vectorised over a batch of series and all
candidate parameters. Series are fitted independently, so results do not depend on how they are batched.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    date_sub,
    element_at,
    explode,
    get,
    lit,
    pandas_udf,
    size,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DAYS_PER_WEEK
from shelfcast.operators.baselines import explode_horizon
from shelfcast.operators.packing import length_in_days
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

# Takes chronological series, sorted by descending length, and a horizon; returns one row per series.
ForecastMethod = Callable[[Sequence[np.ndarray], int], np.ndarray]

MIN_DAYS = 2 * DAYS_PER_WEEK
SERIES_PER_BLOCK = 128
TOLERANCE = 1e-6

# Parameter grids. `alpha` smooths the level, `beta` the trend (as a fraction of alpha), `gamma` the weekly
# seasonality, and `phi` damps the trend.
WEEKDAY_GRID = list(product((0.05, 0.1, 0.2, 0.4), (0.02, 0.1)))
ALPHAS = (0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.8)
ETS_TRENDS = ((0.0, 0.0), (0.002, 1.0), (0.05, 1.0), (0.02, 0.98), (0.1, 0.9))
ETS_GAMMAS = (0.0, 0.001, 0.03, 0.12)
THETA_ALPHAS = tuple(np.geomspace(0.01, 0.99, 16))
THETAS = (1.0, 1.5, 2.0, 4.0, 20.0)


class SmoothingResult(NamedTuple):
    """Sum of squared one-step errors and forecasts over the horizon, for each series and parameter trial."""

    sse: np.ndarray
    forecast: np.ndarray

    def of_trial(self, trial_indices: np.ndarray) -> np.ndarray:
        return self.forecast[np.arange(len(trial_indices)), trial_indices]


def _smooth(
    series: Sequence[np.ndarray],
    horizon: int,
    params: Sequence[np.ndarray | float],
    level: np.ndarray,
    trend: np.ndarray | float,
    weekday_effects: np.ndarray,
) -> SmoothingResult:
    """Run additive exponential smoothing from the given initial states for each trial's (alpha, beta, gamma, phi)."""
    alpha, beta, gamma, phi = params
    shape = (len(series), len(alpha))
    level, trend, sse = (
        np.broadcast_to(state, shape).copy() for state in (level, trend, 0.0)
    )
    weekday_effects = np.broadcast_to(weekday_effects, (DAYS_PER_WEEK, *shape)).copy()
    lengths = np.array([len(values) for values in series])
    observed = np.zeros((lengths[0], len(series), 1))
    for index, values in enumerate(series):
        observed[: len(values), index, 0] = values

    # Update the states in place, skipping any update that is a no-op for all trials.
    is_damped = np.any(phi != 1)
    updates_trend = np.any(beta)
    updates_seasonality = np.any(gamma)
    arrays = (
        level,
        trend,
        sse,
        *np.empty((2, *shape)),
        *(np.broadcast_to(param, shape).copy() for param in params),
    )
    for day, values in enumerate(observed):
        active = slice(np.count_nonzero(lengths > day))
        levels, trends, active_sse, error, scratch, alphas, betas, gammas, phis = (
            array[active] for array in arrays
        )
        effects = weekday_effects[day % DAYS_PER_WEEK, active]
        if is_damped:
            trends *= phis
        levels += trends
        np.subtract(values[active], levels, out=error)
        error -= effects
        active_sse += np.square(error, out=scratch)
        levels += np.multiply(alphas, error, out=scratch)
        if updates_trend:
            trends += np.multiply(betas, error, out=scratch)
        if updates_seasonality:
            effects += np.multiply(gammas, error, out=scratch)

    forecast = np.empty((*shape, horizon))
    for step in range(horizon):
        trend *= phi
        level += trend
        forecast[..., step] = (
            level
            + weekday_effects[(lengths + step) % DAYS_PER_WEEK, np.arange(len(series))]
        )
    return SmoothingResult(sse, forecast)


def _estimate_initial_states(
    series: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the initial level (mean of the first two weeks), trend (overall slope) and detrended weekday effects."""
    levels, slopes, effects = [], [], []
    for values in series:
        time = np.arange(len(values)) - (len(values) - 1) / 2
        detrended = values[DAYS_PER_WEEK // 2 : -(DAYS_PER_WEEK // 2)] - np.convolve(
            values, np.ones(DAYS_PER_WEEK) / DAYS_PER_WEEK, "valid"
        )
        weekday = (np.arange(len(detrended)) + DAYS_PER_WEEK // 2) % DAYS_PER_WEEK
        effect = np.bincount(weekday, detrended) / np.bincount(weekday)
        effects.append(effect - effect.mean())
        levels.append(values[:MIN_DAYS].mean())
        slopes.append(
            (time * (values - np.resize(effects[-1], len(values)))).sum()
            / (time * time).sum()
        )
    return (
        np.array(levels)[:, None],
        np.array(slopes)[:, None],
        np.array(effects).T[..., None],
    )


def auto_ets(series: Sequence[np.ndarray], horizon: int) -> np.ndarray:
    """Forecast with additive ETS, selecting trend (none, linear, damped) and seasonality by AICc (Hyndman et al., 2002)."""
    trials = [
        (a, a * beta_ratio, g, phi)
        for a, (beta_ratio, phi), g in product(ALPHAS, ETS_TRENDS, ETS_GAMMAS)
    ]
    _, _, gamma, phi = params = np.array(trials).T
    has_trend = phi > 0
    is_damped = (phi > 0) & (phi < 1)
    is_seasonal = gamma > 0
    level, slope, weekday_effects = _estimate_initial_states(series)
    trend = slope * has_trend
    smoothed = _smooth(
        series,
        horizon,
        params,
        level - trend * (MIN_DAYS + 1) / 2,
        trend,
        weekday_effects * is_seasonal,
    )

    n = np.array([[len(values)] for values in series])
    k = 3 + 2 * has_trend + is_damped + DAYS_PER_WEEK * is_seasonal
    aicc = n * np.log(smoothed.sse / n + 1e-18) + 2 * k * n / np.maximum(
        n - k - 1, TOLERANCE
    )
    return smoothed.of_trial(aicc.argmin(axis=1))


def _has_weekly_seasonality(values: np.ndarray) -> bool:
    """Return whether the lag-7 autocorrelation is significant at the 90% confidence level."""
    centred = values - values.mean()
    acf = (
        np.array(
            [
                (centred[lag:] * centred[:-lag]).sum()
                for lag in range(1, DAYS_PER_WEEK + 1)
            ]
        )
        / (centred**2).sum()
    )
    return abs(acf[-1]) > 1.645 * np.sqrt((1 + 2 * (acf[:-1] ** 2).sum()) / len(values))


def auto_theta(series: Sequence[np.ndarray], horizon: int) -> np.ndarray:
    """Forecast with the optimised Theta method (Fiorucci et al., 2016): smoothing with drift (1 - 1/theta) * slope."""
    alpha, theta = np.array(list(product(THETA_ALPHAS, THETAS))).T
    level, slope, weekday_effects = _estimate_initial_states(series)
    is_seasonal = np.array([[_has_weekly_seasonality(values)] for values in series])
    drift = slope * (1 - 1 / theta)
    initial_level = level - drift * (MIN_DAYS + 1) / 2
    smoothed = _smooth(
        series,
        horizon,
        (alpha, 0.0, 0.0, 1.0),
        initial_level,
        drift,
        weekday_effects * is_seasonal,
    )
    return smoothed.of_trial(smoothed.sse.argmin(axis=1))


def _fit_weekday_smoothing(series: Sequence[np.ndarray], horizon: int) -> np.ndarray:
    """Search `WEEKDAY_GRID` for each series and return the best trial's forecast, followed by its alpha and gamma."""
    grid = np.array(WEEKDAY_GRID)
    first_week = np.array([values[:DAYS_PER_WEEK] for values in series]).T[..., None]
    level = sum(first_week) / DAYS_PER_WEEK
    after_first_week = [values[DAYS_PER_WEEK:] for values in series]
    smoothed = _smooth(
        after_first_week,
        horizon,
        (grid[:, 0], 0.0, grid[:, 1], 0.0),
        level,
        0.0,
        first_week - level,
    )
    best_trials = (
        smoothed.sse <= smoothed.sse.min(axis=1, keepdims=True) + TOLERANCE
    ).argmax(axis=1)
    return np.hstack([smoothed.of_trial(best_trials), grid[best_trials]])


def _apply_per_series(method: ForecastMethod, units: Column, horizon: int) -> Column:
    """Apply a forecast method to a column of packed units, preserving nulls."""

    @pandas_udf("array<double>")
    def fit_series(packed: pd.Series) -> pd.Series:
        sorted_index = packed.dropna().map(len).sort_values(ascending=False).index
        results = {}
        for start in range(0, len(sorted_index), SERIES_PER_BLOCK):
            batch = sorted_index[start : start + SERIES_PER_BLOCK]
            results.update(
                zip(
                    batch,
                    method(
                        [packed[row][::-1].astype(np.float64) for row in batch], horizon
                    ),
                )
            )
        return pd.Series([results.get(row) for row in packed.index], dtype=object)

    return fit_series(units)


def forecast_array(method: ForecastMethod, units: Column, horizon: int) -> Column:
    """Return an array with one forecast per day ahead. Short or constant series fall back to their last value."""
    is_fittable = (size(units) >= MIN_DAYS) & (array_min(units) < array_max(units))
    naive_forecast = array_repeat(get(units, 0).cast("double"), horizon)
    return coalesce(
        _apply_per_series(method, when(is_fittable, units), horizon), naive_forecast
    )


def forecast_with_backtest(
    history: DataFrame,
    method: ForecastMethod,
    horizon: int = DEFAULT_FEATURE_SETTINGS.horizon,
) -> DataFrame:
    """Forecast packed history from its last date, and from one horizon earlier as a backtest."""
    origin_age = col("origin_age")
    origins = history.withColumn("origin_age", explode(lit([0, horizon]))).where(
        length_in_days() > origin_age
    )
    history_at_origin = origins.select(
        *SERIES_KEY,
        date_sub("last_date", origin_age).alias("last_date"),
        F.slice("units", origin_age + 1, size("units")).alias("units"),
    )
    forecasts = history_at_origin.withColumn(
        "forecast", forecast_array(method, col("units"), horizon)
    )
    pred = element_at("forecast", col("days_ahead"))
    return explode_horizon(forecasts, horizon).select(
        *SERIES_KEY, col("last_date").alias("origin"), "date", pred.alias("pred")
    )


def forecast_weekday_smoothing(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Forecast series of at least two weeks with level and weekday smoothing, including the fitted `alpha` and `gamma`."""
    fitted = history.where(length_in_days() >= MIN_DAYS).withColumn(
        "fitted", _apply_per_series(_fit_weekday_smoothing, col("units"), horizon)
    )
    pred = element_at("fitted", col("days_ahead"))
    return explode_horizon(fitted, horizon).select(
        *SERIES_DAY_KEY,
        get("fitted", horizon).alias("alpha"),
        get("fitted", horizon + 1).alias("gamma"),
        when(pred < TOLERANCE, 0.0).otherwise(pred).alias("pred"),
    )
