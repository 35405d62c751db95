"""Tests for models with no SQL equivalent, using reference implementations, known patterns and holdout data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.models.segments import segment_stores
from shelfcast.models.smoothing import (
    _smooth,
    auto_ets,
    auto_theta,
    forecast_with_backtest,
)
from shelfcast.operators.series import build_net_history
from shelfcast.plans import analysis, forecasts, modelling
from shelfcast.session import create_small_df
from shelfcast.sources.inputs import Inputs
from tests.datasets import EDGE_CASE_END, synthetic_units
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

AUTO_FORECAST_QUERIES = [forecasts.auto_ets_forecast, forecasts.auto_theta_forecast]


@pytest.fixture(params=["awkward_dir", "tiny_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_series_history(data_dir):
    """Return daily rows as dicts, grouped by (item, store) and sorted by ascending date."""
    series = defaultdict(list)
    for row in run_sql(
        data_dir, "WITH $history SELECT * FROM history ORDER BY date"
    ).to_pylist():
        series[row["item_nbr"], row["store_nbr"]].append(row)
    return series


def reference_exponential_smoothing(units, alpha, gamma):
    level = sum(units[:7]) / 7
    seasonal = [value - level for value in units[:7]]
    sse = 0
    for index in range(7, len(units)):
        error = units[index] - level - seasonal[index % 7]
        level += alpha * error
        seasonal[index % 7] += gamma * error
        sse += error * error
    forecast = [level + seasonal[(len(units) + step) % 7] for step in range(16)]
    return sse, [
        (alpha, gamma, pytest.approx(value if value >= 1e-6 else 0))
        for value in forecast
    ]


def test_seasonal_smoothing_matches_reference_implementation(spark, data_dir):
    expected = []
    for key, days in sorted(load_series_history(data_dir).items()):
        if len(days) >= 14:
            units = [day["units"] for day in days]
            trials = [
                reference_exponential_smoothing(units, *params)
                for params in product((0.05, 0.1, 0.2, 0.4), (0.02, 0.1))
            ]
            min_sse = min(sse for sse, _ in trials)
            best_forecast = next(rows for sse, rows in trials if sse <= min_sse + 1e-6)
            expected += [
                (*key, days[-1]["date"] + timedelta(step), *row)
                for step, row in enumerate(best_forecast, start=1)
            ]
    assert (
        collect_sorted_tuples(forecasts.seasonal_smoothing_forecast(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("query", AUTO_FORECAST_QUERIES)
def test_auto_models_recover_weekly_seasonality(spark, planted_dir, query):
    rows = query(spark, planted_dir).filter("item_nbr < 4").collect()
    assert len(rows) == 9 * 2 * 16
    assert [row.pred for row in rows] == pytest.approx(
        [synthetic_units(*row[:2], row.date) for row in rows], abs=0.01
    )


@pytest.mark.parametrize("method", [auto_ets, auto_theta])
def test_auto_models_extrapolate_linear_trend(method):
    trend = 5 + 0.5 * np.arange(116)
    noisy = trend[:100] + np.random.default_rng(0).normal(0, 0.3, 100)
    assert method([noisy], 16)[0] == pytest.approx(trend[100:], abs=1.5)


@pytest.mark.parametrize("query", AUTO_FORECAST_QUERIES)
def test_auto_models_beat_naive_baseline_on_holdout(spark, sample_dir, query):
    units = {
        (*key, day["date"]): day["units"]
        for key, days in load_series_history(sample_dir).items()
        for day in days
    }
    rows = [
        row
        for row in query(spark, sample_dir).collect()
        if (*row[:2], row.date) in units
    ]
    actual = np.log1p([units[*row[:2], row.date] for row in rows])
    predicted = np.log1p([max(row.pred, 0) for row in rows])
    naive = np.log1p([units[*row[:2], row.origin] for row in rows])
    assert len(rows) > 1000
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((naive - actual) ** 2)


@pytest.mark.parametrize("query", AUTO_FORECAST_QUERIES)
def test_every_series_with_history_is_forecast_with_naive_fallback_if_short_or_constant(
    spark, awkward_dir, query
):
    predicted = defaultdict(list)
    for *key, _, pred in collect_sorted_tuples(query(spark, awkward_dir)):
        predicted[*key].append(pred)
    for (key, days), origin_offset in product(
        load_series_history(awkward_dir).items(), (0, 16)
    ):
        if history := [day["net"] for day in days if day["age"] >= origin_offset]:
            forecast = predicted.pop((*key, EDGE_CASE_END - timedelta(origin_offset)))
            assert len(forecast) == 16 and np.isfinite(forecast).all()
            if len(history) < 14 or len(set(history)) == 1:
                assert forecast == [history[-1]] * 16
    assert not predicted


@pytest.mark.parametrize("method", [auto_ets, auto_theta])
def test_forecast_is_independent_of_other_series_and_future_data(
    spark, planted_dir, method
):
    sales = Inputs(spark, planted_dir).sales.filter(
        "date >= date_add('2016-09-01', int(9 * store_nbr + item_nbr))"
    )
    series_filter = "item_nbr = 4 AND store_nbr = 2"
    origin = date(2017, 4, 14)
    batched = forecast_with_backtest(build_net_history(sales), method).filter(
        series_filter
    )
    isolated = forecast_with_backtest(
        build_net_history(sales.filter(series_filter).filter(col("date") <= origin)),
        method,
    )
    assert collect_sorted_tuples(
        batched.filter(col("origin") == origin)
    ) == collect_sorted_tuples(isolated.filter(col("origin") == origin))


def test_ridge_matches_least_squares_on_augmented_matrix(spark, data_dir):
    lags = (16, 21, 30, 60, 120)
    rows = np.array(
        [
            [
                1,
                day["promoted"],
                *[math.log1p(days[index - lag]["units"]) for lag in (*lags, 0)],
            ]
            for days in load_series_history(data_dir).values()
            for index, day in enumerate(days)
            if index >= 120 and day["date"] >= date(2017, 1, 1) and day["age"] >= 17
        ]
    )
    augmented = np.vstack([rows, np.eye(8)[1:7]])
    coefficients = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
    terms = ["intercept", "promo", *[f"lag_{lag}" for lag in lags]]
    expected = [
        (term, pytest.approx(value), len(rows))
        for term, value in zip(terms, coefficients, strict=True)
    ]
    assert modelling.linear_lag_model(spark, data_dir).collect() == expected


def test_main_effects_match_reference_implementation(spark, data_dir):
    levels = {
        key: np.mean([math.log1p(day["units"]) for day in days])
        for key, days in load_series_history(data_dir).items()
    }
    global_mean = np.mean(list(levels.values()))
    effects = [defaultdict(float), defaultdict(float)]
    expected = {}
    for _, (axis, kind) in product(range(10), enumerate(("item", "store"))):
        for entity_id in {key[axis] for key in levels}:
            residuals = [
                levels[key] - global_mean - effects[1 - axis][key[1 - axis]]
                for key in levels
                if key[axis] == entity_id
            ]
            effects[axis][entity_id] = sum(residuals) / (len(residuals) + 1)
            expected[kind, entity_id] = pytest.approx(
                (len(residuals), effects[axis][entity_id], global_mean)
            )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(analysis.item_store_effects(spark, data_dir))
    } == expected


def test_store_segments_are_a_deterministic_k_means_solution(spark, sample_dir):
    segmented = analysis.cluster_stores(spark, sample_dir)
    shares_sql = ", ".join(
        f"coalesce(sum(units) FILTER (isodow(date) = {n}), 0) / sum(units)"
        for n in range(1, 8)
    )
    profiles_sql = f"WITH $winners SELECT store_nbr, [{shares_sql}] AS profile FROM sold WHERE units > 0 GROUP BY 1"
    assert_same_rows(
        segmented.select("store_nbr", "profile"), run_sql(sample_dir, profiles_sql)
    )

    _, profiles, segments, distances = map(
        np.array, zip(*collect_sorted_tuples(segmented), strict=True)
    )
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(1, 5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(segments)), segments - 1]
    )
    assert (distances <= centroid_distances.min(axis=1) + 0.001).all()
    assert (distances**2).sum() < 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert_same_rows(analysis.cluster_stores(spark, sample_dir), segmented)


@pytest.mark.parametrize(
    ("peak_days", "segments"), [([3], [1]), ([5, 2, 5, 2, 2, 0], [1, 2, 1, 2, 2, 3])]
)
def test_one_segment_per_distinct_profile_when_fewer_than_k(spark, peak_days, segments):
    profiles = [(store, list(np.eye(7)[peak])) for store, peak in enumerate(peak_days)]
    segmented = segment_stores(
        create_small_df(spark, profiles, "store_nbr bigint, profile array<double>")
    )
    assert collect_sorted_tuples(segmented, "store_nbr", "segment", "distance") == [
        (*pair, 0) for pair in enumerate(segments)
    ]


@pytest.mark.parametrize(
    "query",
    [
        *AUTO_FORECAST_QUERIES,
        forecasts.seasonal_smoothing_forecast,
        modelling.linear_lag_model,
        analysis.item_store_effects,
        analysis.cluster_stores,
    ],
)
def test_empty_sales_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_smoothing_skips_no_op_updates_without_changing_results(monkeypatch):
    series = [np.sin(np.arange(n_days)) for n_days in (30, 20)]
    multiply_outputs = []
    original_multiply = np.multiply

    def spy_multiply(*factors, out):
        multiply_outputs.append(out)
        return original_multiply(*factors, out=out)

    def run_smoothing(*param_sets):
        return _smooth(
            series,
            3,
            np.array(param_sets).T,
            np.ones((2, 1)),
            0.1,
            np.arange(7.0)[:, None, None],
        )

    with_all_updates = run_smoothing((0.2, 0, 0, 1), (0.2, 0.1, 0.1, 0.9))
    monkeypatch.setattr(np, "multiply", spy_multiply)
    level_only = run_smoothing((0.2, 0, 0, 1))
    assert len(multiply_outputs) == 30
    for actual, expected in zip(level_only, with_all_updates, strict=True):
        np.testing.assert_array_equal(actual[:, 0], expected[:, 0])
