"""Tests for column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast.config import Candidate, FeatureSettings, TrainingSettings
from shelfcast.functions.arrays import count_at_most, literal_array
from shelfcast.functions.calendar import calendar_features, days_since_payday
from shelfcast.functions.labels import series_id, series_key_columns
from shelfcast.functions.metrics import nwrmsle, perishable_weight
from shelfcast.functions.units import (
    invert_log_target,
    log_target,
    net_units,
    to_order_quantity,
)
from shelfcast.session import create_small_df
from tests.datasets import NAN


def evaluate_expression(spark, expression, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_net_units_fills_missing_with_zero_and_keeps_negatives(spark):
    assert evaluate_expression(
        spark, net_units("x"), [3.0, None, NAN, -1.0], "float"
    ) == [3, 0, 0, -1]


def test_log_target_clips_but_its_inverse_does_not(spark):
    assert evaluate_expression(
        spark, log_target("x"), [3.0, 0.0, -5.0, NAN], "float"
    ) == pytest.approx([math.log(4), 0, 0, 0])
    assert evaluate_expression(
        spark, invert_log_target("x"), [math.log(4), -math.log(2)], "double"
    ) == pytest.approx([3, -0.5])


def test_order_quantity_rounds_half_to_even(spark):
    forecasts = [None, NAN, -0.7, 0.5, 1.5, 2.5, 2.51, 1e30]
    assert evaluate_expression(spark, to_order_quantity("x"), forecasts, "double") == [
        0,
        0,
        0,
        0,
        2,
        2,
        3,
        2**63 - 1,
    ]


def test_series_id_round_trip(spark):
    series_ids = create_small_df(
        spark, [(105, 7), (-3, 2**40)], "item_nbr bigint, store_nbr bigint"
    ).select(series_id().alias("series_id"))
    assert series_ids.withColumns(series_key_columns()).collect() == [
        ("105_7", 105, 7),
        (f"-3_{2**40}", -3, 2**40),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("day_of_week", [4, 0, 6, 1]),
        ("day_of_year", [1, 60, 1, 227]),
        ("week_of_year", [53, 9, 52, 33]),
        ("year", [2016, 2016, 2017, 2017]),
        ("is_weekend", [0, 0, 1, 0]),
        ("is_month_end", [0, 1, 0, 0]),
        ("is_payday_1_15", [1, 0, 1, 1]),
        ("days_to_month_end", [30, 0, 30, 16]),
    ],
)
def test_calendar_features(spark, name, expected):
    dates = [date(2016, 1, 1), date(2016, 2, 29), date(2017, 1, 1), date(2017, 8, 15)]
    assert (
        evaluate_expression(spark, calendar_features("x")[name], dates, "date")
        == expected
    )


def test_days_since_payday(spark):
    dates = [date(2017, 1, day_of_month) for day_of_month in (1, 14, 15, 31)]
    assert evaluate_expression(spark, days_since_payday("x"), dates, "date") == [
        0,
        13,
        0,
        16,
    ]


def score(spark, rows):
    scored = create_small_df(
        spark, rows, "actual double, pred double, perishable boolean"
    )
    return scored.agg(nwrmsle("pred", "actual", perishable_weight())).first()[0]


def test_nwrmsle_clips_predictions_and_actuals_and_weights_perishables(spark):
    rows = [(3.0, 1.0, True), (0.0, -1.0, False), (-2.0, 3.0, None)]
    assert score(spark, rows) == pytest.approx(math.log(2) * math.sqrt(5.25 / 3.25))


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 1.0, True), (0.0, None, True)], [(1.0, NAN, True)]]
)
def test_nwrmsle_is_null_for_empty_input_or_missing_predictions(spark, rows):
    assert score(spark, rows) is None


@pytest.mark.parametrize("steps", [[], [5], [1, 3, 5, 7], [1, 2, 3, 5, 8, 13, 21]])
def test_binary_search(spark, steps):
    counts = evaluate_expression(
        spark,
        count_at_most(literal_array(steps, "int"), col("x"), len(steps)),
        range(23),
        "int",
    )
    assert counts == [sum(step <= value for step in steps) for value in range(23)]


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeatureSettings(lags=(7, 16)),
        lambda: FeatureSettings(lags=()),
        lambda: FeatureSettings(horizon=0),
        lambda: Candidate(depth=3, learning_rate=0, max_trees=5),
        lambda: TrainingSettings(candidates=()),
        lambda: TrainingSettings(patience=0),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
