"""Tests for data leakage: models must not see the out-of-time test period, or a row's own label in its demand levels."""

import pytest
from shelfcast.plans import modelling
from shelfcast.plans.features import build_features_without_requests
from tests.support import score, collect_sorted_tuples


def test_out_of_time_forecast_beats_21_day_lag_baseline(spark, tiny_dir):
    forecast = modelling.out_of_time_evaluation(spark, tiny_dir).toPandas()
    future = build_features_without_requests(spark, tiny_dir).toPandas()
    joined = forecast.merge(future, validate="1:1")
    assert len(joined) == len(forecast) == len(future)
    assert (joined["submitted"] == joined["pred"].round().clip(lower=0)).all()
    assert joined["test_nwrmsle"][0] == pytest.approx(
        score(joined, joined["submitted"])
    )
    assert joined["test_nwrmsle"][0] < score(joined, joined["sales_lag_21"])
