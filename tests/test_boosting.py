"""Tests for gradient-boosted trees: correctness on synthetic data and accuracy on holdout data."""

import logging
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from shelfcast.operators.holdout import Holdout
from shelfcast.plans import modelling, streams
from tests import datasets
from tests.support import assert_same_rows, run_sql, score, collect_sorted_tuples

SALES_LAGS = [f"sales_lag_{lag}" for lag in (16, 21, 30, 60, 120)]
KEY_COLUMNS = ["series_id", "date"]


def load_feature_rows(data_dir, relation):
    return run_sql(data_dir, f"WITH $features SELECT * FROM {relation}").to_pandas()


def assert_correlates_with_lags(pdf):
    assert np.isfinite(pdf["pred"]).all()
    assert (
        np.log1p(pdf["pred"]).corr(np.log1p(pdf[SALES_LAGS].clip(lower=0)).mean(axis=1))
        > 0.8
    )


def make_synthetic_holdout(spark, **columns):
    """Build a holdout from the given columns, reusing the training rows one day later for validation."""
    train_date = date(2017, 1, 1)
    validation_date = date(2017, 1, 2)
    pdf = pd.DataFrame(
        {
            "family": "All",
            "perishable": False,
            "unit_sales": 0.0,
            "item_nbr": 1,
            **columns,
        }
    )
    train_df = spark.createDataFrame(
        pdf.assign(
            store_nbr=pdf.index, series_id=pdf.index.astype(str), date=train_date
        )
    )
    return Holdout(
        train_df,
        train_df.withColumn("date", lit(validation_date)),
        validation_date,
        validation_date,
    )


def test_explanations_cover_every_future_row(spark, awkward_dir):
    residual = F.max("pred_log1p") - F.max("baseline") - F.sum("contribution")
    forecasts = (
        modelling.explain_predictions(spark, awkward_dir)
        .groupBy(*KEY_COLUMNS)
        .agg(residual.alias("rest"))
        .toPandas()
    )
    assert len(forecasts) == len(load_feature_rows(awkward_dir, "future"))
    assert forecasts["rest"].abs().max() < 1e-9


def test_learning_curve_stops_150_rounds_after_best_round(spark, awkward_dir):
    curve = (
        modelling.boosting_learning_curve(spark, awkward_dir)
        .toPandas()
        .set_index("round_no")
        .sort_index()
    )
    best_round = curve["validation_rmse"].idxmin()
    assert list(curve.index) == list(range(1, min(best_round + 150, 800) + 1))
    assert list(curve.index[curve["is_best"]]) == [best_round]
    assert set(curve["n_validation"]) == {
        len(load_feature_rows(awkward_dir, "validation"))
    }


def test_feature_importance_favours_sales_lags(spark, sample_dir):
    ranking = (
        modelling.feature_importance(spark, sample_dir).toPandas().set_index("feature")
    )
    assert (
        ranking["n_distinct"].to_dict()
        == load_feature_rows(sample_dir, "fit")[ranking.index].nunique().to_dict()
    )
    assert list(ranking["importance_rank"]) == list(range(1, 48))
    importances = ranking["importance"]
    assert (
        importances.is_monotonic_decreasing
        and importances.sum() == pytest.approx(1)
        and importances["year"] == 0
    )
    assert (
        importances[SALES_LAGS].sum()
        > 10 * importances.filter(regex="holiday|event|workday").sum()
    )


def test_saved_model_scores_every_future_row(spark, sample_dir):
    future = load_feature_rows(sample_dir, "future")
    scored = (
        modelling.score_saved_model(spark, sample_dir)
        .toPandas()
        .merge(future, "outer", KEY_COLUMNS, validate="1:1")
    )
    assert len(scored) == len(future)
    assert_correlates_with_lags(scored)


@pytest.mark.parametrize(
    "query", [modelling.export_submission, streams.stream_score_requests]
)
def test_every_request_gets_one_integer_prediction(spark, sample_dir, query):
    requests = load_feature_rows(
        sample_dir, "forecast_requests JOIN future USING (date, store_nbr, item_nbr)"
    )
    predictions = (
        query(spark, sample_dir)
        .toPandas()
        .merge(requests[["id", *SALES_LAGS]], "outer", "id", validate="1:1")
    )
    assert len(predictions) == len(requests)
    assert_correlates_with_lags(predictions)
    assert (
        predictions["unit_sales"] == predictions["pred"].round().clip(lower=0)
    ).all()


def test_baseline_scores_match_sql_and_tuned_models_beat_naive(spark, sample_dir):
    validation = run_sql(
        sample_dir,
        """WITH $features, first AS (SELECT min(date) AS day FROM validation)
           SELECT v.unit_sales, v.perishable, n.unit_sales AS naive, s.unit_sales AS seasonal_naive
           FROM validation v
           JOIN panel n ON n.series_id = v.series_id
           JOIN panel s ON s.series_id = v.series_id AND isodow(s.date) = isodow(v.date)
           WHERE n.date = (SELECT day - 1 FROM first) AND n.date - s.date BETWEEN 0 AND 6""",
    ).to_pandas()
    ranking = (
        modelling.compare_models(spark, sample_dir)
        .orderBy("score_rank")
        .toPandas()
        .set_index("model_name")
    )
    scores = ranking["nwrmsle"]
    assert (
        set(ranking["n_rows"]) == {len(validation)} and scores.is_monotonic_increasing
    )
    for name in ("naive", "seasonal_naive"):
        assert scores[name] == pytest.approx(score(validation, validation[name]))
    assert scores[["auto_ets", "auto_theta", "boosted_trees"]].max() < scores["naive"]


def test_top_items_experiment_fits_and_scores_only_top_items(
    spark, planted_dir, tmp_path
):
    tables = datasets.make_synthetic_tables()
    ranking_sql = "SELECT item_nbr FROM daily_sales WHERE date >= '2016-01-01' GROUP BY 1 ORDER BY count(*) DESC, 1"
    items = run_sql(planted_dir, ranking_sql)["item_nbr"].to_pylist()
    for name in ("daily_sales", "forecast_requests"):
        tables[name] = [row for row in tables[name] if row[3] in items[:2]]
    expected = modelling.compare_models(spark, datasets.write_tables(tmp_path, tables))
    assert len(items) > 2
    assert_same_rows(
        modelling.top_items_experiment(spark, planted_dir, n_items=2), expected
    )
